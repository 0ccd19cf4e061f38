"""Deduplication, fingerprints, mixing and classifiers on small tables made up here, against brute force."""

from __future__ import annotations

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from reelhouse.llm import exact, fingerprint, html_text, language, mixing, near, quality

SCHEMA = "doc_id long, text string, source string, kept string"


def _docs(spark, texts, source=lambda i: "s"):
    """Made-up documents with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, source(i), "x") for i, t in enumerate(texts)], SCHEMA)


def _words(dice, n):
    return [dice.choice("abcdefgh") + dice.choice("xyz") * dice.randint(1, 4) for _ in range(n)]


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(spark, weak):
    texts = ["a b", "ab", " ab  ", None, "", "xy", "yx", "a b"]
    # With a weak hash, different texts collide and must still be told apart.
    hashed = {"content_hash": lambda t: F.lpad(F.length(t).cast("string"), 32, "0")} if weak else {}
    rows = exact.exact_duplicates(_docs(spark, texts), **hashed).collect()
    found = {r.doc_id: (r.keep_id, r.group_size) for r in rows}
    assert found == {0: (2, 3), 1: (2, 3), 2: (2, 3), 3: (3, 2), 4: (3, 2), 5: (5, 1), 6: (6, 1), 7: (7, 1)}
    assert exact.exact_duplicates(_docs(spark, texts).limit(0)).count() == 0


def _groups_by_hand(texts, words, percent=80):
    """Set sizes and group ids from comparing every pair of texts."""
    sets = []
    for text in texts:
        split = (text or "").lower().split()
        sets.append({tuple(split[i : i + words]) for i in range(max(1, len(split) - words + 1))} if split else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize("paired", [2, 5, 16])
def test_members_of_a_large_group_near_the_limit_match_brute_force(spark, monkeypatch, paired):
    """Edits of one text, most just too many for a link; some edits are shared, within and across families."""
    monkeypatch.setattr(near, "PAIRED", paired)
    dice = random.Random(paired)
    base = [f"w{i}" for i in range(160)]
    families = [[(dice.randrange(160), f"f{k}-{i}") for i in range(dice.randint(2, 12))] for k in range(6)]
    texts = []
    for _ in range(150):
        copy = list(base)
        for place, word in [*dice.choice(families), *((dice.randrange(160), f"e{dice.randrange(10**6)}") for _ in range(dice.randint(2, 9)))]:
            copy[place] = word
        texts.append(" ".join(copy))
    rows = near.near_duplicates(_docs(spark, texts), near.NearDuplicates(words=2)).collect()
    wanted = _groups_by_hand(texts, 2)
    assert 3 < len({g for _, g in wanted.values()}) < len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == wanted


def test_only_texts_that_differ_little_become_candidates(spark):
    """Made-up edits of one text, all in one bucket: all but the first two are too different from each other."""
    dice, how = random.Random(3), near.NearDuplicates(words=2)
    texts = []
    for k in range(40):
        copy = [f"w{i}" for i in range(160)]
        for place in dice.sample(range(160), 14):
            copy[place] = f"e{k}-{place}"
        texts.append(" ".join(copy))
    texts[1] = texts[0] + " end"
    schema = "node long, shingles array<long>, signature binary, parities array<long>"
    contents = _docs(spark, texts).selectExpr("doc_id AS id", "text").mapInArrow(near._contents(how), schema)
    buckets = contents.selectExpr("1L AS bucket", "node", "size(shingles) AS size", "node AS label")
    sure, candidates = near._links_between_groups(buckets, contents, how)
    assert sure.isEmpty() and [tuple(row) for row in candidates.collect()] == [(0, 1)]


def test_near_copies_match_brute_force(spark):
    dice = random.Random(5)
    texts = [None, "", "one", "one", "ONE two"]
    for size in (6, 40, 40, 300):
        base = _words(dice, size)
        for _ in range(12):
            copy = list(base)
            for _ in range(dice.randint(0, max(1, size // 12))):
                copy[dice.randrange(size)] = "edit" + str(dice.randrange(99))
            texts.append(" ".join(copy))
    rows = near.near_duplicates(_docs(spark, texts), near.NearDuplicates(words=2)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _groups_by_hand(texts, 2)


def test_fingerprints_estimate_similarity(spark):
    dice = random.Random(2)
    base = _words(dice, 400)
    texts = [" ".join(base), " ".join(base[:300] + _words(dice, 100)), " ".join(_words(dice, 400)), None, ""]
    prints = [r.fingerprint for r in fingerprint.fingerprints(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert prints[3] == prints[4] and {len(p) for p in prints} == {256}
    pairs = spark.createDataFrame([(prints[0], prints[k]) for k in range(3)], "a string, b string")
    same, edited, other = (r[0] for r in pairs.select(fingerprint.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and abs(edited - 0.6) < 0.15 and other < 0.1


def test_sources_meet_their_targets(spark):
    dice = random.Random(4)
    texts = [" ".join(_words(dice, dice.randint(1, 30))) for _ in range(400)] + [None, ""]
    docs = _docs(spark, texts, source=lambda i: [None, "a", "b", "b", "b"][i % 5])
    rows = mixing.source_mix(docs, mixing.repeating_weights(docs)).collect()
    assert len(rows) == len(texts) and max(r.mix_copies for r in rows) <= 3
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.mix_size * r.mix_copies for r in own) - own[0].mix_target) <= 15
    assert mixing.source_mix(docs.limit(0), mixing.repeating_weights(docs)).count() == 0


def _targets_by_hand(sizes, weights, cap=3):
    """Share by weight, fix what is above its limit, and share the rest again, until nothing is."""
    targets, left = {}, dict(sizes)
    while left:
        rest = sum(sizes.values()) - sum(targets.values())
        share = {s: rest * weights[s] / sum(weights[t] for t in left) for s in left}
        full = [s for s in left if share[s] > cap * sizes[s] + 1e-9]
        targets |= {s: cap * sizes[s] for s in full} or share
        left = {s: left[s] for s in full and left if s not in full}
    return targets


@pytest.mark.parametrize("sizes", [(100, 200), (7,), (0, 0, 0), (10, 0, 500, 10, 20, 30, 1), (100, 100, 100), (1, 1, 1, 1000), (50, 100, 150, 50)])
def test_targets_match_repeated_sharing(spark, sizes):
    names = "abcdefg"[: len(sizes)]
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    rows = spark.createDataFrame([(n, s, weights[n]) for n, s in zip(names, sizes, strict=True)], "source string, source_size long, weight int")
    found = {r.source: r.target for r in mixing.capped_targets(rows, 3).collect()}
    assert found == pytest.approx(_targets_by_hand(dict(zip(names, sizes, strict=True)), weights))


def test_sources_of_equal_size_per_weight_are_taken(spark):
    texts = ["word " * 10] * 10 + ["word " * 20] * 10
    docs = _docs(spark, texts, source=lambda i: "ab"[i // 10]).withColumn("mix_size", F.lit("clash"))
    rows = mixing.source_mix(docs, mixing.repeating_weights(docs)).collect()
    assert sum(r.mix_size * r.mix_copies for r in rows) == 300


def test_several_columns_of_targets_are_met_together(spark):
    cells = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 30.0), ("b", "x", 20.0), ("b", "y", 40.0)], "source string, lang string, mass double")
    wanted = {
        "source": spark.createDataFrame([("a", 60.0), ("b", 40.0)], "source string, target double"),
        "lang": spark.createDataFrame([("x", 50.0), ("y", 50.0)], "lang string, target double"),
    }
    taken = cells.join(mixing.balanced_rates(cells, wanted), ["source", "lang"]).withColumn("taken", F.col("mass") * F.col("rate"))
    for name, targets in wanted.items():
        sums = {r[0]: r[1] for r in taken.groupBy(name).agg(F.sum("taken")).collect()}
        assert sums == pytest.approx({r[0]: r.target for r in targets.collect()})
    beyond = wanted | {"lang": spark.createDataFrame([("x", 500.0), ("y", 50.0)], "lang string, target double")}
    with pytest.raises(ValueError, match="no mix"):
        mixing.balanced_rates(cells, beyond)


def test_languages_and_their_margins(spark):
    samples = {"aa": b"lorem ipsum dolor sit amet " * 20, "bb": "größere häuser stehen überall ".encode() * 20}
    texts = ["Dolor sit amet, lorem!", "Häuser stehen ÜBERALL.", None, "123 !?", "q"]
    rows = _docs(spark, texts).select(language.identify(F.col("text"), samples).alias("r")).collect()
    assert [r.r["lang"] for r in rows][:4] == ["aa", "bb", "und", "und"]
    assert [r.doc_id for r in language.in_known_language(_docs(spark, texts), samples).collect()] == [0, 1]


def test_quality_rules_tell_repeated_words_from_prose(spark):
    dice = random.Random(6)
    texts = [" ".join(_words(dice, 60)) + "." if i % 2 else "spam " * dice.randint(20, 60) for i in range(120)] + [None]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    rows = quality.quality_scores(_docs(spark, texts), labels, F.col("doc_id") < 80).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in rows if 80 <= r.doc_id < 120)


def test_main_text_leaves_out_what_stands_beside_it():
    # A made-up page.
    page = (
        "<nav><a>Home</a></nav><div class='cookie-notice'>We use cookies here</div><article><h1>Title &amp; more</h1>"
        "<p>First  <b>bold</b>\nwords.<div class=ad>Buy now</div><ul><li>One point here</ul></article>"
        "<section id=comments><p>I liked it a lot, thank you</p></section><footer>Imprint</footer>"
    )
    wanted = "Title & more\nFirst bold words.\nOne point here"
    assert html_text.region_text(page, html_text.RegionWeights()) == wanted
    assert html_text.region_text(page.replace("article>", "div>"), html_text.RegionWeights()) == wanted
    assert html_text.region_text("", html_text.RegionWeights()) == ""


@pytest.mark.parametrize(
    "advert",
    [
        "<p class=ad>Buy now<p>The next one.</p>",
        "<p class=ad>Buy now<div>The next one.</div>",
        "<div><p class=ad>Buy now</div>The next one.",
        "<ul><li class=ad>Buy now<li>The next one.</ul>",
        "<ul><li class=ad>Buy now</ul>The next one.",
        "<dl><dt class=ad>Buy now<dd>The next one.</dl>",
        "<table><tr><td class=ad>Buy now<td>The next one.</table>",
        "<table><tr class=ad><td>Buy now<tr><td>The next one.</table>",
    ],
)
def test_adverts_without_an_end_tag_end_where_html_ends_them(advert):
    # Made-up pages.
    page = f"<article><p>First words.</p>{advert}<p>Last words.</p></article>"
    assert html_text.region_text(page, html_text.RegionWeights(other_tag=-0.1)) == "First words.\nThe next one.\nLast words."


def test_a_part_left_open_ends_with_its_article():
    # A made-up page.
    page = "<main><p>First words here.</p><div class=ad>Buy now</main><p>Then many more words follow here.</p>"
    assert html_text.region_text(page, html_text.RegionWeights()) == "Then many more words follow here."


@pytest.mark.parametrize("opening", ["<article class='post category-social'>", "<main class=no-sidebar>", "<main id=related>", "<article role=search class=share>"])
def test_names_never_drop_an_article(opening):
    # A made-up page.
    page = f"<nav>Home</nav>{opening}<p>First words here.</p><p>Last words.</p></{opening[1:].split()[0]}><div class=comments>Nice</div>"
    assert html_text.region_text(page, html_text.RegionWeights()) == "First words here.\nLast words."


def test_named_sections_of_an_article_stay():
    # A made-up page.
    page = (
        "<article><p>First words here.</p><section id=side-effects><p>Some get tired.</p></section><h2 id=related-work>Related work</h2>"
        "<p>Others tried it.</p><section id=search><p>How we searched.</p></section><div class=related><p>See also there.</p></div>"
        "<p>Last words here.</p><div class=comments><p>I liked it a lot</p></div></article>"
    )
    wanted = "First words here.|Some get tired.|Related work|Others tried it.|How we searched.|See also there.|Last words here."
    assert html_text.region_text(page, html_text.RegionWeights()).split("\n") == wanted.split("|")


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        ("<article><p>Short one.</p></article><ol><li class=comment><article><p>A much longer comment than the text itself.</p></article></li></ol>", "Short one."),
        ("<article><p>First words here.</p><section class=comments><p>I liked it</p></section><p>Last words here.</p></article>", "First words here.|Last words here."),
        ("""<article><p class="a"">First words here.</p><p title=it's>Then more's here.</p></article>""", "First words here.|Then more's here."),
        ("<main><p>First words here.</p></main><aside data-url=/a/b/>See many other pages of this site too</aside>", "First words here."),
        ("<article><p>First <svg class=icon /> words here.</p><svg><title>Not text</title></svg><p>Last words.</p></article>", "First words here.|Last words."),
        ("<article><p title='a > b'>First words here.</p><p data-x = \"1 > 0\">Last words here.</p></article>", "First words here.|Last words here."),
    ],
)
def test_markup_of_real_pages(page, wanted):
    # Made-up pages.
    assert html_text.region_text(page, html_text.RegionWeights(other_tag=-0.1)).split("\n") == wanted.split("|")


@pytest.mark.parametrize("page", ["<b " * 100_000 + "'", "<b x='" * 50_000, "<p>a" * 50_000, "<a href=" * 50_000 + '"', "<!--" * 50_000, "<div class=x>" * 50_000])
def test_time_follows_the_length_of_a_page(page):
    start = time.perf_counter()
    html_text.region_text(page, html_text.RegionWeights())
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("seed", range(20))
def test_the_best_region_matches_trying_all(seed):
    dice = random.Random(seed)
    tags = {name: -dice.uniform(0.5, 4) for name in ("p", "div", "h1")}
    parts = [dice.choice(["word" * dice.randint(1, 2), "two words", "<p>", "<div>", "<h1>", "</div>"]) for _ in range(40)]
    # Words beside each other are one run.
    parts = [" ".join(run) if words else tag for words, run in itertools.groupby(parts, lambda x: x[0] != "<") for tag in (run if not words else [None])]
    score = [tags[part.strip("</>")] if part[0] == "<" else len(part.split()) for part in parts]
    start, end = max(((i, j) for i in range(len(parts)) for j in range(i, len(parts) + 1)), key=lambda cut: sum(score[cut[0] : cut[1]]))
    wanted = "\n".join(part for part in parts[start:end] if part[0] != "<")
    assert html_text.region_text("".join(parts), html_text.RegionWeights(tags=tags)) == wanted


def test_late_parts_of_a_long_text_count_for_its_language(spark):
    dice = random.Random(7)
    words = {lang: ["".join(dice.choices(letters, k=8)) for _ in range(2000)] for lang, letters in (("aa", "abcdefghijklm"), ("bb", "nopqrstuvwxyz"))}
    samples = {lang: " ".join(known).encode() for lang, known in words.items()}
    text = " ".join(dice.choices(words["bb"], k=30_000) + dice.choices(words["aa"], k=90_000))
    row = _docs(spark, [text]).select(language.identify(F.col("text"), samples).alias("r")).first()
    assert row.r["lang"] == "aa"


def test_language_samples_without_ids_are_drawn_from_all_rows(spark):
    texts = sorted(a + b + c for a in "abcdefghijklm" for b in "abcdefghijklm" for c in "abcdefghijklm")
    rows = spark.createDataFrame([(None, text, "aa") for text in texts], "doc_id long, text string, lang string")
    drawn = language.language_samples(rows)["aa"].decode().split()
    assert len(drawn) <= language.SAMPLE_DOCUMENTS
    assert {text[0] for text in drawn} > set("abc")


def test_language_samples_of_repeated_rows_are_limited_before_they_are_collected(spark, monkeypatch):
    collected = []
    iterate = DataFrame.toLocalIterator

    def counted(rows, *args, **kwargs):
        for row in iterate(rows, *args, **kwargs):
            collected.append(row)
            yield row

    monkeypatch.setattr(DataFrame, "toLocalIterator", counted)
    rows = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same text").alias("text"), F.lit("aa").alias("lang"))
    assert language.language_samples(rows)["aa"].startswith(b"same text")
    assert len(collected) == language.SAMPLE_DOCUMENTS
