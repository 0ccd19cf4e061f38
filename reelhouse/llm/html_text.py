"""Main text of web pages: the contiguous region with the largest sum of word and tag scores.

Words score positive and tags negative, by weights learned from pages that
mark their article. One scan over the page finds the best region.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pages from which weights are learned, at most about this many.
LESSON_PAGES = 2000
LEAST_SEEN = 5
HASH_STEPS = 1 << 30

# The rest of a tag after its name. Only right after an equals sign does a quote open a value. Nothing
# here is ever tried twice, so the time follows the page's length.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
    rf"|<(?P<raw>script|style|noscript|template|textarea|iframe)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<svg\b{ATTRIBUTES}(?:(?<=/)>|>.*?(?:</svg\s*>|\Z))"
    rf"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9-]*)(?P<attributes>{ATTRIBUTES})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
WORDS = re.compile(r"\S+")
SPACE = re.compile(r"\s+")
NAMING = re.compile(r"""(?<![\w-])(class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements that only style words; every other tag ends a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the article's text.
APART = frozenset("aside button dialog footer form head menu nav select title".split())
ARTICLE = frozenset(["article", "main"])
# Tags that may be left out: these elements end an open paragraph, unless it is outside of the innermost cell or button.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
CELLS = ("td", "th", "caption")
AROUND_PARAGRAPH = (*CELLS, "button", "object")
# For each element, the open ones that end when it begins, and the elements within which they are looked for.
ROW_GROUPS = ("tbody", "thead", "tfoot")
ENDS_SIBLING = (
    {"li": (("li",), ("ul", "ol", "menu"))}
    | dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",)))
    | dict.fromkeys(CELLS, (CELLS, ("table",)))
    | {"tr": (("tr", "caption"), ("table",))}
    | dict.fromkeys(ROW_GROUPS, ((*ROW_GROUPS, "tr", "caption"), ("table",)))
)
TABLE_PARTS = frozenset(["table", "tr", *CELLS, *ROW_GROUPS])
# Whole values of class, id, role, aria-label or itemprop that name parts beside the article. Parts of
# values say too little: "no-sidebar", "side-effects" and "related-work" name the article and its sections.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertisements advertising ad-container ad-slot adsbygoogle sponsored promo".split())
# What readers wrote, and where they write it, within the article or after it.
COMMENT_NAMES = frozenset("comments comment-list commentlist comments-area comment-section comment-respond disqus disqus_thread".split())
PART_NAMES = COMMENT_NAMES | frozenset(
    "nav navbar navigation main-nav site-nav menu main-menu breadcrumb breadcrumbs pagination pager sidebar toolbar site-footer masthead "
    "site-header topbar replies respond related related-posts related-articles recommended share share-buttons sharing social social-links social-share newsletter "
    "newsletter-signup subscribe signup skip-link".split()
)
# These name parts of articles too, such as a note or the section about a search.
OUTER_NAMES = frozenset(
    "banner cookie cookies cookie-notice cookie-banner cookie-consent consent gdpr notice popup modal side widget footer login search "
    "complementary contentinfo alert comment".split()
)
APART_NAMES = ADVERT_NAMES | PART_NAMES | OUTER_NAMES
# Elements that are never left out because of a name; ids of headings repeat their text.
NEVER_NAMED = ARTICLE | frozenset("html body h1 h2 h3 h4 h5 h6".split())


@dataclass(frozen=True)
class RegionWeights:
    """Scores of a word and of each kind of tag."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    other_tag: float = -0.5


# No region crosses the edge of a marked article.
EDGE = "article edge"
EDGE_SCORE = -1e6


@dataclass
class _Token:
    """A run of words (``text``) or a tag (``name``).

    ``apart`` is what belongs to menus, adverts and the like. ``doubtful`` are
    parts of an article with a name that is usual for parts beside it.
    """

    text: str = ""
    name: str = ""
    apart: bool = False
    doubtful: bool = False
    in_article: bool = False


class _OpenElements:
    """The elements open at a place of the page, outermost first; they end where HTML ends them, with or without an end tag."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # for each name, where it is in ``names``

    def _last(self, names: Iterable[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def _cut(self, place: int) -> None:
        while len(self.names) > place:
            self.places[self.names.pop()].pop()

    def in_article(self) -> bool:
        return any(self.places[name] for name in ARTICLE)

    def make_room(self, name: str) -> None:
        """End what cannot stay open when the element ``name`` begins."""
        if name in ENDS_SIBLING:
            siblings, parents = ENDS_SIBLING[name]
            limit = self._last((*parents, *ARTICLE))
            ended = [self.places[s][-1] for s in siblings if self.places[s] and self.places[s][-1] > limit]
            if ended:
                self._cut(min(ended))
        if name in ENDS_PARAGRAPH and self.places["p"] and self.places["p"][-1] > self._last((*AROUND_PARAGRAPH, *ARTICLE)):
            self._cut(self.places["p"][-1])

    def begin(self, name: str) -> None:
        self.places[name].append(len(self.names))
        self.names.append(name)

    def end(self, name: str) -> None:
        """End the innermost element ``name`` and all within it; a stray end tag does not reach out of an article or a cell."""
        if not self.places[name]:
            return
        place = self.places[name][-1]
        around = () if name in ARTICLE else ARTICLE if name in TABLE_PARTS else (*ARTICLE, *CELLS)
        if place == len(self.names) - 1 or place > self._last(around):
            self._cut(place)


def _tokens(page: str) -> list[_Token]:
    """The page as words and tags.

    A part beside the article ends with its element, or with an article that
    begins. Among comments it does not: there each comment may be an article.
    """
    found: list[_Token] = []
    elements = _OpenElements()
    # How many elements are open around the outermost part beside the article, and around the outermost doubtful one.
    apart: int | None = None
    doubtful: int | None = None
    among_comments = False
    position = 0

    def words(until: int) -> None:
        if until > position:
            found.append(_Token(page[position:until], "", apart is not None, doubtful is not None, elements.in_article()))

    for tag in TOKENS.finditer(page):
        words(tag.start())
        position = tag.end()
        if not tag["name"]:
            continue
        name, closing = tag["name"].lower(), bool(tag["close"])
        lone = name in VOID
        before, was_apart, was_doubtful = elements.in_article(), apart is not None, doubtful is not None
        if closing:
            elements.end(name)
        else:
            elements.make_room(name)
        if apart is not None and len(elements.names) <= apart:
            apart = None
        if doubtful is not None and len(elements.names) <= doubtful:
            doubtful = None
        if not closing and not lone:
            if apart is None and _is_apart(name, tag["attributes"], before):
                apart = len(elements.names)
                among_comments = _is_named(name, tag["attributes"], COMMENT_NAMES | {"comment"})
            if doubtful is None and before and _is_named(name, tag["attributes"], PART_NAMES, ("class", "role")):
                doubtful = len(elements.names)
            elements.begin(name)
        inside = elements.in_article()
        if name in ARTICLE and before != inside and not (apart is not None and among_comments):
            apart = doubtful = None
            found.append(_Token(name=EDGE))
        else:
            # The end tag of a part still belongs to it.
            left_out, doubted = apart is not None or (closing and was_apart), doubtful is not None or (closing and was_doubtful)
            found.append(_Token("", name, left_out, doubted, inside))
    words(len(page))
    return found


def _is_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is left out. Inside an article only its tag, or a name for adverts or comments, says so."""
    if name in APART or (name == "header" and not in_article):
        return True
    if in_article:
        return _is_named(name, attributes, ADVERT_NAMES, ("class",)) or _is_named(name, attributes, COMMENT_NAMES, ("class", "id"))
    return _is_named(name, attributes, APART_NAMES)


def _is_named(name: str, attributes: str, names: frozenset[str], by: tuple[str, ...] = ("class", "id", "role", "aria-label", "itemprop")) -> bool:
    """Whether one of the attributes ``by`` has a value among ``names``."""
    if "=" not in attributes or name in NEVER_NAMED:
        return False
    given = ((kind.lower(), (a or b or c).lower()) for kind, a, b, c in NAMING.findall(attributes))
    return any(kind in by and not names.isdisjoint(value.split() if kind in ("class", "role") else [value.strip()]) for kind, value in given)


def region_text(page: str, weights: RegionWeights) -> str:
    """The best region's text: white space within a block is one blank, blocks are lines.

    Doubtful parts score nothing: they stay between other text of the article,
    and the region ends before them where no more text follows.
    """
    tokens = _tokens(page)
    best = total = 0.0
    start = first = last = 0
    for i, token in enumerate(tokens):
        if token.apart or token.doubtful:
            pass
        elif token.text:
            total += weights.word * len(WORDS.findall(token.text))
        else:
            total += EDGE_SCORE if token.name == EDGE else weights.tags.get(token.name, weights.other_tag)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    blocks, parts = [], []
    for token in [*tokens[first:last], _Token(name="end")]:
        if token.text:
            parts.append("" if token.apart else token.text)
        elif token.name == "br" or (token.apart and token.name in INLINE):
            parts.append(" ")
        elif token.name not in INLINE:
            if block := SPACE.sub(" ", html.unescape("".join(parts))).strip():
                blocks.append(block)
            parts = []
    return "\n".join(blocks)


def _lesson(page: str) -> Counter:
    """Words and tags by kind, inside and outside of the marked article; parts known to be apart teach nothing."""
    counts: Counter = Counter()
    for token in _tokens(page):
        if not token.apart and not token.doubtful and token.name != EDGE:
            counts[token.name, token.in_article] += 1 if token.name else len(WORDS.findall(token.text))
    return counts


def learn_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> RegionWeights:
    """Weights from pages that mark their article with ``<article>`` or ``<main>``.

    A tag's score is the logarithm of how much more often it occurs inside
    articles than outside, and at most slightly below 0: no tag attracts the
    region. About ``LESSON_PAGES`` pages, chosen by a hash of
    their id, are learned from. Tags that are met there less than
    ``LEAST_SEEN`` times score -0.5, as do all without marked pages.
    """
    marked = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("page")).filter(F.col("page").rlike(r"(?i)<(article|main)\b"))
    share = LESSON_PAGES * HASH_STEPS // max(1, pages.count())
    drawn = marked.filter(F.pmod(F.xxhash64("id"), F.lit(HASH_STEPS)) <= share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column("page"):
                total.update(_lesson(page.as_py()))
        names = ["name", "inside", "n"]
        columns = [pa.array([k[0] for k in total], pa.string()), pa.array([k[1] for k in total], pa.bool_()), pa.array(list(total.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names)

    kinds = drawn.mapInArrow(count, "name string, inside boolean, n long").groupBy("name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    )
    # Pages may invent names of tags; those met less often than this say nothing.
    seen = {row["name"]: (row["inside"] + 1, row["n"] - row["inside"] + 1) for row in kinds.filter(F.col("n") >= LEAST_SEEN).collect()}
    return RegionWeights(tags={name: min(-0.02, math.log(inside / outside)) for name, (inside, outside) in seen.items() if name})


def main_text(page: Column, weights: RegionWeights) -> Column:
    """The main text of a page's whole HTML; null and empty pages, and pages without one, give an empty text."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([region_text(p.as_py() or "", weights) for p in pages], pa.string())

    return extract(page)
