"""Document fingerprints: one-permutation MinHash with optimal densification, in packed 4-bit values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import WHITE_SPACE, let

SHINGLE_WORDS = 5
# The top 8 bits of a shingle's hash name its bin; the low 4 bits of a bin's smallest hash are kept.
BINS = 256
BIN_SHIFT = 56
KEPT_VALUES = 16
# Multiplier and offset of each probe of an empty bin; odd multipliers visit every bin once.
PROBES = [(2 * ((t * 7919) % 128) + 1, (t * 104729) % BINS) for t in range(1, 17)]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words`` lower-cased words; a shorter text is one shingle, also an empty one."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))

    def runs(hashes: Column) -> Column:
        # Past the end of a short text the hashes are null, which xxhash64 passes over.
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]))

    return let(F.transform(F.split(trimmed, WHITE_SPACE), lambda w: F.xxhash64(w)), runs)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text: one hexadecimal digit for each of 256 bins.

    Each shingle is hashed once and falls into one bin. Sorted hashes put a
    bin's smallest first. An empty bin borrows from the first filled bin of its
    own probe sequence. Equal texts have equal fingerprints; null texts have
    that of the empty text.
    """

    def bin_of(h: Column) -> Column:
        return (F.shiftright(h, BIN_SHIFT) + BINS // 2).cast("int")

    def smallest(hashes: Column) -> Column:
        """The first hash of each bin: its top bits differ from those of the hash before, if there is one."""
        changed = lambda h, i: F.shiftright(h.bitwiseXOR(F.get(hashes, i - 1)), BIN_SHIFT)
        return F.filter(hashes, lambda h, i: ~changed(h, i).eqNullSafe(F.lit(0).cast("long")))

    def digit(h: Column) -> Column:
        return F.hex(h.bitwiseAND(F.lit(KEPT_VALUES - 1)))

    def spread(minima: Column) -> Column:
        """All bins in order, a blank where no shingle fell."""
        width = lambda h, i: F.coalesce(bin_of(F.get(minima, i + 1)), F.lit(BINS)) - bin_of(h)
        filled = F.array_join(F.transform(minima, lambda h, i: F.rpad(digit(h), width(h, i), F.lit(" "))), "")
        return F.split(F.lpad(filled, F.lit(BINS), F.lit(" ")), "")

    def densified(minima: Column, bins: Column) -> Column:
        def borrowed(b: Column) -> Column:
            probes = [F.get(bins, (b * a + c).bitwiseAND(F.lit(BINS - 1))) for a, c in PROBES]
            # Few bins are filled if all probes fail: then a ranking of them by hash decides.
            ranked = F.array_min(F.transform(minima, lambda h: F.struct(F.xxhash64(b, bin_of(h)), digit(h).alias("digit"))))
            return F.coalesce(*[F.nullif(p, F.lit(" ")) for p in probes], ranked["digit"])

        return F.transform(bins, lambda v, b: F.when(v != " ", v).otherwise(borrowed(b)))

    minima = let(F.sort_array(shingle_hashes(text, words)), smallest)
    return F.lower(let(minima, lambda m: F.array_join(let(spread(m), lambda bins: densified(m, bins)), "")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two fingerprints' shingle sets.

    Different shingles share a 4-bit value once in 16 times; that share of the
    equal digits is taken out.
    """
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda equal: equal))
    chance = 1 / KEPT_VALUES
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fingerprint`` of every row; other columns are not read, and repeated rows stay repeated."""
    return docs.select(id_col, fingerprint(F.col(text_col)).alias("fingerprint"))
