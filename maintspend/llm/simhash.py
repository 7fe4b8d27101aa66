"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most word shingles of the
text have it set in their hash; texts whose fingerprints differ in few bits are
near copies. All pairs within the allowed distance are found through variants
with one deleted bit: cut into ``distance // 2 + 1`` segments, two such
fingerprints differ by at most one bit in at least one segment, so that segment
without that bit is equal in both. An equality join on these variants proposes
pairs and the bit distance confirms them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintspend.llm.components import connected_components
from maintspend.llm.words import byte_texts, spaced_words
from maintspend.session import checkpoint_dir

BITS = 64
_CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash over XXH64 of the text's word shingles, repeats included.

    A text with fewer words than a shingle counts as one shingle of all its
    words; one without words has fingerprint 0.
    """
    words = spaced_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
        else iter([b" ".join(words)])
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, _CHUNK):
        part = hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """``fingerprint`` of a string column as a signed bigint with the same bits."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t, shingle, seed) for t in byte_texts(texts)),
                             dtype=np.uint64, count=len(texts))
        return pa.array(values.view(np.int64))

    return fingerprints(text)


def _segments(distance: int) -> list[tuple[int, int, int]]:
    """First bit, end and signed mask of each segment, as even in width as they get."""
    n = distance // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    return [(lo, hi, m - (1 << BITS) if m >> (BITS - 1) else m) for lo, hi, m in zip(edges, edges[1:], masks)]


def near_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Every pair of different fingerprints at most ``distance`` bits apart, once.

    ``prints`` has one column of distinct, non-null bigint fingerprints; the
    result has columns ``a`` < ``b``.
    """
    segments = _segments(distance)
    one_less = [F.col("fp").bitwiseAND(F.lit(mask)).bitwiseAND(F.lit(~(1 << bit) if bit < 63 else (1 << 63) - 1))
                for lo, hi, mask in segments for bit in range(lo, hi)]
    variants = prints.toDF("fp").select("fp", F.posexplode(F.array(*one_less)).alias("bit", "rest"))
    a, b = variants.alias("a"), variants.alias("b")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    # A pair can share several variants; it counts only at the first segment that
    # qualifies, and there at its first bit when the segments are equal.
    turn = F.lit(False)
    for lo, hi, mask in reversed(segments):
        inside = differing.bitwiseAND(F.lit(mask))
        turn = F.when(F.bit_count(inside) <= 1,
                      F.col("a.bit").between(lo, hi - 1) & ((inside != 0) | (F.col("a.bit") == lo))).otherwise(turn)
    return a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(differing) <= distance) & turn) \
        .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns ``doc_id`` (bigint), ``fingerprint`` (bigint) and ``component_id``,
    the smallest id reachable over links of at most ``distance`` bits, the row's
    own included. Null and empty texts have fingerprint 0 and link like others.
    Equal fingerprints meet once in the search for links, so large groups of
    copies cost one row there. Repeated rows are returned as often as they occur.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                         fingerprint_column(F.col(text_col), shingle).alias("fingerprint"))
    marked = marked.checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    pairs = near_pairs(firsts.select("fingerprint"), distance)
    linked = connected_components(pairs)
    # Components are named by fingerprint; each takes the smallest id of its members.
    member = firsts.join(linked, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = member.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
