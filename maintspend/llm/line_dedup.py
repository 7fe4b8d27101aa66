"""Removal of repeated lines, exact and near copies alike, across all documents.

A line is the set of its overlapping word groups. Two lines match when the sets'
Jaccard similarity reaches a threshold. All matches are found by an exact
similarity join: with every set in the same order, rarest groups first, matching
sets share a group among their first few; the sizes of the sets and the place of
the shared group rule out most other pairs, and the rest are compared in full.
Of matching lines the one that comes first stays. Only Spark expressions and
joins are used.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintspend.llm.steps import freed_shuffles, stored
from maintspend.session import checkpoint_dir

# Arrays are unfolded by the "outer" generators throughout: for the others Spark adds a
# filter on the array's size, which would compute the array a second time.

_BUCKETS = 1 << 14  # counters for the rarity of word groups, shared by hash
_MARKS = 24  # log2 of the bits that tell tasks which lines or groups are wanted
_MARKED = 2_000_000  # with more hashes than this the bits would rule out too little


def text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Non-blank lines of all texts: ``doc``, ``line`` (from 0), ``content`` (trimmed, lower case) and its hash ``key``."""
    split = docs.select(F.col(id_col).alias("doc"), F.posexplode_outer(F.split(text_col, "\n")).alias("line", "content"))
    return split.withColumn("content", F.lower(F.btrim("content", F.lit(" \t\r\f\x0b")))).filter("content <> ''") \
        .withColumn("key", F.xxhash64("content"))


def different_lines(lines: DataFrame) -> DataFrame:
    """One row per different line: ``key``, its ``first`` place, how many ``copies`` there are, and its ``content``."""
    return lines.groupBy("key").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("copies"),
                                    F.min("content").alias("content"))


def _marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose hash in ``column`` is among those in the only column of ``wanted``, and a few others.

    Every task gets a bit for each hash, in at most 2^18 numbers of 64 bits, however many hashes there are.
    """
    # Rare word groups have the lowest bits of their hashes in common, so others are used.
    at, bit = f"shiftright({{}}, 26) & {(1 << _MARKS - 6) - 1}", "int(shiftright({}, 20) & 63)"
    marks = wanted.toDF("_hash").groupBy(F.expr(at.format("_hash")).alias("_at")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, {bit.format('_hash')})")).alias("_marks"))
    return rows.join(F.broadcast(marks), F.expr(at.format(column)) == F.col("_at")) \
        .filter(F.getbit("_marks", F.expr(bit.format(column))) == 1).drop("_at", "_marks")


def _group(shingle: int) -> str:
    """Hash of the group of ``shingle`` ``words`` from place ``i``."""
    return f"xxhash64({', '.join(f'words[i + {k}]' for k in range(shingle))})"


def _groups(lines: DataFrame, shingle: int) -> DataFrame:
    """Add ``groups``: hashes of the line's groups of ``shingle`` words; a shorter line is one group."""
    return lines.withColumn("words", F.split("content", " ")).withColumn("groups", F.expr(f"""
        CASE WHEN size(words) < {shingle} THEN array(key)
        ELSE transform(sequence(0, size(words) - {shingle}), i -> {_group(shingle)}) END"""))


def _rarity(lines: DataFrame, shingle: int) -> list[int]:
    """For each counter the rank of its count among all counts, from the rarest."""
    # Unfolding places rather than finished groups keeps the hashing in generated code.
    placed = lines.select("key", F.split("content", " ").alias("words")).select("key", "words", F.explode_outer(
        F.expr(f"sequence(0, greatest(size(words) - {shingle}, 0))")).alias("i"))
    bucket = f"int((CASE WHEN size(words) < {shingle} THEN key ELSE {_group(shingle)} END) & {_BUCKETS - 1})"
    counts = placed.select(F.expr(bucket).alias("bucket")).groupBy("bucket").count().collect()
    by_count = {c: rank for rank, c in enumerate(sorted({r["count"] for r in counts}))}
    table = [0] * _BUCKETS
    for row in counts:
        table[row["bucket"]] = by_count[row["count"]]
    return table


def _ordered(grouped: DataFrame, rarity: list[int]) -> DataFrame:
    """Add ``tokens``: the distinct groups as numbers that sort by rarity, then hash."""
    ranks = json.dumps([rank << 48 for rank in rarity])
    return grouped.withColumn("ranks", F.from_json(F.lit(ranks), "array<bigint>")).withColumn("tokens", F.expr(f"""
        sort_array(array_distinct(transform(groups, g ->
            ranks[int(g & {_BUCKETS - 1})] | (g & {(1 << 48) - 1}L))))""")).drop("ranks")


def line_sets(lines: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """``different_lines`` with, instead of their content, the size ``n`` of their set, the
    ``prefix``, those of its rarest groups of which it shares one with every match, and ``parity``.

    Bit i of ``parity`` tells whether an odd number of the set's groups fall on i by their hash.
    """
    sized = _ordered(_groups(lines, shingle), _rarity(lines, shingle)).withColumn("n", F.size("tokens"))
    prefix = F.slice("tokens", F.lit(1), (F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1).cast("int"))
    parity = F.expr("aggregate(tokens, 0L, (bits, t) -> bits ^ shiftleft(1L, int(t & 63)))")
    return sized.select("key", "first", "copies", "n", prefix.alias("prefix"), parity.alias("parity"))


def _plausible(a: str, b: str, similarity: float):
    """Length, positional and parity filter for two entries that share a group."""
    n, m, i, j = (F.col(f"{side}.{name}") for name in ("n", "at") for side in (a, b))
    # Sets of sizes n and m match only with an overlap of similarity / (1 + similarity) * (n + m),
    # so at most (1 - similarity) / (1 + similarity) * (n + m) groups are in one of them alone.
    # Every parity bit that differs takes one such group.
    return (F.least(n, m) >= similarity * F.greatest(n, m) - 1e-9) \
        & (F.least(i, j) + F.least(n - i, m - j) >= similarity / (1 + similarity) * (n + m) - 1e-9) \
        & (F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))
           <= (1 - similarity) / (1 + similarity) * (n + m) + 1e-9)


def _confirmed(pairs: DataFrame, lines: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Keys of the ``later`` lines of those pairs whose whole sets are similar enough."""
    pairs = stored(pairs.distinct(), "line-pairs")
    wanted = pairs.select("earlier").union(pairs.select("later")).distinct().toDF("key")
    paired = _marked(lines, "key", wanted) if pairs.count() <= _MARKED // 2 else lines.join(wanted, "key", "left_semi")
    sets = _groups(paired, shingle).select("key", F.array_distinct("groups").alias("groups"))
    shared = F.size(F.array_intersect("groups_a", "groups_b"))
    either = F.size("groups_a") + F.size("groups_b") - shared
    return stored(pairs.join(sets.toDF("earlier", "groups_a"), "earlier").join(sets.toDF("later", "groups_b"), "later")
                  .filter(shared >= similarity * either - 1e-9).select(F.col("later").alias("key")).distinct(), "matched-lines")


def lines_with_earlier_match(known: DataFrame, lines: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Keys of the ``different_lines`` that match another one with an earlier first place; ``known`` are their ``line_sets``.

    Nearly all groups that occur in one prefix only are left out at once. Every line is then compared with the earliest line that it shares a group
    with, which settles nearly all of a large set of near copies at one pair a
    line. Only lines still open are then joined with all earlier ones.
    """
    entries = known.select("key", "first", "n", "parity", F.posexplode_outer("prefix").alias("at", "token"))
    common = stored(entries.groupBy("token").count().filter("count > 1").select("token"), "common-groups")
    shared = _marked(entries, "token", common) if common.count() <= _MARKED else entries.join(common, "token", "left_semi")
    entries = stored(shared.select("token", F.struct("first", "key", "n", "at", "parity").alias("entry")), "line-entries")
    earliest = entries.groupBy("token").agg(F.min("entry").alias("a"))

    def pairs(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b, "token").filter((F.col("a.first") < F.col("b.first")) & _plausible("a", "b", similarity)) \
            .select(F.col("a.key").alias("earlier"), F.col("b.key").alias("later"))

    later = entries.withColumnRenamed("entry", "b")
    settled = _confirmed(pairs(earliest, later), lines, shingle, similarity)
    still_open = later.join(settled, F.col("b.key") == F.col("key"), "left_anti")
    return settled.union(_confirmed(pairs(entries.withColumnRenamed("entry", "a"), still_open), lines, shingle, similarity))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                   similarity: float = 0.8) -> DataFrame:
    """Every line that matches an earlier one: ``doc`` and ``line`` (from 0).

    Lines are ordered by document id, then place. A line goes if any earlier
    line matches it, whether or not that one stays. Lines of fewer than
    ``shingle`` words match only equal ones. Words are what stands between
    spaces; case and outer white space don't count, blank lines never match, null and empty texts have no lines. Equal
    lines are recognised by a 64-bit hash.
    """
    checkpoint_dir(docs.sparkSession)
    lines = text_lines(docs, id_col, text_col)
    places = lines.select("key", F.struct("doc", "line").alias("place"))
    with freed_shuffles(docs.sparkSession):
        # Every later step needs a line only once, and none has to split the texts again.
        different = stored(different_lines(lines), "different-lines")
        known = stored(line_sets(different, shingle, similarity), "line-sets")
        later = lines_with_earlier_match(known, different, shingle, similarity)
    # Of a line's places all but the first go, and the first too if another line came before it.
    judged = known.join(later.withColumn("gone", F.lit(True)), "key", "left").filter("gone OR copies > 1") \
        .select("key", F.when(F.col("gone").isNull(), F.col("first")).alias("stays"))
    return places.join(judged, "key").filter(~F.col("place").eqNullSafe(F.col("stays"))).select("place.*")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                          similarity: float = 0.8) -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` cut from their texts, and ``removed_lines`` (array<int>).

    All rows and other columns stay as they are; ``id_col`` has to be unique.
    """
    gone = repeated_lines(docs, id_col, text_col, shingle, similarity) \
        .groupBy(F.col("doc").alias(id_col)).agg(F.sort_array(F.collect_list("line")).alias("removed_lines"))
    marked = docs.drop("removed_lines").join(gone, id_col, "left").select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines")
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    return marked.withColumn(text_col, F.when(F.col("removed_lines").isNull(), F.col(text_col)).otherwise(left)) \
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
