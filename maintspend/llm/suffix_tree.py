"""Language-model scores from a probabilistic suffix tree over words.

The tree's nodes are contexts: the last word, the last two words and so on. A
context is kept when it was seen often enough to tell, the shorter context above
it is kept and its next words differ from that one's by more than chance explains.
Contexts are as long as that holds. Each text position is scored in its longest
kept context. A node lists the next words seen in it more than once; the rest of
its mass goes to the distribution of the node above (Witten-Bell smoothing), and at
the root to smoothed word frequencies, so every node is a proper distribution.

The thresholds are fixed counts, so the tree grows with the corpus; it is a table
with one row per word group. A probability is a product of what the position's
word groups contribute: the word's frequency, and for every context above the
word the mass passed on by it or the correction for a listed word. So the score
of a text is the sum of the table's logarithms over all its word groups, found by
one join. Words and groups are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from maintspend.llm.bit_table import bit_table, has_bit
from maintspend.llm.sharing import shared
from maintspend.llm.steps import ScratchTables, stored

END = b""  # closes every text, and is the context of its first word
_END_HASH = np.uint64(xxhash.xxh64_intdigest(END))
MIN_CONTEXT = 10  # times a context must have been seen
MIN_LISTED = 2  # times a next word must have been seen in its context
COMMON = 1 << 22  # word groups seen at least once in COMMON tokens are looked up inside the tasks
_HELD_TEXTS = 1000  # texts that a task splits at once
_HELD_TOKENS = 1 << 19  # tokens whose word groups a task handles at once
_PART_SCHEMA = "doc_id bigint, version int, n_tokens bigint, n_known bigint, base double, score double, others array<bigint>"


@dataclass
class SuffixTree:
    """``groups`` has one row per word group that changes a score, by its hash ``key``.

    ``base`` is the log10 frequency of a single word, ``listed`` the correction
    where the group's last word is listed in the context of the words before it,
    ``rest`` the mass that the group as a context passes on; each is null where
    it doesn't apply. ``n`` is how often the group was seen.
    """

    groups: DataFrame
    depth: int
    total: int
    unseen: float  # log10 frequency of a word that was never seen


def group_key(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of a word group from the hashes of the group without its last and without its first word."""
    key = context * np.uint64(0x9E3779B97F4A7C15) + last
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(29))


@F.arrow_udf(BinaryType())
def word_hashes(texts: pa.Array) -> pa.Array:
    """64-bit hashes of the words of every text and of the end that closes it, packed; null is an empty text."""
    # Copies, since some of Arrow's text functions misread slices.
    parts = [_hashed(texts.take(pa.array(range(i, min(i + _HELD_TEXTS, len(texts)))))) for i in range(0, len(texts), _HELD_TEXTS)]
    offsets = np.append(0, np.cumsum(np.concatenate([size for size, _ in parts])) * 8).astype(np.int32) if parts else np.zeros(1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(h for _, h in parts))])


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and the hashes of all of them."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null(""))))
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[coded.indices.to_numpy()]
    size = lists.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(size)
    # A text without words is split into one empty word, which is an end already.
    unclosed = hashes[ends - 1] != _END_HASH
    return size + unclosed, np.insert(hashes, ends[unclosed], _END_HASH)


def hashed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``words``, the ``word_hashes``, of all texts, stored for the many passes over them."""
    return _stored(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), word_hashes(text_col).alias("words")))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in groups, with the tokens per text and all word hashes, an end before the first text.

    The last column holds the word hashes.
    """
    before = np.array([_END_HASH], np.uint64)
    for batch in batches:
        words = batch.column(batch.num_columns - 1).cast(pa.large_binary())
        _, offsets, packed = words.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1] // 8
        values = np.frombuffer(packed, np.uint64, ends[-1]) if len(words) else np.empty(0, np.uint64)
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + _HELD_TOKENS, "right")) - 1)
            yield batch.slice(start, stop - start), np.diff(ends[start:stop + 1]), np.append(before, values[ends[start]:ends[stop]])
            start = stop


def word_groups(x: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of 1 to ``longest`` words: places of their last words, hashes, and the hashes they are made of.

    ``x`` has whole texts one after another, with an end before the first; no group reaches over an end.
    """
    at, keys = np.arange(1, len(x)), x
    yield at, x[1:], np.zeros(len(x) - 1, np.uint64), x[1:]
    inside = np.ones(len(x), bool)
    for words in range(2, longest + 1):
        context, last = keys[:-1], keys[1:]
        keys = group_key(context, last)
        # Words between the first and the last must not be an end.
        inside = np.ones(len(keys), bool) if words == 2 else inside[:-1] & inside[1:] & (x[words - 2:-1] != x[0])
        yield np.flatnonzero(inside) + words - 1, keys[inside], context[inside], last[inside]


def _stored(table: DataFrame) -> DataFrame:
    return stored(table, "suffix-tree", compression="zstd")


def train(texts: DataFrame) -> SuffixTree:
    """The tree of all contexts in ``hashed_texts`` that tell more than the context above them.

    A context is kept when its counts, compared with those of the context above it, save more
    than one nat on the texts for every next word listed (Akaike's criterion). Contexts grow by a word, with one more
    pass over the texts, until none is kept.
    """

    def counted(words: int, contexts: np.ndarray | None = None, lasts: np.ndarray | None = None) -> DataFrame:
        """How often each group of ``words`` was seen, leaving out most whose parts are too rare."""
        known = shared((contexts, lasts))

        def count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, _, x in _chunks(batches):
                *_, (_, keys, context, last) = word_groups(x, words)
                if words > 1:
                    use = has_bit(known.value[0], context) & has_bit(known.value[1], last)
                    keys, context, last = keys[use], context[use], last[use]
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.record_batch({"context": pa.array(context[first].view(np.int64)), "last": pa.array(last[first].view(np.int64)),
                                       "n": pa.array(n, pa.int64())})

        return texts.select("words").mapInArrow(count_groups, "context bigint, last bigint, n bigint") \
            .groupBy("context", "last").agg(F.sum("n").alias("n"))

    @F.arrow_udf("bigint")
    def key_of(context: pa.Array, last: pa.Array) -> pa.Array:
        context, last = (np.asarray(a).view(np.uint64) for a in (context, last))
        return pa.array(group_key(context, last).view(np.int64))

    scratch = ScratchTables(texts.sparkSession)
    seen = scratch.keep(counted(1))
    total, distinct = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    mass = total + 0.1 * (distinct + 1)
    none = F.lit(None).cast("double")
    # Groups with the probability p of their last word after the words before it, and its share in what was counted there.
    known = seen.select(F.col("last").alias("key"), "n", ((F.col("n") + 0.1) / mass).alias("p"), (F.col("n") / total).alias("share"))
    parts = [known.select("key", "n", F.log10("p").alias("base"), none.alias("listed"), none.alias("rest"))]
    known = known.filter(F.col("n") >= MIN_LISTED)
    candidates = known.filter(F.col("n") >= MIN_CONTEXT).select(F.col("key").alias("context"), F.col("n").alias("times"))
    words = 1
    while not candidates.isEmpty():
        words += 1
        listed = scratch.keep(counted(words, bit_table(candidates.withColumnRenamed("context", "key"), spare=16), bit_table(known, spare=16))
                         .filter(F.col("n") >= MIN_LISTED)
                         .join(known.select(F.col("key").alias("last"), F.col("p").alias("above"), "share"), "last"))
        left = F.col("times") - F.col("in_list")
        left_share = F.greatest(1 - F.col("share"), F.lit(1e-12))
        saved = F.col("surprise") - F.col("in_list") * F.log("times") \
            + F.when(left > 0, left * F.log(left / F.col("times") / left_share)).otherwise(0)
        contexts = scratch.keep(listed.groupBy("context").agg(
            F.sum("n").alias("in_list"), F.count("*").alias("kinds"), F.sum("share").alias("share"),
            F.sum(F.col("n") * F.log(F.col("n") / F.col("share"))).alias("surprise"))
            .join(candidates, "context")
            .filter(saved > F.col("kinds"))
            .select("context", "times", (F.col("times") + F.col("kinds")).alias("all"),
                    ((left + F.col("kinds")) / (F.col("times") + F.col("kinds"))).alias("rest")))
        p = F.col("n") / F.col("all") + F.col("rest") * F.col("above")
        known = scratch.keep(listed.join(contexts, "context").select(
            key_of("context", "last").alias("key"), "n", p.alias("p"), (F.col("n") / F.col("times")).alias("share"),
            F.log10(p / F.col("rest") / F.col("above")).alias("listed")))
        candidates = scratch.keep(listed.filter(F.col("n") >= MIN_CONTEXT)
                                  .join(contexts.select(F.col("context").alias("last")), "last", "left_semi")
                                  .select(key_of("context", "last").alias("context"), F.col("n").alias("times")))
        parts += [known.select("key", "n", none.alias("base"), "listed", none.alias("rest")),
                  contexts.select(F.col("context").alias("key"), F.col("times").alias("n"), none.alias("base"),
                                  none.alias("listed"), F.log10("rest").alias("rest"))]
    groups = parts[0]
    for part in parts[1:]:
        groups = groups.union(part)
    groups = _stored(groups.groupBy("key").agg(*[F.max(c).alias(c) for c in groups.columns[1:]]))
    scratch.drop()
    return SuffixTree(groups, words - 1, total, float(np.log10(0.1 / mass)))


def _first_places(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where the hashes with each beginning of ``bits`` bits start in the sorted ``keys``."""
    return np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)


def _places(keys: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Like ``np.searchsorted``, but a few steps each, as hashes are spread evenly; the last of ``keys`` ends every search."""
    place = first[wanted >> np.uint64(65 - len(first).bit_length())]
    late = np.flatnonzero(keys[place] < wanted)
    while len(late):
        place[late] += 1
        late = late[keys[place[late]] < wanted[late]]
    return place


def score(texts: DataFrame, tree: SuffixTree) -> DataFrame:
    """log10 probability of all ``hashed_texts`` under the tree and under word frequencies alone.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``base_score`` and ``score``. Null texts are empty: just
    an end. Rows repeated in full are returned once; different texts under one id, or
    without an id, have a row each.
    """
    depth = tree.depth
    values = tree.groups.select("key", "n", F.col("base").isNotNull().cast("int").alias("known"), F.coalesce("base", F.lit(0.0)).alias("base"),
                                sum(F.coalesce(c, F.lit(0.0)) for c in ("base", "listed", "rest")).alias("score"))
    is_common = F.col("n") * COMMON >= tree.total
    common = values.filter(is_common).toArrow()  # COMMON rows at most for each length of groups
    keys = np.append(common["key"].to_numpy().view(np.uint64), np.uint64(2 ** 64 - 1))
    order = np.argsort(keys, kind="stable")
    columns = [np.append(common[c].to_numpy(), 0)[order] for c in ("known", "base", "score")]
    others = values.filter(~is_common)
    table = bit_table(others, spare=32)
    lookup = shared((keys[order], _first_places(keys[order], max(1, len(keys).bit_length())), *columns, table))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, *columns, table = lookup.value
        for texts, size, x in _chunks(batches):
            ids = texts.column(0)
            owner = np.repeat(np.arange(len(ids)), size)
            sums, rows, wanted = np.zeros((3, len(ids))), [], []
            open_at = np.ones(len(x), bool)  # a group can be in the tree only if it is without its first word
            for at, group, _, _ in word_groups(x, depth + 1):
                use = open_at[at]
                at, group = at[use], group[use]
                row, place = owner[at - 1], _places(keys, first, group)
                hit = keys[place] == group
                found, known = row[hit], place[hit]
                for total, column in zip(sums, columns):
                    total += np.bincount(found, column[known], len(ids))
                maybe = ~hit
                maybe[maybe] = has_bit(table, group[maybe])
                rows.append(row[maybe])
                wanted.append(group[maybe].view(np.int64))
                open_at[:] = False
                open_at[at[hit | maybe]] = True
            rows, wanted = np.concatenate(rows), np.concatenate(wanted)
            ends = np.append(0, np.cumsum(np.bincount(rows, minlength=len(ids))))
            yield pa.record_batch({
                "doc_id": ids, "version": texts.column(1), "n_tokens": pa.array(size, pa.int64()), "n_known": pa.array(sums[0].astype(np.int64)),
                "base": pa.array(sums[1]), "score": pa.array(sums[2]),
                "others": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(wanted[np.argsort(rows, kind="stable")]))})

    # Rows of one id are told apart by a hash of their words.
    parts = _stored(texts.select("doc_id", F.hash("words").alias("version"), "words").mapInArrow(partial, _PART_SCHEMA))
    found = parts.select("doc_id", "version", F.explode("others").alias("key")).join(others, "key")
    both = parts.select("doc_id", "version", "n_tokens", "base", "score", "n_known", F.lit(1).alias("copies")).union(
        found.select("doc_id", "version", F.lit(0), "base", "score", "known", F.lit(0)))
    sums = both.groupBy("doc_id", "version").agg(*[F.sum(c).alias(c) for c in both.columns[2:]])
    unseen = (F.col("n_tokens") - F.col("n_known")) * F.lit(tree.unseen)
    return sums.select("doc_id", *[(F.col(c) / F.col("copies")).cast("bigint").alias(c) for c in ("n_tokens", "n_known")],
                       ((F.col("base") + unseen) / F.col("copies")).alias("base_score"),
                       ((F.col("score") + unseen) / F.col("copies")).alias("score"))
