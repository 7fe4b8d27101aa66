"""Benchmark passages in training texts, found through a positional inverted index.

The index holds one row per shard (some thousand documents): for every word
that occurs in a test text, the ascending list of its positions in the shard.
A phrase is looked up from its rarest word: each position of that word, less the
word's offset in the phrase, is a possible start, and the lists of the other
words, rarest first, strike out the starts they don't confirm. With some slack
allowed around each offset the same search finds passages with words inserted
or left out. Shards are independent, so a word found everywhere is as cheap as
its share of each shard, and nothing is shuffled but word counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintspend.llm.sharing import shared
from maintspend.llm.words import byte_texts, plain_words
from maintspend.session import checkpoint_dir

INDEX_SCHEMA = "doc_ids array<bigint>, starts array<bigint>, sizes array<bigint>, " \
               "terms array<int>, lists array<int>, positions array<int>"
MATCH_SCHEMA = "doc_id bigint, n_words bigint, n_hit bigint, " \
               "exact array<struct<item: int, start: bigint, end: bigint>>, " \
               "near array<struct<item: int, start: bigint, end: bigint>>"
_SHARD_WORDS = 1 << 20  # a shard is closed once it holds so many words
_CANDIDATES = 1 << 20  # starts checked at once


class TestPhrases:
    """Windows of consecutive words of the test texts, each known by its term numbers.

    ``terms`` has one row per distinct window, padded with -1; ``owners`` lists
    the items that a window occurs in.
    """

    def __init__(self, texts: list[bytes], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        for item, text in enumerate(texts):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in plain_words(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                windows.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.terms = np.full((len(windows), window), -1, dtype=np.int64)
        for row, ids in enumerate(windows):
            self.terms[row, :len(ids)] = ids
        self.sizes = (self.terms >= 0).sum(axis=1)
        self.owners = [sorted(items) for items in windows.values()]

    def by_rarity(self, counts: dict[int, int]) -> np.ndarray:
        """Offsets of each window's words from the rarest to the most frequent, padding last."""
        rarity = np.array([counts.get(t, 0) for t in range(len(self.vocabulary))] + [np.iinfo(np.int64).max])
        return np.argsort(rarity[self.terms], axis=1, kind="stable")


def build_index(docs: DataFrame, phrases, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional postings of the test vocabulary over all of ``docs``, one row per shard.

    ``phrases`` is a shared ``TestPhrases``. Positions count words from the
    start of the shard; documents lie one window apart, so no phrase spans two.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gap = phrases.value.vocabulary.get, phrases.value.window + 1
        ids, starts, sizes, terms, at = [], [], [], [], gap

        def shard() -> pa.RecordBatch:
            words = np.concatenate(terms)
            where = np.flatnonzero(words >= 0)
            order = where[np.argsort(words[where], kind="stable")]
            present, first = np.unique(words[order], return_index=True)
            values = ids, starts, sizes, present, np.append(first, len(order)), order
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
        schema = pa.schema([("doc_ids", longs), ("starts", longs), ("sizes", longs),
                            ("terms", ints), ("lists", ints), ("positions", ints)])
        padding = np.full(gap, -1, dtype=np.int32)
        terms.append(padding)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                words = plain_words(text)
                ids.append(doc_id)
                starts.append(at)
                sizes.append(len(words))
                terms += [np.fromiter((known(w, -1) for w in words), dtype=np.int32, count=len(words)), padding]
                at += len(words) + gap
                if at >= _SHARD_WORDS:
                    yield shard()
                    ids, starts, sizes, terms, at = [], [], [], [padding], gap
        if ids:
            yield shard()

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(shards, INDEX_SCHEMA)


def _occurrences(phrases: TestPhrases, order: np.ndarray, terms: np.ndarray, lists: np.ndarray,
                 positions: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, start) of every place whose words all stand within ``slack`` of their offsets."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    span = int(positions.max()) + phrases.window + slack + 2
    keys = np.repeat(terms, np.diff(lists)) * span + positions  # ascending
    rarest = phrases.terms[np.arange(len(order)), order[:, 0]]
    slot = np.minimum(np.searchsorted(terms, rarest), len(terms) - 1)
    found = np.flatnonzero(terms[slot] == rarest)
    size = lists[slot[found] + 1] - lists[slot[found]]
    windows, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ends = np.cumsum(size)
    lo = 0
    while lo < len(found):  # blocks of windows with a bounded number of candidate starts, one at least
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + _CANDIDATES, side="right")))
        n = size[lo:hi]
        window = np.repeat(found[lo:hi], n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = positions[lists[slot[window]] + within] - order[window, 0]
        for k in range(1, phrases.window):
            offset = order[window, k]
            term = phrases.terms[window, offset]
            want = term * span + start + offset
            at = np.minimum(np.searchsorted(keys, want - slack), len(keys) - 1)
            kept = (term < 0) | (keys[at] >= want - slack) & (keys[at] <= want + slack)
            window, start = window[kept], start[kept]
            if not len(window):
                break
        windows.append(window)
        starts.append(start)
        lo = hi
    return np.concatenate(windows), np.concatenate(starts)


def search_index(index: DataFrame, phrases, order, slack: int = 2) -> DataFrame:
    """One row per indexed document with the test passages in it.

    ``exact`` holds an item's verbatim passages (merged where its windows
    overlap), ``near`` those whose words lie within ``slack`` words of their
    places but aren't verbatim, as word positions, end exclusive. ``n_hit``
    counts the words inside verbatim passages.
    """

    def spans(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merged (item, start, end) rows, sorted."""
        if not len(windows):
            return np.zeros((0, 3), np.int64)
        test = phrases.value
        counts = np.array([len(test.owners[w]) for w in windows])
        rows = np.column_stack([np.concatenate([test.owners[w] for w in windows]),
                                np.repeat(starts, counts), np.repeat(starts + test.sizes[windows], counts)])
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        return merged(rows)

    def merged(rows: np.ndarray) -> np.ndarray:
        """Overlapping spans of equal first column joined; rows sorted by item and start."""
        shift = rows[:, 0] * (int(rows[:, 2].max()) + 1)
        reach = np.maximum.accumulate(rows[:, 2] + shift)
        new = np.append(True, rows[1:, 1] + shift[1:] >= reach[:-1])
        first = np.flatnonzero(new)
        return np.column_stack([rows[first, 0], rows[first, 1], np.maximum.reduceat(rows[:, 2], first)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test, by_rarity = phrases.value, order.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids, starts, sizes, terms, lists, positions = (
                    c[row].values.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns)
                exact_at = _occurrences(test, by_rarity, terms, lists, positions, 0) if len(test.terms) else None
                exact = spans(*exact_at) if exact_at else np.zeros((0, 3), np.int64)
                near = spans(*_occurrences(test, by_rarity, terms, lists, positions, slack)) \
                    if slack and exact_at else np.zeros((0, 3), np.int64)
                yield from per_document(ids, starts, sizes, exact, near)

    def per_document(ids, starts, sizes, exact, near) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(len(ids), np.int64)
        columns = []
        if len(exact):
            anywhere = np.column_stack([np.zeros(len(exact), np.int64), exact[:, 1:]])
            covered = merged(anywhere[np.argsort(anywhere[:, 1], kind="stable")])
            np.add.at(hits, np.searchsorted(starts, covered[:, 1], side="right") - 1, covered[:, 2] - covered[:, 1])
        verbatim = set(map(tuple, exact.tolist()))
        for rows in (exact, np.array([r for r in near.tolist() if tuple(r) not in verbatim], np.int64).reshape(-1, 3)):
            owner = np.searchsorted(starts, np.maximum(rows[:, 1], starts[0] if len(starts) else 0), side="right") - 1
            rows, owner = rows[np.argsort(owner, kind="stable")], np.sort(owner)
            offsets = np.searchsorted(owner, np.arange(len(ids) + 1))
            fields = [pa.array(rows[:, 0], pa.int32()), pa.array(rows[:, 1] - starts[owner], pa.int64()),
                      pa.array(rows[:, 2] - starts[owner], pa.int64())]
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                    pa.StructArray.from_arrays(fields, ["item", "start", "end"])))
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(hits), *columns],
                              names=["doc_id", "n_words", "n_hit", "exact", "near"])

    return index.mapInArrow(search, MATCH_SCHEMA)


def find_contamination(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                       slack: int = 2, max_test_mb: int = 64) -> DataFrame:
    """Search all test texts in all documents; one row per row of ``docs``.

    A passage is ``window`` consecutive words of a test text (a shorter text is
    one passage of its own; null and empty texts have none). Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words inside verbatim passages), ``items`` (distinct
    ids, as text in text order, of the tests found verbatim), ``near_items``
    (those found only with words moved by up to ``slack``) and the passages
    ``exact`` and ``near`` as word positions. Tests without an id are searched
    but not listed. Repeated documents and tests count like others.

    The test texts are held by every task, so their size is checked first: above
    ``max_test_mb`` the call fails and the tests have to be searched in parts.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    tests = tests.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_test_mb << 20:
        raise ValueError(f"the test texts take {size >> 20} MB, more than max_test_mb={max_test_mb}; search them in parts")
    rows = tests.filter("text IS NOT NULL").collect()
    phrases = TestPhrases([r.text.encode() for r in rows], window)
    common_data = shared(phrases)
    index = build_index(docs, common_data, id_col, text_col).checkpoint()
    counts = index.select(F.explode(F.arrays_zip(
        "terms", F.transform("terms", lambda t, i: F.col("lists")[i + 1] - F.col("lists")[i]).alias("n"))).alias("t")) \
        .groupBy("t.terms").agg(F.sum("t.n").alias("n")).collect()  # at most one row per test word
    order = phrases.by_rarity({r.terms: r.n for r in counts})
    found = search_index(index, common_data, shared(order), slack)
    names = F.lit([r.item for r in rows]) if rows else F.array().cast("array<string>")

    def items(spans: str):
        return F.array_sort(F.array_compact(F.array_distinct(F.transform(spans, lambda s: names[s["item"]]))))

    return found.withColumn("items", items("exact")) \
        .withColumn("near_items", F.array_except(items("near"), "items"))


def is_contaminated(one_in: int = 20):
    """Whether at least one word in ``one_in`` of a searched document, and one at all, lies in a test passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
