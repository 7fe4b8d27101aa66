"""Grouping of spelling variants: words that differ by one letter from a far more frequent one.

Words one edit apart are found without comparing all pairs. The alphabet is
reduced to a few symbols by hashing letters; one edit of a word is at most one
edit of its reduced form, and a reduced form has few possible edits, so all of
them are generated and joined with the reduced vocabulary. Pairs that agree there
are verified on the words themselves. Reduced forms are known by 64-bit hashes.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintspend.llm.bit_table import bit_table, has_bit
from maintspend.llm.sharing import shared
from maintspend.session import checkpoint_dir

SYMBOLS = 8  # letters are hashed to the symbols 1 to SYMBOLS
LETTERS = re.compile(rb"[a-z\xc0-\xff]+")  # Latin letters up to U+00FF, as Latin-1 bytes
_HELD_WORDS = 400_000  # different words that a task counts before it hands on the counts
_HELD_EDITS = 1 << 21  # edits that a task generates at once
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def letter_runs(text: str) -> list[bytes]:
    """Runs of Latin letters as Latin-1 bytes, A-Z in lower case; other characters separate them."""
    return LETTERS.findall(text.encode("latin-1", "replace").lower())


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Words of at least ``min_length`` letters that occur ``min_count`` times or more in all texts: ``word``, ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch():
            return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                    "n": pa.array(list(counts.values()), pa.int64())})

        counts: Counter[bytes] = Counter()
        for texts in batches:
            for text in texts.column(0):
                counts.update(w for w in letter_runs(text.as_py() or "") if len(w) >= min_length)
                if len(counts) > _HELD_WORDS:
                    yield batch()
                    counts.clear()
        yield batch()

    return docs.select(text_col).mapInArrow(counted, "word string, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def _powers(length: int) -> np.ndarray:
    power = np.full(length + 1, _BASE, np.uint64)
    power[0] = 1
    return np.cumprod(power, dtype=np.uint64)


def reduced(words: np.ndarray) -> np.ndarray:
    """Symbols of a matrix of letters, one word of the same length a row."""
    return (words.astype(np.uint64) * np.uint64(2654435761) >> np.uint64(7)) % np.uint64(SYMBOLS) + np.uint64(1)


def reduced_keys(symbols: np.ndarray) -> np.ndarray:
    """Hash of every row of symbols."""
    return _mixed((symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))


def edit_keys(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row and of all different rows one edit away, with the number of the row they come from."""
    count, length = symbols.shape
    power = _powers(length)
    before = np.zeros((count, length + 1), np.uint64)  # hash of what stands before each place
    np.cumsum(symbols * power[:-1], axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    other = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    rows = np.arange(count)
    # Equal symbols in a row give the same word whichever goes; a symbol is inserted behind its equals only.
    gone = before[:, :-1] + (whole - before[:, 1:]) * np.uint64(pow(_BASE, -1, 1 << 64))
    fresh = np.ones((count, length), bool)
    fresh[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    changed = whole[:, :, None] + (other - symbols[:, :, None]) * power[:-1, None]
    differs = other != symbols[:, :, None]
    added = (before + (whole - before) * np.uint64(_BASE))[:, :, None] + other * power[:, None]
    apart = np.concatenate([differs, np.ones((count, 1, SYMBOLS), bool)], axis=1)
    keys = [whole[:, 0], gone[fresh], changed[differs], added[apart]]
    owners = [rows, *(np.repeat(rows, use.reshape(count, -1).sum(axis=1)) for use in (fresh, differs, apart))]
    return _mixed(np.concatenate(keys)), np.concatenate(owners)


def _same_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and letters of the words, those of one length together, a bounded number of letters at once."""
    letters = [w.encode("latin-1") for w in words.to_pylist()]
    length = np.fromiter(map(len, letters), int, len(letters))
    for size in np.unique(length):
        places = np.flatnonzero(length == size)
        step = max(1, _HELD_EDITS // (int(size + 1) * 2 * SYMBOLS))
        for i in range(0, len(places), step):
            part = places[i:i + step]
            yield part, np.frombuffer(b"".join(letters[p] for p in part), np.uint8).reshape(len(part), size)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words one inserted, deleted or replaced letter apart, in both directions.

    ``words`` has ``word`` (letters up to U+00FF, no repeats) and ``n``; returns
    ``word``, ``near`` and ``near_n``.
    """

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(len(batch), np.int64)
            for places, letters in _same_length(batch.column(0)):
                keys[places] = reduced_keys(reduced(letters))
            yield pa.record_batch({"key": pa.array(keys), "near": batch.column(0), "near_n": batch.column(1)})

    vocabulary = words.select("word", "n").mapInArrow(with_key, "key bigint, near string, near_n bigint")
    present = shared(bit_table(vocabulary))

    def with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, letters in _same_length(batch.column(0)):
                keys, owners = edit_keys(reduced(letters))
                use = has_bit(present.value, keys)
                yield pa.record_batch({"key": pa.array(keys[use]),
                                       "word": batch.column(0).take(pa.array(places[owners[use]]))})

    edits = words.select("word").mapInArrow(with_edits, "key bigint, word string")
    return edits.join(vocabulary, "key").filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2,
                      times: int = 10) -> DataFrame:
    """The usual form of every word in the texts.

    Words are runs of Latin letters (A-Z and a-z alike) of at least ``min_length``
    letters and ``min_count`` occurrences. The ``form`` of a word is the most
    frequent word one letter away (the first in code-point order if several are),
    where that is at least ``times`` as frequent; otherwise null. ``root`` is where
    following forms ends, the word itself if it has none. Also returns ``n``, the
    number ``n_near`` of words one letter away and ``form_n``. Null and empty texts
    have no words.
    """
    if times < 2:
        raise ValueError("the usual form has to be at least twice as frequent")
    folder = f"{checkpoint_dir(docs.sparkSession)}/spelling-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return table.sparkSession.read.parquet(f"{folder}/{name}")

    words = stored(word_counts(docs, text_col, min_length, min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    known = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    # Every step leads to a word at least `times` as frequent, so the longest way is known; each round doubles the steps taken.
    ways = known.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    frequent = known.agg(F.max("n")).first()[0] or 1
    ways = ways.join(known.select(F.col("form").alias("word")).distinct(), "word", "left_semi")
    reached, number = 1, 0
    while min_count * times ** reached <= frequent:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"ways-{number}")
        reached, number = 2 * reached, number + 1
    return known.join(ways.select(F.col("word").alias("form"), "root"), "form", "left").select(
        "word", "form", F.coalesce("root", "form", "word").alias("root"), "n", "n_near", "form_n")
