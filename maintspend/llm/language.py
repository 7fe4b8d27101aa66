"""Language identification with Bloom filters that answer for all languages at once.

The character n-grams that are usual in a language make up its filter. The filters
are bit-sliced: a table row holds one bit per language, so looking up an n-gram means
reading a few rows and keeping the bits that all of them have, a bitmask of the
languages that contain it. For a text the bits are counted per language; the share
that a filter lets through by chance is taken off, and the language with most of
the n-grams is the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintspend.llm.sharing import shared

NO_LANGUAGE = "und"
GRAM = 4  # characters of an n-gram
ROWS = 1 << 20  # rows of the filter table, a power of two
HASHES = 2  # rows that an n-gram sets in the table; they come from different parts of one 64-bit hash
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_AT_ONCE = 1 << 19  # characters that a task looks up together


@dataclass
class LanguageFilters:
    """``table`` has ``ROWS`` rows of 64-bit masks, as many columns as the languages need;
    ``passes`` is the share of foreign n-grams that each filter lets through."""

    languages: list[str]
    table: np.ndarray
    passes: np.ndarray


def _pieces(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """n-gram hashes of texts and the numbers of the texts they belong to, a bounded number at once.

    Letters are in lower case; everything between them counts as one space. A text
    without letters has no n-grams; a text of at least one letter has some.
    """
    parts, owners, size = [], [], 0
    for row, text in enumerate(texts):
        letters = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
        if not any(map(str.isalpha, letters)):  # fractions and the like are left
            continue
        padded = f" {letters} ".ljust(GRAM)
        # Neighbouring pieces share what an n-gram needs to be whole in one of them.
        for start in range(0, len(padded) - GRAM + 1, _AT_ONCE):
            part = padded[start:start + _AT_ONCE + GRAM - 1]
            parts.append(part)
            owners.append(row)
            size += len(part)
            if size >= _AT_ONCE:
                yield _grams(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _grams(parts, owners)


def _grams(parts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    x = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    key = np.zeros(len(x) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        key = (key + x[i:i + len(key)]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    size = np.array([len(p) for p in parts])
    ends = np.cumsum(size)
    whole = np.ones(len(x), bool)
    for i in range(1, GRAM):  # n-grams that would reach into the next part
        whole[ends - i] = False
    return key[whole[:len(key)]], np.repeat(np.array(owners), size - GRAM + 1)


def _row_numbers(keys: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield (keys >> np.uint64(32 * i)).astype(np.int64) & (ROWS - 1)


def fit(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
        per_language: int = 2000, least_share: float = 2e-5) -> LanguageFilters:
    """Learn from the texts of about ``per_language`` documents of each language, chosen by a hash of their ids.

    A language's filter holds the n-grams that make up ``least_share`` of its text
    or more and were seen twice, so stray foreign words stay out. Documents without
    an id, a language or a letter teach nothing.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .filter("id IS NOT NULL AND lang IS NOT NULL")
    rates = [(r["lang"], per_language / r["count"]) for r in named.groupBy("lang").count().collect()]
    chance = F.shiftrightunsigned(F.xxhash64("id"), 11) / (1 << 53)
    chosen = named.join(F.broadcast(spark.createDataFrame(rates, "lang string, rate double")), "lang").filter(chance < F.col("rate"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for name in sorted(set(names)):
                own = (t.as_py() for n, t in zip(names, batch.column(1)) if n == name)
                for keys, _ in _pieces(own):
                    grams, n = np.unique(keys, return_counts=True)
                    yield pa.record_batch({"lang": pa.array([name] * len(grams), pa.string()),
                                           "gram": pa.array(grams.view(np.int64)), "n": pa.array(n, pa.int64())})

    grams = chosen.select("lang", "text").mapInArrow(counted, "lang string, gram bigint, n bigint") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sizes = {r["lang"]: r["total"] for r in grams.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    table = np.zeros((ROWS, max(1, -(-len(languages) // 64))), np.uint64)
    if languages:
        known = spark.createDataFrame(
            [(name, i, sizes[name] * least_share) for i, name in enumerate(languages)], "lang string, number int, least double")
        usual = grams.join(F.broadcast(known), "lang").filter((F.col("n") >= 2) & (F.col("n") >= F.col("least")))
        rows = F.explode(F.array(*[F.shiftrightunsigned("gram", 32 * i).bitwiseAND(ROWS - 1) for i in range(HASHES)]))
        bits = usual.select(rows.alias("row"), F.expr("number DIV 64").alias("part"), F.expr("shiftleft(1L, number % 64)").alias("bit")) \
            .groupBy("row", "part").agg(F.bit_or("bit").alias("bits")).toArrow()  # ROWS at most for 64 languages
        table[bits["row"].to_numpy(), bits["part"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    filled = np.array([(_bits(table, i)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, table, filled ** HASHES)


def _bits(masks: np.ndarray, language: int) -> np.ndarray:
    return masks[:, language // 64] >> np.uint64(language % 64) & np.uint64(1)


def language_shares(model: LanguageFilters, texts: Iterator[str | None], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Corrected share (0 to 1) of each text's n-grams in every language, and the number of its n-grams."""
    hits, total = np.zeros((len(model.languages), count)), np.zeros(count)
    for keys, owner in _pieces(texts):
        first, *others = _row_numbers(keys)
        masks = model.table[first]
        for rows in others:
            masks &= model.table[rows]
        total += np.bincount(owner, minlength=count)
        for i, in_language in enumerate(hits):
            in_language += np.bincount(owner, _bits(masks, i), count)
    passes = model.passes[:, None]
    shares = (hits - total * passes) / np.maximum(total, 1) / np.maximum(1 - passes, 1e-9)
    return np.clip(shares, 0, 1), total


def language_column(model: LanguageFilters, text: Column) -> Column:
    """Struct of ``lang`` and ``score``, the share of the text's n-grams that the language contains.

    Null texts and texts without a letter are ``und`` with score 0, as is everything
    if no language was learned. Of equal languages the one with more training text wins.
    """
    known = shared(model)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names = np.array([*known.value.languages, NO_LANGUAGE], object)
        shares, total = language_shares(known.value, (t.as_py() for t in texts), len(texts))
        shares = np.vstack([shares, np.where(total > 0, -1.0, 2.0)])
        best = shares.argmax(axis=0)
        score = np.where(best == len(names) - 1, 0.0, shares[best, np.arange(len(texts))])
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return identify(text)
