"""Mixing text sources to target weights.

Sources weigh in by their share of tokens raised to an exponent: 1 keeps the
natural mix, 0 treats all sources alike. The exponent is found by bisection so
that the mix meets a target entropy or repeats no source more than a limit. The
weights are then realised as a training order of blocks with equal token
budgets: each source runs through random permutations of its documents, as many
as its weight asks for, and gives every block its share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maintspend.llm.steps import stored

_GRID = 32  # exponents tried at once; each step narrows the range to one interval


def word_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def source_tokens(docs: DataFrame, source_col: str, tokens: Column) -> DataFrame:
    """Documents and tokens per source; a null source is a source of its own."""
    return docs.groupBy(F.col(source_col).alias("source")) \
        .agg(F.sum(tokens).alias("tokens"), F.count("*").alias("documents")).filter("tokens > 0")


def find_exponent(sources: DataFrame, entropy: float | None = None, max_epochs: float | None = None,
                  budget: float | None = None, precision: float = 1e-6) -> float:
    """Exponent between 0 and 1 that meets the target as closely as the sources allow.

    ``entropy`` is the wanted evenness, as a share of the entropy of equal
    weights: the largest exponent that reaches it is taken. ``max_epochs``
    limits how often the smallest source is repeated when the mix has ``budget``
    tokens (default: as many as it takes to use every document once): the
    smallest exponent within the limit is taken. One of them must be given.
    """
    if (entropy is None) == (max_epochs is None):
        raise ValueError("give either entropy or max_epochs")
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(sources.agg(F.sum("tokens")).first()[0] or 1)
    while high - low > precision:
        tried = [low + (high - low) * i / _GRID for i in range(_GRID + 1)]
        row = sources.agg(
            F.count("*"), F.min(share), F.max(share), F.sum("tokens"),
            *[F.sum(F.pow(share, F.lit(a))) for a in tried],
            *[F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in tried]).first()
        n, least, most, total = row[:4]
        if n < 2:
            return 1.0
        if entropy is not None:  # falls as the exponent grows
            even = [(math.log(z) - a * s / z) / math.log(n) for a, z, s in zip(tried, row[4:], row[5 + _GRID:])]
            meets = [e >= entropy for e in even]
            at = max((i for i, ok in enumerate(meets) if ok), default=0)
            low, high = tried[at], tried[min(at + 1, _GRID)]
        else:  # so do the repeats of the smallest source
            repeats = [(budget / total / z if budget else most ** (1 - a)) * least ** (a - 1)
                       for a, z in zip(tried, row[4:])]
            at = min((i for i, r in enumerate(repeats) if r <= max_epochs), default=_GRID)
            low, high = tried[max(at - 1, 0)], tried[at]
    return high if max_epochs is not None else low


def mixture_weights(sources: DataFrame, exponent: float, budget: float | None = None) -> DataFrame:
    """``sources`` with ``weight`` (sums to 1) and ``epochs``, the passes over a source that its weight asks for.

    Without a ``budget`` of tokens the mix is just large enough to use every
    document at least once.
    """
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    total = sources.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    size = budget if budget is not None else (total[0] or 0) * (total[1] or 0)
    return sources.withColumn("weight", power / F.lit(total[0] or 1.0)) \
        .withColumn("epochs", F.round(F.col("weight") * size / F.col("tokens"), 9))


def mix(docs: DataFrame, weights: DataFrame, tokens: Column, blocks: int, id_col: str = "doc_id",
        source_col: str = "source", seed: int = 17, chunk_rows: int = 10_000) -> DataFrame:
    """Training order of ``docs``: one row per use of a document, with all its columns.

    Added columns (replacing any of the same name): ``mix_epoch`` (pass over the
    source, from 0), ``mix_block`` (0 to ``blocks`` - 1; equal token budgets, the
    sources in their weights) and ``mix_order`` (random order within the block).
    A last, partial pass takes documents in permuted order until the budget is
    used. Documents without tokens cost nothing and are used once per full pass;
    those of sources without any tokens are left out.

    Places within a source are prefix sums of tokens, taken in two steps over
    chunks of about ``chunk_rows`` rows, so a source of any size is spread out.
    The sums of the chunks are stored first: Spark then knows how small they are,
    and whole documents are shuffled only once, to be put in order.
    """
    known = weights.select(F.col("source").alias("_source"), F.col("epochs").alias("_epochs"), F.col("tokens").alias("_all"),
                           F.ceil(F.col("documents") / chunk_rows).alias("_chunks"))
    added = ["mix_epoch", "mix_block", "mix_order"]
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("_row"),
                       F.col(source_col).alias("_key"), F.col(id_col).alias("_id"),
                       F.coalesce(tokens, F.lit(0)).cast("bigint").alias("_n"))
    used = rows.join(known, F.col("_key").eqNullSafe(F.col("_source"))) \
        .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_epochs")).cast("int") - 1))) \
        .withColumn("mix_order", F.xxhash64(F.lit(seed), "mix_epoch", "_id")) \
        .withColumn("_chunk", F.floor((F.col("mix_order") / 2.0 ** 64 + 0.5) * F.col("_chunks")))
    chunks = used.groupBy("_source", "mix_epoch", "_chunk").agg(F.sum("_n").alias("_total"))
    before = Window.partitionBy("_source").orderBy("mix_epoch", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_source", "mix_epoch", "_chunk").orderBy("mix_order", "_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    chunks = stored(chunks.select(F.col("_source").alias("_s"), F.col("mix_epoch").alias("_e"), F.col("_chunk").alias("_c"),
                                  F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")), "mixture-chunks")
    placed = used.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(
        chunks, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("mix_epoch") == F.col("_e"))
        & (F.col("_chunk") == F.col("_c")))
    place, size = F.col("_before") + F.col("_within"), F.col("_epochs") * F.col("_all")
    return placed.filter((F.col("mix_epoch") + 1 <= F.col("_epochs")) | (place < size)).select(
        "_row.*", "mix_epoch",
        F.least(F.floor(place / size * blocks), F.lit(blocks - 1)).cast("int").alias("mix_block"), "mix_order")


def mix_sources(docs: DataFrame, tokens: Column, entropy: float | None = None, max_epochs: float | None = None,
                budget: float | None = None, block_tokens: int = 1 << 20, source_col: str = "source",
                id_col: str = "doc_id") -> DataFrame:
    """Weigh the sources of ``docs`` for a target and mix them in blocks of about ``block_tokens``; see ``mix``."""
    sources = stored(source_tokens(docs, source_col, tokens), "mixture-sources")
    weights = mixture_weights(sources, find_exponent(sources, entropy, max_epochs, budget), budget)
    size = weights.agg(F.sum(F.col("epochs") * F.col("tokens"))).first()[0] or 0
    return mix(docs, weights, tokens, max(1, round(size / block_tokens)), id_col, source_col)
