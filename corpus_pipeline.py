"""Pipeline from raw documents to a training mixture.

Toxic documents go, repeated lines are cut, one document of each group of near
copies stays, documents made of benchmark passages go, and the sources of the
rest are mixed. Every stage is a function of the session, the documents and the
folder of tables; all but the last return documents with their usual columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maintspend.llm import contamination, line_dedup, mixing, simhash, toxicity
from maintspend.llm.steps import stored
from maintspend.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, is below 0.7."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity_column(model, F.col("text")) < 0.7)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those of nothing but such lines go."""
    cut = line_dedup.remove_repeated_lines(docs)
    emptied = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    length = {"n_chars": F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
              .cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.filter(~F.coalesce(emptied, F.lit(False))).withColumns(length).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies, once.

    Documents without an id take part under a number made from their text, above
    all usual ids, so they stay only where no document with an id is alike.
    """
    number = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    marked = docs.withColumn("_number", F.coalesce(F.col("doc_id").cast("bigint"), number))
    groups = simhash.near_duplicate_groups(marked, id_col="_number", shingle=4, distance=4)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_number"))
    return marked.join(first, "_number", "left_semi").dropDuplicates(["_number"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in benchmark passages."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # Stored, their size is known, so that few of them don't make Spark shuffle all texts.
    gone = stored(found.filter(contamination.is_contaminated()).select("doc_id"), "contaminated")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training order of the documents; small sources are raised, none repeated more than twice."""
    return mixing.mix_sources(docs, mixing.word_count(F.col("text")), max_epochs=2.0)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each result is written to the shared checkpoint folder and read again, so
    that no stage is computed twice or lost with an executor.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
