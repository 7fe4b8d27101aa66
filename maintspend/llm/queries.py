"""The corpus operators with production parameters, over a folder of tables.

Each function takes the session and a folder that holds one Parquet dataset per
table (``documents.parquet``, ``embeddings.parquet``, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maintspend.llm import (
    clustering,
    contamination,
    language,
    licenses,
    line_dedup,
    mixing,
    personal_data,
    quality,
    simhash,
    suffix_tree,
    toxicity,
    vector_search,
)
from maintspend.llm.words import held_out


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document.

    ``base_sha256`` is a digest of the e-mail, address, card and phone spans
    alone; ``spans`` lists all of them, with account numbers and national ids.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("personal_data", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}")
          for kind in ("email", "ip", "card", "phone", "account", "national_id")],
        F.sha2(listed(of("email", "ip", "card", "phone")), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of passages of 13 words from the benchmark."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"), F.size("near_items").cast("bigint").alias("n_near_items"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never sees the labels of one third of them."""
    docs = _table(spark, folder, "documents")
    hidden = held_out(F.col("doc_id"), folds=3, fold=1)
    model = toxicity.fit(docs, _table(spark, folder, "labels").filter(~hidden))
    scored = docs.select("doc_id", hidden.alias("held_out"), toxicity.toxicity_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never sees the labels of one fifth of them."""
    docs = _table(spark, folder, "documents")
    hidden = held_out(F.col("doc_id"), folds=5, fold=0)
    model = quality.fit(docs, _table(spark, folder, "labels").filter(~hidden))
    scored = docs.select("doc_id", hidden.alias("held_out"), quality.quality_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.scaled_vector(F.col("embedding"), 64).alias("v"))
    return vector_search.top_k(vectors, vectors.filter(F.col("id") % 20 == 0), k=20)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with the share of its words found and their place."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of the documents with small sources raised, none repeated more than twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("n_tokens"))
    return mixing.mix_sources(docs, F.col("n_tokens"), max_epochs=2.0)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that repeat an earlier line, exactly or nearly."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    gone = line_dedup.repeated_lines(docs).groupBy(F.col("doc").alias("doc_id")) \
        .agg(F.sort_array(F.collect_list("line")).alias("removed_lines"))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    return docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines")) \
        .join(gone, "doc_id", "left") \
        .select("doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a suffix tree learned from nine tenths of them."""
    texts = suffix_tree.hashed_texts(_table(spark, folder, "documents"))
    hidden = held_out(F.col("doc_id"), folds=10, fold=0)
    tree = suffix_tree.train(texts.filter(~hidden))
    return suffix_tree.score(texts, tree).select(
        "doc_id", hidden.alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by filters that never see one third of them."""
    docs = _table(spark, folder, "documents")
    hidden = held_out(F.col("doc_id"), folds=3, fold=1)
    model = language.fit(docs.filter(~hidden))
    found = docs.select("doc_id", hidden.alias("held_out"), language.language_column(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding of 64 components, with the spread of its cluster and of all.

    ``centroid_sha256`` is a digest of the cluster's centre.
    """
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), clustering.whole_vector(F.col("embedding"), size=64).alias("v"))
    found, centroids = clustering.cluster_vectors(vectors, clusters=16, rounds=3)
    spread = {r["cluster"]: r["spread"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    clusters = spark.createDataFrame(
        [(i, spread.get(i, 0), sum(spread.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, centre string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centre", 256).alias("centroid_sha256"))
