"""Each text operator applied to a whole table: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import byte_pairs, clusters, collocations, contamination, language, licences, near_duplicates, neighbours, personal_data, repeats, token_counts, toxicity
from marketlake.llm.tables import read


def _held_out() -> Column:
    """The quarter of documents that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the mail, IP, card and
    phone spans, and all spans."""
    found = read(spark, root, "documents").select("doc_id", personal_data.find("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *map(count, personal_data.BASE_KINDS),
        F.sha2(personal_data.joined(base), 256).alias("base_sha256"),
        personal_data.joined(F.col("found")).alias("spans"),
        *map(count, personal_data.KINDS[len(personal_data.BASE_KINDS) :]),
        F.array_min(F.transform("found", lambda s: s["score"])).alias("least_score"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model fitted on labelled documents not held out."""
    docs = read(spark, root, "documents")
    model = language.train(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), language.predict("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labelled documents not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").select("doc_id", "toxic").where(~_held_out())
    model = toxicity.train(docs, labels)
    found = docs.select("doc_id", _held_out().alias("held_out"), toxicity.score("text", model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found and a digest of their ids."""
    found = contamination.leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Token count and digests of the token ids of every document and of the bytes that they
    decode to. The vocabulary file defaults to the public one in TOKENIZER_DIR."""
    ranks = byte_pairs.read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = read(spark, root, "documents").select("doc_id", byte_pairs.encode_and_decode("text", ranks).alias("found"))
    return found.select("doc_id", "found.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their runs of three words, each named by
    its smallest document, which is the one to keep."""
    found = near_duplicates.group(read(spark, root, "documents"), shingle_words=3, similarity=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 400 bytes and more that occur elsewhere too."""
    found = repeats.without_repeats(read(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document, one row per document and licence."""
    return licences.notices(read(spark, root, "documents"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its one of 40 clusters, after five rounds."""
    return clusters.cluster_report(read(spark, root, "embeddings"), k=40, rounds=5, seed=2)


def token_budgets(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes the context length of 1,024 tokens.
    The tokenizer file defaults to the public one in TOKENIZER_DIR."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        found = token_counts.count_tokens(read(spark, root, "documents"), file.read())
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations.collocations(read(spark, root, "documents"))
