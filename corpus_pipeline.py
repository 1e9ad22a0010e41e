"""Documents to training tokens: five stages, each over all that the one before has kept.

Stages are functions of (spark, docs, folder of tables). `run` writes what each returns as
Parquet to the shared folder and reads it again for the next, so a lost executor or a restart
costs one stage at most. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import byte_pairs, contamination, language, near_duplicates, personal_data
from marketlake.llm.tables import read, shared_folder


def recognised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no language: null texts, texts without letters and texts unlike
    those of every labelled language."""
    return language.keep_recognised(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the smallest doc_id of each group of documents that share four fifths of their runs
    of five words."""
    return near_duplicates.drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return contamination.drop_leaks(docs, read(spark, root, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    return personal_data.redact(docs)


def tokenised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text. A null text has none."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = docs.select("doc_id", "text", byte_pairs.encode_and_decode("text", ranks).alias("found")).select("doc_id", "text", "found.*")
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("language", recognised),
    ("near_duplicates", without_near_duplicates),
    ("contamination", without_leaks),
    ("personal_data", without_personal_data),
    ("tokens", tokenised),
]


#: Bytes of rows that a Python worker gets at a time. It holds them several times over while it works
#: and keeps that memory for the stages that follow.
BATCH_BYTES = 2 << 20
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `documents`; each run writes to a new folder below spark.checkpoint.dir."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, root, "documents")
    before = spark.conf.get(_BATCH)
    spark.conf.set(_BATCH, BATCH_BYTES)
    try:
        for number, (name, stage) in enumerate(STAGES):
            stage(spark, docs, root).write.parquet(f"{folder}/{number}-{name}")
            docs = spark.read.parquet(f"{folder}/{number}-{name}")
    finally:
        spark.conf.set(_BATCH, before)
    return docs
