"""Build training sequences from raw documents: filter toxic text, remove near-duplicates, redact PII, and pack.

Each stage takes the Spark session, the previous stage's output, and the input directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from ledgerloom.llm.personal_data import redact_text
from ledgerloom.llm.queries import (
    read_table,
    train_toxicity_model,
    pack_training_documents,
)
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.llm.toxicity import drop_toxic
from ledgerloom.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on the labelled data in `sf_dir`.

    Scores depend only on the text: null and empty texts are non-toxic, and duplicate rows get the same score.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), threshold=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 4 and keep the smallest id per cluster.

    Null and blank texts form one cluster. Duplicate rows are kept once; a null id is kept only if its cluster
    has no other id.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace plain or obfuscated PII with a placeholder and update `n_chars` to the new length.

    No rows are dropped. A null text stays null and keeps its `n_chars`.
    """
    docs = docs.withColumn("text", redact_text(col("text")))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack similar documents together into 2,048-token sequences, returning one row per chunk with its ids.

    Every row is packed, including duplicates. A null or empty text yields only the end-of-document token.
    """
    return pack_training_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
