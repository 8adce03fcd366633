"""Queries that run each operator on a full table from an input directory, using production parameters.

Large outputs, such as token ids and spans, are reported as counts and digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgerloom.llm.byte_pairs import round_trip
from ledgerloom.llm.grid_join import link_embeddings
from ledgerloom.llm.main_text import main_text
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.personal_data import PII_TYPES, find_personal_data
from ledgerloom.llm.simhash import group_near_duplicates
from ledgerloom.llm.token_counts import attribute_tokens, line_sections
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from ledgerloom.llm.vocabulary import AS_BYTES, resolve_vocabulary_path
from ledgerloom.storage.scratch import scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `documents` and `labels` tables, holding out 20% for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(spark, train_toxicity_model(spark, data_dir))
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), min_cosine=0.98)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens on each line of each document. A document's per-line counts sum to its `doc_tokens`."""
    docs = read_table(spark, data_dir, "documents")
    counts = attribute_tokens(
        docs,
        line_sections(),
        resolve_vocabulary_path(BYTE_VOCABULARY),
        rule="largest_overlap",
    )
    return counts.withColumn("n_tokens", col("n_tokens").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text(col("html")).alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def stored_token_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files with EOS id 2, then read them back and checksum the token ids."""
    token_dir = out_dir or scratch_folder(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        resolve_vocabulary_path(WORD_VOCABULARY),
        end_id=2,
    )
    return read_token_files(spark, token_dir, AS_BYTES).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. The per-type counts and the digest exclude obfuscated spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(pii_type: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences with EOS id 1. Each chunk includes its ids as bytes and their CRC32."""
    chunks = pack_documents(
        docs,
        resolve_vocabulary_path(WORD_VOCABULARY),
        end_id=1,
        sequence_length=2048,
        form=AS_BYTES,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_training_documents(read_table(spark, data_dir, "documents")).drop("ids")


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document. `decoded_sha256` matches the text's digest if the round trip is lossless."""
    return round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(BYTE_VOCABULARY),
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
