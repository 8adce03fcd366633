"""Read raw files into the DataFrames of lines, pages and records that the loaders consume.

Line ids are assigned in order of file path, then position within the file. Large files are split across
multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    format_string,
    lit,
    min_by,
    raise_error,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.delimited import closes_record, continues_record, opens_record
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import running_sums
from ledgerloom.storage.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as export lines, using the file modification time as `landed_at`."""
    return _with_line_ids(spark.read.text(path)).selectExpr(
        "line_id", "landed_at", "text AS line"
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one CRM response page, using the file modification time as `fetched_at`."""
    pages = _with_line_ids(spark.read.text(path, wholetext=True))
    return pages.selectExpr(
        "line_id AS page_id", "landed_at AS fetched_at", "text AS body"
    )


def read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read UTF-8 CSV files with headers as `line_id`, `header_line` and `record_line`. Layouts may vary by file.

    Each record retains its raw text and takes the id of its first line. Lines are concatenated only if they
    form a correctly quoted record, so a line with an unterminated quote becomes a single malformed record
    and does not consume the lines after it. Blank lines between records are skipped.
    """
    lines = _with_line_ids(spark.read.text(path, lineSep="\n")).drop("landed_at")
    lines = lookup_join(
        lines, _multiline_record_lines(lines, separator), ["line_id"], "left"
    )
    sorted_lines = sort_array(collect_list(struct("line_id", "text")))
    multiline_groups = lines.dropna(subset=["first"]).groupBy(
        "file", expr("first AS line_id")
    )
    records = (
        lines.filter("first IS NULL")
        .drop("first")
        .unionByName(
            multiline_groups.agg(array_join(sorted_lines["text"], "\n").alias("text"))
        )
        .withColumn(
            "text",
            expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"),
        )
        .filter("trim(text) <> ''")
    )
    with_headers = lookup_join(records, _extract_headers(records), ["file"]).filter(
        "line_id > header_id"
    )
    return with_headers.selectExpr("line_id", "header_line", "text AS record_line")


def _multiline_record_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Map each `line_id` in a multiline record to the id of the record's `first` line.

    Only boundary lines, which cannot occur mid-record, are considered. A record spans from an opening line to
    the next boundary line, provided that line closes it. Ambiguous lines, which could open or close a record,
    alternate roles, so each is resolved by the parity of its distance from the last unambiguous boundary line.
    """
    text = col("text")
    is_ambiguous = expr("opens AND closes")
    flags = {
        "opens": opens_record(text, separator),
        "closes": closes_record(text, separator),
    }
    boundaries = materialize(
        lines.filter(~continues_record(text, separator)).withColumns(flags).drop("text")
    )
    if boundaries.filter("opens").isEmpty():
        return boundaries.selectExpr("line_id", "line_id AS first").limit(0)

    counts = {"place": lit(1), "settled": (~is_ambiguous).cast("int")}
    indexed = materialize(running_sums(boundaries, ["file"], ["line_id"], counts))
    anchors = indexed.filter(~is_ambiguous).selectExpr(
        "file", "settled", "place - int(opens) AS anchor"
    )
    starts = lookup_join(indexed.filter("opens"), anchors, ["file", "settled"], "left")
    ends = indexed.filter("closes").selectExpr(
        "file", "place - 1 AS place", "line_id AS last"
    )
    spans = lookup_join(
        starts.filter("(place - coalesce(anchor, 0)) % 2 = 1"), ends, ["file", "place"]
    )
    return materialize(
        spans.selectExpr(
            "explode(sequence(line_id, last)) AS line_id", "line_id AS first"
        )
    )


def _extract_headers(records: DataFrame) -> DataFrame:
    """Return each file's first record. Fail on CR-only line endings, which would make the whole file a header."""
    header = min_by("text", "line_id")
    line_ending_error = raise_error(
        format_string("the lines of %s must end with a line feed", "file")
    )
    validated = when(
        header.rlike(r'\A(?:"[^"]*+"|[^"\r]++)*+\r'), line_ending_error
    ).otherwise(header)
    return materialize(
        records.groupBy("file").agg(
            F.min("line_id").alias("header_id"), validated.alias("header_line")
        )
    )


def _with_line_ids(text_df: DataFrame) -> DataFrame:
    """Return `line_id`, `file`, `landed_at` and `text` for a text scan. Only per-block line counts are sorted."""
    keys = ["file", "block"]
    # Within a block, rows are read in order and get consecutive ids.
    lines = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS row",
            "_metadata.file_modification_time AS landed_at",
            "value AS text",
        )
    )
    sizes = lines.groupBy(*keys).agg(
        count("*").alias("lines"), F.max("row").alias("last_row")
    )
    block_ends = running_sums(
        sizes.withColumn("all_files", lit(True)),
        ["all_files"],
        keys,
        {"end": col("lines")},
    )
    offsets = materialize(block_ends.selectExpr(*keys, "`end` - last_row AS shift"))
    return lookup_join(lines, offsets, keys).selectExpr(
        "row + shift AS line_id", "file", "landed_at", "text"
    )
