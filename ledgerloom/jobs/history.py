"""Job that merges the archived spend files into the history snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, trunc, when, year

from ledgerloom.folders import open_folders
from ledgerloom.functions.dates import fiscal_month_label, fiscal_range, month_start
from ledgerloom.operators.merging import keep_last
from ledgerloom.schemas import SPEND_LINE
from ledgerloom.session import run_concurrently
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.supplied import accepted_records, rejected_records
from ledgerloom.storage.scratch import materialize

CONSOLIDATED = "history/consolidated"

_KEY = ("raison", "billingId", "societyName", "companyId", "year_month")
# "history" sorts after "archive", so history rows take precedence.
_PRECEDENCE_COLUMNS = ("source", "source_line")


def consolidate_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the archived spend files into the history, recomputing the calendar columns from each row's month.

    Rows are deduplicated by entity, company and month. History rows take precedence over archived rows, then later
    rows over earlier ones; `source` and `source_line` identify the retained row. Rejected records and rows without a
    month are quarantined. The existing history is unchanged: set `history_path` to `history/consolidated` to build
    the ledger from the new one.
    """
    books, warehouse = open_folders(spark, data_dir, out_dir, settings)
    archive = materialize(books.supplied_report("history"))
    archived = accepted_records(archive).selectExpr(
        *SPEND_LINE.names, "'archive' AS source", "line_id AS source_line"
    )
    lines = archived.union(
        books.consumption_history.selectExpr(*SPEND_LINE.names, "'history'", "row_ord")
    )

    fallback_month = when(col("year") >= 1000, month_start(col("year"), col("month")))
    month = coalesce(trunc("year_month", "month"), fallback_month)
    deduplicated = keep_last(
        lines.filter(month.isNotNull()).withColumn("year_month", month),
        _KEY,
        _PRECEDENCE_COLUMNS,
    )
    calendar_columns = {
        "month": F.month("year_month"),
        "year": year("year_month"),
        "range": fiscal_range("year_month"),
        "month_labels": fiscal_month_label(F.month("year_month")),
    }
    consolidated = materialize(deduplicated.withColumns(calendar_columns))
    # Renumber in precedence order, since a shorter ledger key may require further deduplication.
    numbered = consolidated.orderBy(*_PRECEDENCE_COLUMNS).selectExpr(
        "monotonically_increasing_id() AS row_ord", *SPEND_LINE.names
    )
    run_concurrently(
        spark,
        lambda: warehouse.quarantine("archived_history", rejected_records(archive)),
        lambda: warehouse.quarantine(
            "history_without_month", lines.filter(month.isNull())
        ),
    )
    warehouse.save(CONSOLIDATED, numbered)
    return consolidated
