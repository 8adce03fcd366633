"""A stored copy of a source collection with feed documents upserted into it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.screening import semi_join_keys, anti_join_keys
from ledgerloom.sources.exports import DELIVERY_ORDER, filter_newer_versions
from ledgerloom.storage.keyed_table import KeyedTable
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse


class MergedTable:
    """An upsert target stored at `merged/<name>`. Each row's `origin` is `kept`, `updated` or `inserted`.

    Feed rows retain their delivery order columns, so feeds can be cumulative or partial and arrive out of order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        source_df: DataFrame,
        key: str = "_id",
        month: Column | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._key = key
        self._record = f"merged/{name}.json"
        self._original = source_df.selectExpr(
            "*",
            "'kept' AS origin",
            "CAST(NULL AS timestamp_ltz) AS landed_at",
            "bigint(NULL) AS line_id",
        )
        self.table = KeyedTable(
            warehouse, f"merged/{name}", [key], self._original.schema, month=month
        )

    def follow(self, fingerprint: str) -> None:
        """Rebuild the table from its source unless the fingerprint is unchanged, keeping previously upserted rows."""
        if self._warehouse.load_record(self._record) == {"fingerprint": fingerprint}:
            return
        snapshot = self._original
        join_keys = [self._key]
        version = self.table.version
        if version >= 0:
            feed_rows = materialize(
                self.table.read().filter("origin <> 'kept'").drop("origin")
            )
            matched_keys = semi_join_keys(
                snapshot.select(*join_keys), feed_rows, join_keys
            ).withColumn("origin", lit("updated"))
            relabelled = lookup_join(feed_rows, matched_keys, join_keys, "left").fillna(
                {"origin": "inserted"}
            )
            snapshot = anti_join_keys(snapshot, feed_rows, join_keys).unionByName(
                relabelled
            )
        self.table.replace(snapshot, version + 1)
        self._warehouse.save_record(self._record, {"fingerprint": fingerprint})

    def merge(self, latest_docs: DataFrame) -> None:
        """Upsert a feed's latest documents, skipping any that are not newer than the stored version."""
        origin = expr("if(former.origin IN ('kept', 'updated'), 'updated', 'inserted')")
        newer_docs = filter_newer_versions(
            latest_docs, self.table.rows_for(latest_docs), self._key
        )
        changes = materialize(newer_docs.withColumn("origin", origin).drop("former"))
        if not changes.isEmpty():
            self.table.upsert(changes)

    def read(self) -> DataFrame:
        """Return the merged rows with their `origin`."""
        return self.table.read().drop(*DELIVERY_ORDER)
