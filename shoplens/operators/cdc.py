"""Change capture: order inserts from the database change log become
order messages, and all its changes keep a copy of the order table.

Order messages come from INSERT row entries only; updates and deletes are
ignored there on purpose, so amounts stay gross at creation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import text as ftx


def insert_entries(entries: DataFrame, database: str = "shop", table: str = "order_info") -> DataFrame:
    """Entries that insert at least one row into ``database.table``.
    Comparisons are exact and case-sensitive."""
    return entries.where(
        (F.col("entry_type") == F.lit("ROWDATA"))
        & (F.col("database_name") == F.lit(database))
        & (F.col("table_name") == F.lit(table))
        & (F.col("event_type") == F.lit("INSERT"))
        & (F.size("rows") > 0)
    )


def cdc_inserts(entries: DataFrame, database: str = "shop", table: str = "order_info") -> DataFrame:
    """One row per kept entry with its number of inserted rows.

    The filter runs before the distinct that removes re-read entries, and
    the row count is taken first, so the shuffle carries only kept entries'
    positions and counts, not their row images.
    """
    return insert_entries(entries, database, table).select(
        "entry_id", "log_file", "log_position", "executed_at", F.size("rows").alias("row_count")
    ).distinct()


def cdc_rows(kept_entries: DataFrame, *of_entry: str) -> DataFrame:
    """One row per inserted after-image: (entry_id, row_pos, columns), and the
    entry's own columns ``of_entry``."""
    return kept_entries.select(
        "entry_id", *of_entry, F.posexplode("rows").alias("row_pos", "columns")
    )


def cdc_documents(rows: DataFrame, *of_entry: str) -> DataFrame:
    """Each after-image as a JSON object with camelCase keys and text values."""
    doc = ftx.json_object_text(F.col("columns"), key=ftx.snake_to_camel)
    return rows.select("entry_id", "row_pos", doc.alias("value"), *of_entry)


def order_documents(entries: DataFrame, database: str = "shop", table: str = "order_info") -> DataFrame:
    """Entries -> (entry_id, row_pos, value): the whole capture step."""
    kept = insert_entries(entries, database, table).select("entry_id", "rows").distinct()
    return cdc_documents(cdc_rows(kept))


def order_changes(entries: DataFrame, columns: list[str] | None = None, database: str = "shop",
                  table: str = "order_info", of_entry: tuple[str, ...] = ()) -> DataFrame:
    """One row per changed order row: entry_id, row_pos, event_type, the
    entry's own columns ``of_entry``, and the named ``columns`` (all by
    default) as text; null where the image has none.  Re-read entries give
    equal rows."""
    kept = entries.where(
        (F.col("entry_type") == F.lit("ROWDATA")) & (F.col("database_name") == F.lit(database))
        & (F.col("table_name") == F.lit(table)) & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    images = kept.select("entry_id", "event_type", *of_entry, F.posexplode("rows").alias("row_pos", "image"))
    value = lambda name: F.get(F.filter("image", lambda c: c["name"] == name), F.lit(0))["value"]
    return images.select("entry_id", "row_pos", "event_type", *of_entry,
                         *(value(c).alias(c) for c in columns or schemas.ORDER_ROW_COLUMNS))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change of every id: largest entry_id, then row_pos.  Partial
    maximums run before the shuffle, so an order changed very often sends one
    row per task."""
    rest = [c for c in changes.columns if c not in ("entry_id", "row_pos", "id")]
    last = changes.groupBy("id").agg(F.max(F.struct("entry_id", "row_pos", *rest)).alias("last"))
    return last.select("id", "last.*")


def with_valid_to(states: DataFrame) -> DataFrame:
    """Each state of an order ends when the next change of the same id, a
    delete included, begins; the last one has no end."""
    following = Window.partitionBy("id").orderBy("entry_id", "row_pos")
    return states.withColumn("valid_to", F.lead("valid_from").over(following))
