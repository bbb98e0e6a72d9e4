"""The date-partitioned telemetry table: DDL, append, scan, compaction and reindexing.

The table is a catalog table partitioned by the UTC ``year``, ``month`` and ``day`` of
``event_time``.  The provider is pluggable (``iceberg`` on a cluster with the Iceberg
runtime, ``parquet`` anywhere); the functions use only catalog SQL and DataFrame
writers, so pruning, file sizing and commits are Spark's.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import to_json_text, utc_date
from sensorlake.operators import shared_table
from sensorlake.operators.wire import TIME_FORMATS, with_date_parts
from sensorlake.schemas import PARTITION_COLUMNS, READING_COLUMNS, TABLE, TABLE_COLUMNS, TABLE_DDL_COLUMNS

# Table properties the telemetry table is created with (stored, passed through as is).
DEFAULT_PROPERTIES = {
    "write.format.default": "parquet",
    "format-version": "2",
    "history.expire.max-snapshots": "10",
    "history.expire.min-snapshots-to-retain": "1",
    "write.data.target-file-size-bytes": str(512 * 1024 * 1024),
    "write.parquet.compression-codec": "zstd",
    "optimize.rewrite-data.enabled": "false",
    "optimize.rewrite-data.target-file-size-bytes": str(1024 * 1024 * 1024),
}


def quote_identifier(name: str) -> str:
    """A dotted name with each part back-quoted (embedded back-quotes doubled)."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_string(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, table: str) -> str | None:
    """Create the table's namespace (its name without the last part) if missing."""
    parts = table.split(".")
    if len(parts) < 2:
        return None
    namespace = ".".join(parts[:-1])
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}")
    return namespace


def ensure_table(spark: SparkSession, table: str, provider: str = "parquet",
                 location: str | None = None, properties: dict | None = None,
                 checkpoint: str | None = None) -> None:
    """Create the partitioned telemetry table if missing; an existing table is left as is."""
    ensure_namespace(spark, table)
    props = dict(DEFAULT_PROPERTIES if properties is None else properties)
    if checkpoint:
        props["checkpoint_location"] = checkpoint
    props_sql = ", ".join(f"{quote_string(k)} = {quote_string(v)}" for k, v in props.items())
    ddl = (f"CREATE TABLE IF NOT EXISTS {quote_identifier(table)} ({TABLE_DDL_COLUMNS}) "
           f"USING {provider} PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})")
    if location:
        ddl += f" LOCATION {quote_string(location)}"
    if provider == "parquet":
        ddl += " OPTIONS ('compression' = 'zstd')"
    if props_sql:
        ddl += f" TBLPROPERTIES ({props_sql})"
    spark.sql(ddl)


def to_table_rows(readings: DataFrame) -> DataFrame:
    """Readings as the eight table columns, partition columns from the UTC date."""
    return with_date_parts(readings.select(*READING_COLUMNS)).select(*TABLE_COLUMNS)


def refuse_streamed_folder(spark: SparkSession, location: str, action: str) -> None:
    """Raise if a Parquet folder belongs to a stream.

    Readers of such a folder see only the files in the stream's own log: rows appended by
    others stay invisible, and compacted files would be missed.  Providers with
    transactions, such as Iceberg, have no such limit.
    """
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/_spark_metadata")
    if log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"cannot {action} {location}: a stream writes this Parquet table, and its readers "
                         "follow the stream's file log; use a table provider with transactions")


def append_rows(rows: DataFrame, table: str) -> None:
    """Append table rows as they are: no merge, no deduplication.

    Raises for a Parquet table that a stream writes, where the rows would not be seen.
    """
    spark = rows.sparkSession
    detail = {r["col_name"]: r["data_type"] for r in
              spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(table)}").collect()}
    if (detail.get("Provider") or "").lower() == "parquet" and detail.get("Location"):
        refuse_streamed_folder(spark, detail["Location"], "append to")
    rows.select(*TABLE_COLUMNS).write.insertInto(table)


def read_rows(spark: SparkSession, table: str) -> DataFrame:
    """The table as it is now, with its declared column types (the NULL partition reads as NULL ints)."""
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*[F.col(f.name).cast(f.dataType) for f in TABLE.fields])


def date_range_predicate(start: dt.datetime, end: dt.datetime, slack_days: int = 1):
    """A partition predicate covering UTC days of ``[start, end)``, widened by ``slack_days``.

    The widening keeps rows whose partition was derived in another time zone.
    """
    lo = (start - dt.timedelta(days=slack_days)).date()
    hi = (end + dt.timedelta(days=slack_days)).date()
    part_date = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return (part_date >= F.lit(lo)) & (part_date <= F.lit(hi))


def scan_readings(rows: DataFrame, start: dt.datetime, end: dt.datetime,
                  devices: Sequence[str] | None = None,
                  variables: Sequence[str] | None = None,
                  partition_pruning: bool = True) -> DataFrame:
    """Rows with ``start <= event_time < end``, optionally for chosen devices and variables.

    With ``partition_pruning`` the time range also becomes a predicate on the partition
    columns, so only the partitions of those days are read.  That is exact for tables
    whose partition columns were derived from ``event_time`` (as this library writes
    them); turn it off for foreign data whose calendar columns may disagree.
    """
    cond = (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
    if partition_pruning:
        cond = date_range_predicate(start, end) & cond
    if devices:
        cond = cond & F.col("device_id").isin(*devices)
    if variables:
        cond = cond & F.col("variable_id").isin(*variables)
    return rows.where(cond)


def compact_table(spark: SparkSession, table: str, days: Sequence[dt.date],
                  target_file_bytes: int = 1024 * 1024 * 1024) -> dict | None:
    """Compact the chosen days of a catalog table with the provider's own mechanism.

    Iceberg tables use the ``rewrite_data_files`` procedure, which commits atomically
    and fails on conflicting concurrent appends; the partitions of Parquet tables are
    written anew and then switched by :func:`sensorlake.operators.shared_table.compact`.
    """
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(table)}").collect()
    info = {r["col_name"]: r["data_type"] for r in detail}
    provider = (info.get("Provider") or "").lower()
    if provider == "iceberg":
        parts = table.split(".")
        catalog, name = (parts[0], ".".join(parts[1:])) if len(parts) > 2 else ("spark_catalog", table)
        where = " OR ".join(f"(year = {d.year} AND month = {d.month} AND day = {d.day})" for d in days)
        spark.sql(f"CALL {quote_identifier(catalog)}.system.rewrite_data_files("
                  f"table => {quote_string(name)}, where => {quote_string(where)}, "
                  f"options => map('target-file-size-bytes', '{int(target_file_bytes)}'))")
        return None
    refuse_streamed_folder(spark, info["Location"], "compact")
    held = shared_table.partition_folders(spark, table)
    return shared_table.compact(spark, table, [p for d in days if (p := (d.year, d.month, d.day)) in held], target_file_bytes)


def reindex_documents(rows: DataFrame, first_day: dt.date, last_day: dt.date,
                      prefix: str = "iot-data",
                      partition_pruning: bool = True) -> tuple[DataFrame, DataFrame]:
    """Search documents rebuilt from table rows of UTC days ``[first_day, last_day]``.

    Returns (documents, rejected): documents carry ``index_name`` (from the UTC date) and
    ``document`` (the reading as JSON, milliseconds, NULL members omitted); rows with
    NULL device or variable are rejected.  ``partition_pruning`` as in ``scan_readings``.
    """
    day = utc_date(F.col("event_time"))
    in_range = rows.where((day >= F.lit(first_day)) & (day <= F.lit(last_day)))
    if partition_pruning:
        part_date = F.make_date(F.col("year"), F.col("month"), F.col("day"))
        in_range = in_range.where((part_date >= F.lit(first_day - dt.timedelta(days=1)))
                                  & (part_date <= F.lit(last_day + dt.timedelta(days=1))))
    ok = F.col("device_id").isNotNull() & F.col("variable_id").isNotNull()
    docs = in_range.where(ok).select(
        F.concat(F.lit(prefix + "-"), F.date_format(day, "yyyy_MM_dd")).alias("index_name"),
        to_json_text([F.col(c) for c in READING_COLUMNS], TIME_FORMATS["ms"]).alias("document"))
    return docs, in_range.where(~ok)


def replace_indices(documents: DataFrame, sink: str, first_day: dt.date, last_day: dt.date,
                    prefix: str = "iot-data") -> None:
    """Replace the content of every index of UTC days ``[first_day, last_day]`` (a folder each).

    Each of these indices also gets one row without a document, so that the index of a day
    that has become empty is replaced as well; :func:`read_indices` leaves those rows out.
    """
    spark = documents.sparkSession
    day = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    markers = spark.range(1).select(day).select(
        F.concat(F.lit(prefix + "-"), F.date_format("day", "yyyy_MM_dd")).alias("index_name"),
        F.lit(None).cast("string").alias("document"))
    (documents.unionByName(markers).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("index_name").parquet(sink))


def read_indices(spark: SparkSession, sink: str) -> DataFrame:
    """``index_name`` and ``document`` of all indices in a folder."""
    return (spark.read.schema("document string, index_name string").parquet(sink)
            .where(F.col("document").isNotNull()).select("index_name", "document"))


def missing_hours(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct table rows of ``candidates`` in hours for which ``rows`` has nothing.

    An hour counts per device and variable; candidates without a time are left out.
    """
    hour = F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000))
    held = rows.select(F.col("device_id").alias("d"), F.col("variable_id").alias("v"),
                       hour.alias("h")).distinct()
    return (candidates.where(F.col("event_time").isNotNull()).select(*TABLE_COLUMNS, hour.alias("hour")).distinct()
            .join(held, F.col("device_id").eqNullSafe(F.col("d")) & F.col("variable_id").eqNullSafe(F.col("v"))
                  & (F.col("hour") == F.col("h")), "left_anti").select(*TABLE_COLUMNS))
