"""Queries over the daily search indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import documents as docs
from sensorlake.operators import search
from sensorlake.session import pin_utc, read_messages, read_table


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(pin_utc(spark), data_dir, "index_docs")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.type_documents(_stored(spark, data_dir))


def type_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents with the index mapping applied."""
    return _typed(spark, data_dir)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 100 temperature documents of aq- devices between 25 and 27.5 in indices of 10-19 March."""
    hits = search.search(_typed(spark, data_dir), index_pattern="iot-data-2026_03_1*",
                         terms={"variable_id": "temperature"}, prefixes={"device_id": "aq-"},
                         ranges={"double_val": (25.0, 27.5)}, limit=100)
    return hits.select("rank", "doc_id", "index_name", "device_id", "event_time", "variable_id",
                       "double_val")


def text_value_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose keyword value is an explicit null or a fault state."""
    return search.text_value_search(_typed(spark, data_dir), values=("null",), prefixes=("fault",))


def newest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's three most recent documents."""
    return search.newest_documents(_typed(spark, data_dir), 3)


def index_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, devices, time span and explicit nulls per daily index."""
    return search.index_day_counts(_typed(spark, data_dir))


def index_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents stored more than once under different ids."""
    return search.index_duplicates(_stored(spark, data_dir))


def index_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose index date differs from their UTC event date."""
    return search.index_day_mismatch(_typed(spark, data_dir))


def index_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: indexable table readings, indexed documents and the difference."""
    return search.index_table_drift(read_table(pin_utc(spark), data_dir, "lake_readings"),
                                    _typed(spark, data_dir))


# Reference SQL (DuckDB) over the tables registered as views under their names.
INDEX_DUPLICATES_SQL = """
SELECT index_name, source, count(*) AS copies, list_sort(list(doc_id)) AS doc_ids
FROM index_docs GROUP BY index_name, source HAVING count(*) >= 2
"""

INDEX_TABLE_DRIFT_SQL = """
WITH t AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS table_rows
  FROM lake_readings
  WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY 1),
typed AS (
  SELECT CASE WHEN json_type(source, '$.event_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN make_timestamp(CAST(CAST(json_extract(source, '$.event_time') AS DOUBLE) * 1000 AS BIGINT))
              ELSE CAST(timezone('UTC', TRY_CAST(json_extract_string(source, '$.event_time') AS TIMESTAMPTZ)) AS TIMESTAMP)
         END AS t
  FROM index_docs),
d AS (SELECT CAST(t AS DATE) AS day, count(*) AS documents FROM typed WHERE t IS NOT NULL GROUP BY 1)
SELECT coalesce(t.day, d.day) AS day, coalesce(table_rows, 0) AS table_rows,
       coalesce(documents, 0) AS documents, coalesce(table_rows, 0) - coalesce(documents, 0) AS difference
FROM t FULL OUTER JOIN d ON t.day = d.day
"""

# Stored documents with the index mapping applied, as DuckDB states it.
TYPED_DOCUMENTS_CTE = """
typed AS (
  SELECT doc_id, index_name,
         json_extract_string(source, '$.device_id') AS device_id,
         CASE WHEN json_type(source, '$.event_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN make_timestamp(CAST(CAST(json_extract(source, '$.event_time') AS DOUBLE) * 1000 AS BIGINT))
              ELSE CAST(timezone('UTC', TRY_CAST(json_extract_string(source, '$.event_time') AS TIMESTAMPTZ))
                        AS TIMESTAMP)
         END AS event_time,
         json_extract_string(source, '$.variable_id') AS variable_id,
         CASE WHEN json_exists(source, '$.string_val')
              THEN coalesce(json_extract_string(source, '$.string_val'), 'null') END AS string_val,
         CASE WHEN json_type(source, '$.double_val') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(source, '$.double_val') AS DOUBLE) END AS double_val
  FROM index_docs)
"""

TYPE_DOCUMENTS_SQL = "WITH " + TYPED_DOCUMENTS_CTE + " SELECT * FROM typed"

TEXT_VALUE_SEARCH_SQL = "WITH " + TYPED_DOCUMENTS_CTE + """
SELECT doc_id, index_name, device_id, event_time, variable_id, string_val FROM typed
WHERE string_val = 'null' OR starts_with(string_val, 'fault')
"""

INDEX_DAY_COUNTS_SQL = "WITH " + TYPED_DOCUMENTS_CTE + """
SELECT index_name, count(*) AS documents, count(DISTINCT device_id) AS devices,
       min(event_time) AS first_event, max(event_time) AS last_event,
       count(*) FILTER (WHERE string_val = 'null') AS null_values
FROM typed GROUP BY index_name
"""

INDEX_DAY_MISMATCH_SQL = "WITH " + TYPED_DOCUMENTS_CTE + """
SELECT doc_id, index_name, event_time, CAST(event_time AS DATE) AS utc_day,
       CAST(date_diff('day', CAST(event_time AS DATE),
                      CAST(strptime(split_part(index_name, '-', -1), '%Y_%m_%d') AS DATE)) AS INTEGER) AS days_apart
FROM typed
WHERE event_time IS NOT NULL
  AND CAST(strptime(split_part(index_name, '-', -1), '%Y_%m_%d') AS DATE) <> CAST(event_time AS DATE)
"""

NEWEST_DOCUMENTS_SQL = "WITH " + TYPED_DOCUMENTS_CTE + """
SELECT device_id, rank, doc_id, event_time, variable_id, string_val FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, doc_id) AS INTEGER) AS rank
  FROM typed WHERE device_id IS NOT NULL AND event_time IS NOT NULL)
WHERE rank <= 3
"""

SEARCH_DOCUMENTS_SQL = "WITH " + TYPED_DOCUMENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, doc_id) AS INTEGER) AS rank,
       doc_id, index_name, device_id, event_time, variable_id, double_val
FROM typed
WHERE starts_with(index_name, 'iot-data-2026_03_1') AND variable_id = 'temperature'
  AND starts_with(device_id, 'aq-') AND double_val BETWEEN 25 AND 27.5
ORDER BY event_time DESC NULLS LAST, doc_id LIMIT 100
"""
