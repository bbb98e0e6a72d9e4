"""Schemas of the telemetry data model."""

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# A topic record, as a topic source yields it (key and value are bytes).
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# One reading: the central long-format row.
READING = StructType([
    StructField("device_id", StringType()),
    StructField("event_time", TimestampType()),
    StructField("variable_id", StringType()),
    StructField("string_val", StringType()),
    StructField("double_val", DoubleType()),
])
READING_COLUMNS = [f.name for f in READING.fields]

# Calendar partition columns of the telemetry table.
PARTITION_COLUMNS = ["year", "month", "day"]
TABLE = StructType(READING.fields + [StructField(c, IntegerType()) for c in PARTITION_COLUMNS])
TABLE_COLUMNS = [f.name for f in TABLE.fields]

# A processed message on the wire: a reading with its time as text.
PROCESSED_JSON = StructType([
    StructField("device_id", StringType()),
    StructField("event_time", StringType()),
    StructField("variable_id", StringType()),
    StructField("string_val", StringType()),
    StructField("double_val", DoubleType()),
])

TABLE_DDL_COLUMNS = ("device_id STRING, event_time TIMESTAMP, variable_id STRING, "
                     "string_val STRING, double_val DOUBLE, year INT, month INT, day INT")
