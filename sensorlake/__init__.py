"""sensorlake: a PySpark engine for device telemetry.

Raw device messages (JSON objects with a device id, a timestamp and any number of
sensor variables) become one typed row per reading.  Readings are stored in a
date-partitioned table and in daily search indices, and are queried for trends,
quality checks and search.  Every transform is a plain ``DataFrame -> DataFrame``
function that behaves the same on batch and streaming input.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
