"""Column-level helpers built only from Spark built-ins (no Python UDFs)."""

from sensorlake.functions.json_text import (STRICT, evaluate_once, is_json, last_member,
                                           object_entries, one_object, payload_text, to_json_text)
from sensorlake.functions.numbers import is_finite, lenient_double
from sensorlake.functions.times import (parse_iso_instant, seconds_between, utc_date,
                                        utc_day_start, utc_hour_start, utc_parts)

__all__ = [
    "STRICT", "evaluate_once", "is_json", "last_member", "object_entries", "one_object", "payload_text", "to_json_text",
    "is_finite", "lenient_double",
    "parse_iso_instant", "seconds_between", "utc_date", "utc_day_start", "utc_hour_start",
    "utc_parts",
]
