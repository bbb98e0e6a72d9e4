"""Plain-Python statements of the per-record rules, used as brute-force checks.

They process one record at a time with the json module, independently of Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

RESERVED = ("device_id", "timestamp")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")
NUMBER = re.compile(r"^\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)\s*$")


class Pairs(list):
    """A JSON object as its list of (key, value) pairs, repeats kept."""


def loads(text):
    return json.loads(text, object_pairs_hook=Pairs)


def java_double_text(x: float) -> str:
    """Shortest text of a double as the JVM writes it (plain between 1e-3 and 1e7)."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        return repr(x)
    for digits in range(1, 18):
        candidate = f"{x:.{digits - 1}e}"
        if float(candidate) == x:
            break
    mantissa, exponent = candidate.split("e")
    if "." not in mantissa:
        mantissa += ".0"
    return f"{mantissa}E{int(exponent)}"


def compact(value) -> str:
    """Compact JSON of a parsed value (repeats kept, non-ASCII unescaped)."""
    if isinstance(value, Pairs):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(v) for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(compact(v) for v in value) + "]"
    if isinstance(value, bool):
        return "true" if value else "false"
    if value is None:
        return "null"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return java_double_text(value)
    return json.dumps(value, ensure_ascii=False)


def value_text(value):
    """A member's value as text: strings unquoted, null as None, the rest compact JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return compact(value)


def parse_time(text):
    if text is None or not ISO.match(text):
        return None
    t = text
    if len(t) == 10:
        t += "T00:00:00"
    if not re.search(r"(Z|[+-]\d{2}(:?\d{2})?)$", t[10:]):
        t += "+00:00"
    t = t.replace("Z", "+00:00")
    m = re.match(r"^(.*?)(\.\d+)?([+-]\d{2}(:?\d{2})?)$", t)
    base, frac, off = m.group(1), m.group(2) or "", m.group(3)
    if len(base) == 16:
        base += ":00"
    frac = (frac + "000000")[:7] if frac else ""
    if len(off) == 3:
        off += ":00"
    elif ":" not in off:
        off = off[:3] + ":" + off[3:]
    try:
        moment = dt.datetime.fromisoformat(base + frac + off)
    except ValueError:
        return None
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


def lenient_double(text):
    if text is None or not NUMBER.match(text):
        return None
    t = text.strip()
    if t[-1] in "dDfF" and not t.endswith("NaN") and not t.endswith("Infinity"):
        t = t[:-1]
    return float(t)


def parse_object(raw: bytes | None):
    """The top-level member pairs of a message, or None when it is not a JSON object."""
    if raw is None:
        return None
    try:
        parsed = loads(raw.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return parsed if isinstance(parsed, Pairs) else None


def last(pairs, name):
    found = [v for k, v in pairs if k == name]
    return value_text(found[-1]) if found else None


def normalize_record(raw):
    pairs = parse_object(raw)
    if pairs is None:
        return []
    device, ts = last(pairs, "device_id"), last(pairs, "timestamp")
    event_time = parse_time(ts)
    out = []
    for k, v in pairs:
        if k in RESERVED:
            continue
        text = value_text(v)
        out.append((device, event_time, k, text, lenient_double(text)))
    return out


def envelope_record(raw):
    pairs = parse_object(raw)
    if pairs is None:
        return (None, None, None)
    ts = last(pairs, "timestamp")
    return (last(pairs, "device_id"), ts, parse_time(ts))


def quarantine_reason(raw):
    if raw is None:
        return "null_value"
    text = raw.decode("utf-8", errors="replace")
    try:
        parsed = loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(parsed, Pairs):
        return "not_object"
    if all(k in RESERVED for k, _ in parsed):
        return "envelope_only"
    return None


def decode_processed_record(raw):
    pairs = parse_object(raw)
    if pairs is None:
        return (None,) * 8
    get = {k: v for k, v in pairs}

    def text(name):
        v = get.get(name)
        return value_text(v)

    dv = get.get("double_val")
    if isinstance(dv, bool) or dv is None:
        double = None
    elif isinstance(dv, (int, float)):
        double = float(dv)
    elif dv in ("NaN", "Infinity", "-Infinity"):
        double = float(dv.replace("Infinity", "inf"))
    else:
        double = None
    t = parse_time(text("event_time"))
    parts = (t.year, t.month, t.day) if t else (None, None, None)
    return (text("device_id"), t, text("variable_id"), text("string_val"), double, *parts)


def reject_reason(raw):
    pairs = parse_object(raw)
    if pairs is None:
        return "malformed"
    keys = {k for k, _ in pairs}
    if not {"device_id", "event_time", "variable_id"} <= keys:
        return "missing_field"
    t = [v for k, v in pairs if k == "event_time"][-1]
    if not isinstance(t, str) or parse_time(t) is None:
        return "bad_time"
    return None


def type_document(source: str):
    pairs = loads(source)
    get = {k: v for k, v in pairs}
    t = get.get("event_time")
    if isinstance(t, str):
        event_time = parse_time(t)
    elif isinstance(t, (int, float)) and not isinstance(t, bool):
        event_time = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(t))
    else:
        event_time = None
    sv = (("null" if get["string_val"] is None else value_text(get["string_val"]))
          if "string_val" in get else None)
    dv = get.get("double_val")
    double = float(dv) if isinstance(dv, (int, float)) and not isinstance(dv, bool) else None
    return (value_text(get.get("device_id")), event_time, value_text(get.get("variable_id")), sv, double)
