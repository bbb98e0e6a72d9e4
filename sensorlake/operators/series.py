"""Per-series sequential operators that stay parallel when one series is hot.

A series is one device (and variable).  A window partitioned by the series alone would
put a hot device -- possibly a third of all rows -- into one task.  Instead each
operator splits a series into hourly segments, works inside segments in parallel, and
stitches segment boundaries together from small per-segment summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import is_finite, seconds_between, utc_hour_start
from sensorlake.session import saved

MICROS_PER_HOUR = 3_600_000_000


def _segment(ts_col: str = "event_time"):
    """Hourly segment number of a timestamp (UTC hours since the epoch)."""
    return F.floor(F.unix_micros(ts_col) / F.lit(MICROS_PER_HOUR))


def numeric_series(readings: DataFrame) -> DataFrame:
    """Readings with device, variable and time and a finite number (NaN, infinities out)."""
    return readings.where(F.col("device_id").isNotNull() & F.col("variable_id").isNotNull()
                          & F.col("event_time").isNotNull() & is_finite(F.col("double_val")))


def reporting_gaps(readings: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    """Silent periods longer than ``min_gap_seconds`` between a device's distinct event times.

    Two times in one UTC hour are less than an hour apart, so every gap of an hour or
    more crosses an hour boundary: it runs from the last time of one non-empty hour to
    the first time of the next.  Only per-(device, hour) minima and maxima are needed.
    """
    if min_gap_seconds < 3600:
        raise ValueError("hourly segments find gaps of at least one hour")
    hours = (readings.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
             .groupBy("device_id", _segment().alias("seg"))
             .agg(F.min("event_time").alias("first_t"), F.max("event_time").alias("last_t")))
    w = Window.partitionBy("device_id").orderBy("seg")
    stitched = hours.select("device_id", F.lag("last_t").over(w).alias("gap_start"),
                            F.col("first_t").alias("gap_end"))
    return (stitched.where(F.col("gap_start").isNotNull())
            .withColumn("gap_seconds", seconds_between(F.col("gap_end"), F.col("gap_start")))
            .where(F.col("gap_seconds") > F.lit(float(min_gap_seconds))))


def state_changes(readings: DataFrame, variable: str = "door") -> DataFrame:
    """Every change of a device's state (``variable`` text) with the state before and after.

    Rows are ordered by time then text.  Inside an hourly segment the previous row comes
    from a window; a segment's first row takes the last state of the device's previous
    non-empty segment, found from one summary row per segment.
    """
    rows = (readings.where((F.col("variable_id") == F.lit(variable)) & F.col("device_id").isNotNull()
                           & F.col("event_time").isNotNull() & F.col("string_val").isNotNull())
            .select("device_id", "event_time", "string_val", _segment().alias("seg")))
    in_seg = Window.partitionBy("device_id", "seg").orderBy("event_time", "string_val")
    rows = rows.withColumn("prev", F.lag("string_val").over(in_seg))
    seg_last = (rows.groupBy("device_id", "seg")
                .agg(F.max_by("string_val", F.struct("event_time", "string_val")).alias("last_state")))
    by_seg = Window.partitionBy("device_id").orderBy("seg")
    carry = seg_last.select("device_id", "seg", F.lag("last_state").over(by_seg).alias("carry"))
    # rows are already partitioned by (device, segment); only the small carry table moves
    stitched = rows.join(carry, ["device_id", "seg"], "left").withColumn(
        "prev", F.coalesce(F.col("prev"), F.col("carry")))
    return (stitched.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("string_val")))
            .select("device_id", "event_time", F.col("prev").alias("from_state"),
                    F.col("string_val").alias("to_state")))


def rolling_mean(readings: DataFrame, keys: Sequence[str] = ("device_id", "variable_id"),
                 window_seconds: int = 3600) -> DataFrame:
    """Trailing ``(t - window, t]`` count and mean at every finite numeric reading.

    Time is cut into segments as long as the window, which then holds the start of the
    reading's own segment and the end of the one before.  Both parts are running totals,
    one forward and one backward; the backward totals are dated one window later, so that
    the next one after ``t`` is the part sought.  The work stays linear in the readings.
    """
    keys, span = list(keys), window_seconds * 1_000_000
    base = (numeric_series(readings).select(*keys, "event_time", "double_val", F.unix_micros("event_time").alias("t"))
            .withColumn("seg", F.floor(F.col("t") / F.lit(span))))

    def totals(order):
        w = (Window.partitionBy(*keys, "seg").orderBy(order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return F.struct(F.count(F.lit(1)).over(w).alias("n"), F.sum("double_val").over(w).alias("total"))

    summed = base.select("*", totals(F.col("t").asc()).alias("head"), totals(F.col("t").desc()).alias("tail"))
    none = F.lit(None).cast("struct<n:bigint,total:double>")
    both = summed.select(*keys, "event_time", "double_val", "head", F.explode(F.array(
        F.struct("seg", "t", F.lit(True).alias("own"), none.alias("tail")),
        F.struct((F.col("seg") + 1).alias("seg"), (F.col("t") + F.lit(span)).alias("t"),
                 F.lit(False).alias("own"), F.col("tail")))).alias("at"))
    # Latest first; at one instant the readings come before the totals that begin there.
    later = (Window.partitionBy(*keys, "at.seg").orderBy(F.col("at.t").desc(), F.col("at.own").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = both.withColumn("before", F.last("at.tail", ignorenulls=True).over(later)).where(F.col("at.own"))
    n = F.col("head.n") + F.coalesce(F.col("before.n"), F.lit(0))
    return joined.select(*keys, "event_time", "double_val", n.alias("n_1h"), (
        (F.col("head.total") + F.coalesce(F.col("before.total"), F.lit(0.0))) / n).alias("mean_1h"))


def stuck_runs(readings: DataFrame, more_than: int = 5) -> DataFrame:
    """Runs of more than ``more_than`` consecutive readings of one value, however long they last.

    Readings of a series with equal time and value count once.  Runs are found inside hourly
    segments; only the first and last run of a segment can continue in another, so these few
    are put together per series.
    """
    keys = ["device_id", "variable_id"]
    rows = (numeric_series(readings).select(*keys, "event_time", "double_val").distinct()
            .withColumn("seg", _segment()))
    in_seg = Window.partitionBy(*keys, "seg").orderBy("event_time", "double_val")
    starts = F.coalesce(F.col("double_val") != F.lag("double_val").over(in_seg), F.lit(True))
    runs = (rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_seg))
            .groupBy(*keys, "seg", "run")
            .agg(F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end"),
                 F.first("double_val").alias("double_val"), F.count(F.lit(1)).alias("readings"))
            .withColumn("last_run", F.max("run").over(Window.partitionBy(*keys, "seg"))))
    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    by_time = Window.partitionBy(*keys).orderBy("seg", "run")
    breaks = ((F.col("double_val") != F.lag("double_val").over(by_time))
              | (F.col("seg") == F.lag("seg").over(by_time)))
    joined = (runs.where(at_edge).withColumn("breaks", F.coalesce(breaks, F.lit(True)).cast("int"))
              .withColumn("chain", F.sum("breaks").over(by_time)).groupBy(*keys, "chain")
              .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                   F.first("double_val").alias("double_val"), F.sum("readings").alias("readings")))
    columns = [*keys, "run_start", "run_end", "double_val", "readings"]
    return (runs.where(~at_edge).select(*columns).unionByName(joined.select(*columns))
            .where(F.col("readings") > F.lit(more_than)))


def value_by_state(readings: DataFrame, variable: str = "power", state: str = "status") -> DataFrame:
    """Readings and mean of ``variable`` for each device and the ``state`` text then in force.

    A state holds from its reading until the device's next one; of several at one instant the
    greatest counts.  Inside an hourly segment a window finds it; readings before a segment's
    first state take the last one of earlier segments, from one summary row per segment.
    """
    is_state = (F.col("variable_id") == F.lit(state)) & F.col("string_val").isNotNull()
    is_value = (F.col("variable_id") == F.lit(variable)) & is_finite(F.col("double_val"))
    rows = (readings.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull() & (is_state | is_value))
            .select("device_id", "event_time", F.when(is_state, F.col("string_val")).alias("state"),
                    F.when(is_value, F.col("double_val")).alias("value"), _segment().alias("seg")))
    in_seg = (Window.partitionBy("device_id", "seg").orderBy("event_time", F.col("state").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_seg = (Window.partitionBy("device_id").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1))
    carried = (rows.groupBy("device_id", "seg")
               .agg(F.max(F.when(F.col("state").isNotNull(), F.struct("event_time", "state"))).alias("latest"))
               .select("device_id", "seg", F.last("latest.state", ignorenulls=True).over(by_seg).alias("carried")))
    sums = (rows.withColumn("in_force", F.last("state", ignorenulls=True).over(in_seg))
            .where(F.col("value").isNotNull()).groupBy("device_id", "seg", "in_force")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")))
    return (sums.join(carried, ["device_id", "seg"])
            .groupBy("device_id", F.coalesce("in_force", "carried").alias(state))
            .agg(F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias(f"mean_{variable}")))


def hourly_integrals(readings: DataFrame) -> DataFrame:
    """Area under each numeric series and the time it covers, per UTC hour.

    Readings of one instant count as one, the mean of their distinct values.  Values run in
    straight lines between consecutive readings at most an hour apart; longer gaps are not
    covered.  Such a line stays in one hour or ends in the next, so windows inside hours need
    only the last reading of the hour before and the first of the hour after.  ``covered`` is
    in microseconds, ``integral`` in value times hours.
    """
    keys = ["device_id", "variable_id"]
    # One exchange: all that follows up to the hourly sums is grouped by more than these columns.
    points = (numeric_series(readings).select(*keys, F.unix_micros("event_time").alias("t"), "double_val", _segment().alias("seg"))
              .repartition(*keys, "seg").distinct().groupBy(*keys, "seg", "t").agg(F.avg("double_val").alias("v")))

    def area(t0, v0, t1, v1):
        return (v0 / 2 + v1 / 2) * ((t1 - t0) / F.lit(float(MICROS_PER_HOUR)))

    in_seg = Window.partitionBy(*keys, "seg").orderBy("t")
    t, v, point = F.col("t"), F.col("v"), F.struct("t", "v")
    hours = (points.withColumn("area", area(F.lag("t").over(in_seg), F.lag("v").over(in_seg), t, v))
             .groupBy(*keys, "seg").agg(F.coalesce(F.sum("area"), F.lit(0.0)).alias("area"),
                                        F.min(point).alias("head"), F.max(point).alias("tail")))

    by_seg = Window.partitionBy(*keys).orderBy("seg")
    hours = hours.withColumn("before", F.lag("tail").over(by_seg)).withColumn("after", F.lead("head").over(by_seg))
    start = F.col("seg") * F.lit(MICROS_PER_HOUR)
    end = start + F.lit(MICROS_PER_HOUR)

    def at(border, left, right):
        """Value where the line between two readings meets the border of an hour."""
        share = (border - left["t"]) / (right["t"] - left["t"])
        return left["v"] * (F.lit(1.0) - share) + right["v"] * share

    def joined(left, right, value, otherwise):
        return F.when(right["t"] - left["t"] <= F.lit(MICROS_PER_HOUR), value).otherwise(otherwise)

    head, tail, before, after = (F.col(c) for c in ("head", "tail", "before", "after"))
    first = joined(before, head, start, head["t"])
    last = joined(tail, after, end, tail["t"])
    return hours.select(
        *keys, "seg", (last - first).alias("covered"),
        (F.col("area") + joined(before, head, area(start, at(start, before, head), head["t"], head["v"]), F.lit(0.0))
         + joined(tail, after, area(tail["t"], tail["v"], end, at(end, tail, after)), F.lit(0.0))).alias("integral"))


def daily_integrals(readings: DataFrame) -> DataFrame:
    """Covered hours, area under the values and time-weighted mean of each series and UTC day.

    For power in watts the area is the energy in watt-hours.  Days without covered time, as
    with a single reading, have no row.  See :func:`hourly_integrals`.
    """
    day = F.date_from_unix_date(F.floor(F.col("seg") / F.lit(24)).cast("int"))
    days = (hourly_integrals(readings).groupBy("device_id", "variable_id", day.alias("day"))
            .agg(F.sum("covered").alias("covered"), F.sum("integral").alias("integral"))
            .where(F.col("covered") > 0))
    hours = F.col("covered") / F.lit(float(MICROS_PER_HOUR))
    return days.select("device_id", "variable_id", "day", hours.alias("covered_hours"), "integral",
                       (F.col("integral") / hours).alias("mean_val"))


def hourly_fill(readings: DataFrame, start: str, end: str) -> DataFrame:
    """Hourly grid of every numeric series with the last value carried over silent hours.

    Hourly means are computed first (a partial aggregation), so the window that finds
    the next reported hour sees at most one row per hour of the ``[start, end)`` range.
    """
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.lit(end))
    hourly = (numeric_series(readings)
              .where((F.col("event_time") >= lo) & (F.col("event_time") < hi))
              .groupBy("device_id", "variable_id", utc_hour_start(F.col("event_time")).alias("h"))
              .agg(F.avg("double_val").alias("value")))
    w = Window.partitionBy("device_id", "variable_id").orderBy("h")
    nxt = F.lead("h").over(w)
    filled_until = F.coalesce(nxt - F.expr("INTERVAL 1 HOUR"), F.col("h"))
    spans = hourly.select("device_id", "variable_id", "h", "value", filled_until.alias("until"))
    grid = spans.select("device_id", "variable_id", "value", "h",
                        F.explode(F.sequence("h", "until", F.expr("INTERVAL 1 HOUR")))
                        .alias("bucket_start"))
    return grid.select("device_id", "variable_id", "bucket_start", "value",
                       (F.col("bucket_start") != F.col("h")).alias("filled"))


def _local_ewma(alpha: float, keys: list[str]):
    """Per partition (sorted by series and order keys): each run's EWMA assuming the run
    starts its series, plus the row's 1-based position ``j`` in the run.

    Batches are processed with pandas' grouped EWM; a run cut by a batch boundary is
    continued with the same linear correction used across partitions.
    """
    import numpy as np

    def run(batches):
        last_key, last_s, last_j = None, 0.0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            key_frame = pdf[keys]
            run_id = (key_frame != key_frame.shift()).any(axis=1).cumsum()
            x = pdf["double_val"].astype("float64")
            s = (x.groupby(run_id).ewm(alpha=alpha, adjust=False).mean()
                 .reset_index(level=0, drop=True).sort_index().to_numpy())
            j = (pdf.groupby(run_id).cumcount() + 1).to_numpy(dtype="int64")
            first_key = tuple(key_frame.iloc[0])
            if first_key == last_key:
                head = (run_id == 1).to_numpy()
                s[head] = s[head] + np.power(1.0 - alpha, j[head]) * (last_s - x.iloc[0])
                j[head] = j[head] + last_j
            last_key, last_s, last_j = tuple(key_frame.iloc[-1]), float(s[-1]), int(j[-1])
            yield pdf.assign(s_local=s, j=j)
    return run


def ewma(readings: DataFrame, alpha: float = 0.3, keys: Sequence[str] = ("device_id", "variable_id"),
         partitions: int | None = None) -> DataFrame:
    """Exponentially weighted moving average per series: s1 = x1, si = a xi + (1 - a) s(i-1).

    Rows are range-partitioned by (series, time, value), so a hot series is split across
    many tasks in order.  Each task scans its rows once (vectorised batches in pandas),
    treating every run as if it began its series.  A run that continues a series from
    the previous partition is then corrected by ``(1 - a)^j * (C - x1)``, where ``C`` is
    the true last value before it; there is at most one such run per partition, so the
    correction table is bounded by the partition count and can be broadcast.
    """
    keys = list(keys)
    spark = readings.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = keys + ["event_time", "double_val"]
    rows = (numeric_series(readings).select(*keys, "event_time", "double_val")
            .repartitionByRange(n_parts, *order)
            .sortWithinPartitions(*order)
            .withColumn("part", F.spark_partition_id()))
    out_schema = (rows.schema.simpleString()[len("struct<"):-1]
                  + ",s_local:double,j:bigint")
    scanned = saved(rows.mapInPandas(_local_ewma(alpha, keys), out_schema))

    # The first and last run of each partition: the only runs that can cross a boundary.
    runs = (scanned.groupBy("part", *keys)
            .agg(F.max("j").alias("n"), F.min_by("double_val", "j").alias("x1"),
                 F.max_by("s_local", "j").alias("s_last")))
    run = F.struct(*keys, "n", "x1", "s_last")
    edge_runs = (runs.groupBy("part").agg(F.min(run).alias("first"), F.max(run).alias("last"))
                 .select("part", F.explode(F.array_distinct(F.array("first", "last"))).alias("run"))
                 .select("part", "run.*"))

    decay = 1.0 - alpha

    def chain(pdf):
        import pandas as pd
        pdf = pdf.sort_values("part")
        out, carry = [], None
        for row in pdf.itertuples(index=False):
            if carry is None:
                true_last = row.s_last
            else:
                delta = carry - row.x1
                out.append((*[getattr(row, k) for k in keys], row.part, delta))
                true_last = row.s_last + decay ** row.n * delta
            carry = true_last
        return pd.DataFrame(out, columns=keys + ["part", "delta"])

    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in rows.schema.fields if f.name in keys)
    corrections = edge_runs.groupBy(*keys).applyInPandas(
        chain, f"{key_schema}, part int, delta double")
    # At most one continuation run per partition: bounded by the partition count.
    joined = scanned.join(F.broadcast(corrections), keys + ["part"], "left")
    value = F.col("s_local") + F.coalesce(
        F.pow(F.lit(decay), F.col("j")) * F.col("delta"), F.lit(0.0))
    return joined.select(*keys, "event_time", "double_val", value.alias("ewma"))
