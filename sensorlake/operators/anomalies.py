"""Anomaly scoring of readings against each device's own learned normal behaviour.

For every device and variable the normal range is learned from its finite readings as
a robust baseline: the median and the interquartile range (approximate percentiles,
one partial aggregation).  Each reading is scored by its distance from the median in
robust standard deviations (IQR / 1.349); scores above a threshold, and NaN or
infinite values, are anomalies.  The baseline has one row per series and is joined
back on the series keys; adaptive execution broadcasts it only when its measured size
is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import is_finite

# A robust standard deviation is the interquartile range divided by this constant.
IQR_TO_SIGMA = 1.349
DEFAULT_THRESHOLD = 3.5
MIN_BASELINE_READINGS = 8
BASELINE_ACCURACY = 200
LEAST_RELATIVE_SIGMA = 0.01  # of the median, where all readings of a variable are alike
LEAST_SIGMA = 1e-6


def learn_baseline(readings: DataFrame, keys: Sequence[str] = ("device_id", "variable_id"),
                   accuracy: int = BASELINE_ACCURACY) -> DataFrame:
    """Per series: readings learned from, median and robust sigma.

    ``accuracy`` sizes each series' quantile sketch (rank error about 1/accuracy); a
    small sketch keeps the aggregation state per series small when there are millions
    of series.
    """
    q = F.percentile_approx("double_val", [0.25, 0.5, 0.75], accuracy)
    return (readings.where(F.col("device_id").isNotNull() & F.col("variable_id").isNotNull()
                           & is_finite(F.col("double_val")))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("baseline_n"), q.alias("q"))
            .select(*keys, "baseline_n",
                    F.col("q")[1].alias("baseline_median"),
                    ((F.col("q")[2] - F.col("q")[0]) / F.lit(IQR_TO_SIGMA)).alias("baseline_sigma")))


def score_readings(readings: DataFrame, keys: Sequence[str] = ("device_id", "variable_id"),
                   threshold: float = DEFAULT_THRESHOLD,
                   min_readings: int = MIN_BASELINE_READINGS) -> DataFrame:
    """Numeric readings with their robust score and an anomaly flag.

    Columns: device_id, variable_id, event_time, double_val, baseline_median,
    baseline_sigma, score (NULL for NaN and infinite values), is_anomaly.  A series with
    under ``min_readings`` finite readings is measured against all devices' readings of its
    variable.  A series without spread takes its variable's, and a variable without spread
    a hundredth of its median.
    """
    keys = list(keys)
    usual = learn_baseline(readings, ["variable_id"]).select(
        "variable_id", F.col("baseline_median").alias("usual_median"), F.col("baseline_sigma").alias("usual_sigma"))
    numeric = readings.where(F.col("device_id").isNotNull() & F.col("variable_id").isNotNull()
                             & F.col("double_val").isNotNull())
    joined = numeric.join(learn_baseline(readings, keys), keys, "left").join(usual, "variable_id", "left")
    learned = F.coalesce(F.col("baseline_n") >= F.lit(min_readings), F.lit(False))
    median = F.when(learned, F.col("baseline_median")).otherwise(F.col("usual_median"))
    sigma = (F.when(learned & (F.col("baseline_sigma") > F.lit(0.0)), F.col("baseline_sigma"))
             .when(F.col("usual_sigma") > F.lit(0.0), F.col("usual_sigma"))
             .otherwise(F.greatest(F.abs(median) * F.lit(LEAST_RELATIVE_SIGMA), F.lit(LEAST_SIGMA))))
    score = F.when(is_finite(F.col("double_val")), F.abs(F.col("double_val") - median) / sigma)
    flag = (~is_finite(F.col("double_val"))) | F.coalesce(score > F.lit(threshold), F.lit(False))
    return joined.select(*keys, "event_time", "double_val", median.alias("baseline_median"),
                         sigma.alias("baseline_sigma"), score.alias("score"), flag.alias("is_anomaly"))
