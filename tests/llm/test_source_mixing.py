"""How the documents of one source are spread over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.source_mixing import key_bin


@pytest.mark.parametrize("quality", ["1.0", "0.05", "0.05 + 0.95 * rand(2)"])
def test_no_bin_is_crowded_whatever_the_quality(spark, quality):
    keys = spark.range(200_000).select((-F.log(F.lit(1.0) - F.rand(1)) / F.expr(quality)).alias("key"))
    bins = keys.groupBy(key_bin(F.col("key")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("bin").collect()
    assert max(b.n for b in bins) < 60  # 18 expected at most
    assert all(a.high < b.low for a, b in zip(bins, bins[1:]))


def test_a_key_of_zero_has_a_bin(spark):
    assert spark.range(1).select(key_bin(F.lit(0.0)).alias("bin")).first().bin < 0
