"""Daily rounds, lost responses and stored summaries: second runs, broken runs and untouched rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from monsoon.plans import history
from monsoon.session import new_work_dir
from tests.conftest import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_other_stored_summaries_stay(spark, medium):
    path = new_work_dir(spark, "summary")
    stored = history.stored_daily_country_stats(spark, medium)
    # A mark that only rows which were not restated still carry.
    history.write_daily_summary(stored.withColumn("cities", F.lit(-1).cast("bigint")), path)
    restated = history.restate_summary(history._history(spark, medium), history._etl_rows(spark, medium), path)
    after = spark.read.parquet(path).withColumn("date", F.col("date").cast("date"))
    assert after.count() == stored.count()
    assert 0 < restated.count() < stored.count()
    changed = after.filter("cities > 0").select(*restated.select(after.columns).columns)
    assert_same_rows(_rows(changed), _rows(restated.select(changed.columns)))
