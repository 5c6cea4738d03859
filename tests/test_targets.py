"""A job called again on its target goes on where it stopped, or replaces rows, and adds nothing twice."""

import os

import pytest

from gridlake.catalog import JOBS

from .compare import same_rows


@pytest.mark.parametrize("name", ["fact_grid_metrics", "gold_star_batch", "bronze_stream_ingest", "gold_fact_stream", "track_series_stream"])
def test_second_call_on_a_target_changes_nothing(spark, odd, tmp_path, name):
    first = JOBS[name](spark, odd, target=str(tmp_path)).toPandas()
    again = JOBS[name](spark, odd, target=str(tmp_path)).toPandas()
    assert len(first) > 0
    assert same_rows(again, first) is None


def test_stored_fact_is_read_by_day(spark, odd, tmp_path):
    JOBS["fact_grid_metrics"](spark, odd, target=str(tmp_path))
    stored = spark.read.parquet(os.path.join(str(tmp_path), "fact_grid_metrics", "version=0"))
    plan = stored.filter("fact_date = '2025-03-15'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fact_date" in plan
