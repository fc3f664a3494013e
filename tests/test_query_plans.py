"""Tests that physical plans avoid operators that would prevent the jobs from scaling."""

import re

import pytest

from loamflow.plans.catalog import jobs
from tests.support import configured, get_physical_plan

JOBS_WITH_JOINS = [
    "monthly_water_balance",
    "et0_first_days",
    "delivery_quality",
    "drydown_rates",
    "site_wide_gaps",
]


@pytest.mark.parametrize("name", [*JOBS_WITH_JOINS])
def test_plan_has_no_python_udf_single_partition_cross_join_or_broadcast(
    spark, sample_dir, name
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(jobs()[name](spark, sample_dir))
    assert not re.search("Python|SinglePartition|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "name", ["weather_fill_skill", "neighbour_site_fill", "gapless_daily_weather"]
)
def test_daily_site_data_is_not_broadcast_even_for_small_inputs(
    spark, awkward_dir, name
):
    assert "Broadcast" not in get_physical_plan(jobs()[name](spark, awkward_dir))
