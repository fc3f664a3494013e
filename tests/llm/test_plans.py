"""Tests that operators documented as using only Spark built-ins do so in every staged and final plan."""

import re

import pytest

from loamflow.llm import jobs
from loamflow.sources import folders
from tests.support import get_physical_plan

# Plan nodes that indicate Python workers, rows sent from Python, or all-pairs joins.
FORBIDDEN_OPERATORS = (
    "Python|Arrow|Pandas|ExistingRDD|LocalTableScan|Cartesian|NestedLoop"
)


@pytest.mark.parametrize(
    "job",
    [
        jobs.url_verdicts,
        jobs.license_matches,
        jobs.benchmark_overlap,
        jobs.shard_assignment,
    ],
)
def test_plans_use_only_builtin_functions(spark, sample_dir, job, monkeypatch):
    plans, original_stage = [], folders._stage

    def record_plan_and_stage(df, *args):
        plans.append(get_physical_plan(df))
        return original_stage(df, *args)

    monkeypatch.setattr(folders, "_stage", record_plan_and_stage)
    plans.append(get_physical_plan(job(spark, sample_dir)))
    assert len(plans) > 1
    assert not re.findall(FORBIDDEN_OPERATORS, "".join(plans))
