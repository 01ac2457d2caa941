"""Every job stays on the JVM: no plan evaluates Python per row or per batch."""

import os

import pytest

from tests.jobs import ALL_JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")


@pytest.mark.parametrize("name", sorted(ALL_JOBS))
def test_no_python_in_plan(spark, data_root, name):
    df = ALL_JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan]
