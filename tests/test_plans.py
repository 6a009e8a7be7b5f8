"""Physical-plan properties: row paths stay JVM-native and scans are pruned."""

from __future__ import annotations

import pytest

from tabforge.plans import passengers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        passengers.clean_passengers,
        passengers.derive_passenger_features,
        passengers.index_categoricals,
        passengers.impute_fit_train_apply_test,
        passengers.unparsed_names_report,
    ],
)
def test_row_paths_have_no_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_projection_is_pushed_into_the_scan(spark, small_dir):
    plan = _plan(passengers.extract_title(spark, small_dir))
    assert "ReadSchema: struct<passenger_id:bigint,name:string>" in plan or "name:string" in plan
    assert "survived" not in plan.split("ReadSchema")[-1].split("\n")[0]
