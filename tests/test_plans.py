"""Physical plans: pushed filters, pruned columns, no Python UDFs, no Cartesian products."""

from __future__ import annotations

import os

import pytest

from vigil.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["signal_panel", "cohort_lookback_readings", "static_features", "carried_forward_bins"])
def test_no_python_udf_or_cartesian(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_chart_scan_is_pushed_and_pruned(spark, folder):
    df = jobs.cohort_lookback_readings(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "chartevents" in line and "FileScan" in line)
    assert "In(itemid" in scan
    assert "caregiver_id" not in scan and "storetime" not in scan and "value," not in scan


def test_panel_windows_are_partitioned(spark, folder):
    plan = _plan(jobs.signal_panel(spark, folder))
    for line in plan.split("\n"):
        if line.strip().startswith("+- Window") or line.strip().startswith("Window"):
            assert "stay_id" in line.split("]")[-2] or "stay_id" in line


def test_event_table_scanned_once(spark, folder):
    from vigil.operators import cohort, panel
    from vigil.sources.tables import ClinicalTables

    t = ClinicalTables(spark, folder)
    c = cohort.study_cohort(t.procedureevents, t.icustays)
    wide = _plan(panel.binned_wide(t.chartevents, c))
    assert sum("chartevents" in line and "FileScan" in line for line in wide.split("\n")) == 1
    # The imputed panel reads the written carried stage, never the event table again.
    final = _plan(panel.signal_panel(t.chartevents, c))
    assert not any("chartevents" in line and "FileScan" in line for line in final.split("\n"))


def test_cohort_reads_each_table_once(spark, folder):
    from vigil.operators import cohort
    from vigil.sources.tables import ClinicalTables

    t = ClinicalTables(spark, folder)
    df = cohort.study_cohort(t.procedureevents, t.icustays)
    df.collect()
    # After execution the adaptive plan's final section shows the runtime reuse.
    final = _plan(df).split("== Initial Plan ==")[0]
    lines = final.split("\n")
    assert sum("FileScan" in x and "procedureevents" in x for x in lines) == 1
    assert sum("FileScan" in x and "icustays" in x for x in lines) == 1


def test_long_stay_is_joined_in_parts(spark, folder):
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in limits:
        spark.conf.set(name, "-1")
    try:
        plan = _plan(jobs.bin_policy_aggregate(spark, folder))
    finally:
        for name in limits:
            spark.conf.unset(name)
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    # Both sides of the join are dealt out by stay and part; the combined bins move on their own.
    assert sum("_part" in line for line in shuffles) == 2
    assert any("_part" not in line and "bin_hour" in line for line in shuffles)
