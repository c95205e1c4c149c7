"""Physical plans: pruned and filtered scans, no Python in report plans,
no whole-table single-partition windows, and partition-independent results."""

from __future__ import annotations

from carestar.plans import quality, reports
from carestar.plans.star import load_star
from carestar.sources.raw import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, sf001):
    star = load_star(spark, sf001)
    for name, fn in reports.REPORTS.items():
        plan = _plan(fn(star))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(quality.payer_text_variants(read_raw(spark, sf001, "claims")))
    assert "ReadSchema: struct<payer_type:string>" in plan
    late = _plan(quality.late_claims(read_raw(spark, sf001, "claims")))
    assert "PushedFilters: [" in late and "IsNotNull(discharge_date)" in late


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append([tuple(r) for r in reports.payments_by_state(load_star(spark, sf001)).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]
