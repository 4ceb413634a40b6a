"""Physical plans: one exchange for all series windows, none over a single partition."""

import os

from panelcast.plans.feature_job import load_panels, stacked_features, stacked_series
from panelcast.operators.features import add_series_features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_windows_share_one_exchange(spark, sf001):
    train, test = load_panels(spark, sf001)
    feats = add_series_features(stacked_series(train, test))
    plan = _plan(feats)
    # One exchange collapses copies by id, one serves every series window.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(code#" in plan
    assert "SinglePartition" not in plan


def test_raw_inputs_are_exchanged_once(spark, sf001):
    train, test = load_panels(spark, sf001)
    plan = stacked_features(train, test)._jdf.queryExecution().executedPlan()
    # An exchange of the wide rows passes on all 86 raw inputs.
    assert sum(width > 86 for width in _exchange_widths(plan)) == 1


def test_copies_of_wide_rows_are_dropped_without_sorting(spark, sf001):
    train, test = load_panels(spark, sf001)
    plan = stacked_features(train, test)._jdf.queryExecution().executedPlan()
    assert not any(width > 86 for width in _exchange_widths(plan, "SortAggregate"))
    assert any(width > 86 for width in _exchange_widths(plan, "HashAggregate"))


def _exchange_widths(node, kind: str = "Exchange") -> list[int]:
    """The number of columns that each exchange, or other step, of a plan passes on."""
    plan = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
    children = plan.children()
    below = [w for i in range(children.size()) for w in _exchange_widths(children.apply(i), kind)]
    return below + ([plan.output().size()] if plan.nodeName() == kind else [])


def test_scan_reads_only_needed_columns(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "train_panel.parquet")).where("ts_index > 900").select("id", "y_target")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ts_index), GreaterThan(ts_index,900)]" in plan
    assert "ReadSchema: struct<id:string,ts_index:bigint,y_target:double>" in plan
