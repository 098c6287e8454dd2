"""Check query plans for column pruning, filter pushdown, shuffle counts and JVM-only execution."""

import pytest
from tablemill.queries import history, preparation, profiles, regressions
from tablemill.sources.tables import read_table


@pytest.fixture
def plan(data, capsys):
    def explain(query) -> str:
        query(data.spark, str(data.folder)).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (preparation.drop_incomplete_rows, 0),
        (preparation.assemble_features, 0),
        (preparation.encode_items, 0),
        (preparation.keyed_split, 0),
        (preparation.random_split, 0),
        (regressions.tree_predictions, 0),
        (preparation.complete_row_bias, 1),
        (preparation.incomplete_row_causes, 1),
        (profiles.profile_summary, 1),
        (profiles.null_percentage, 1),
        (profiles.describe_numbers, 1),
        (profiles.statistics_by_shipper, 1),
        (profiles.approx_distinct_counts, 1),
        (profiles.distinct_counts, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_single_scan_without_python_udfs(plan, query, shuffles):
    plan_text = plan(query)
    assert plan_text.count("FileScan") == 1 and plan_text.count("Exchange ") == shuffles
    assert "Python" not in plan_text and "Join" not in plan_text


def test_unused_columns_are_pruned(plan):
    assert "remark" not in plan(profiles.statistics_by_shipper)
    assert "dataset" not in plan(history.scaling_metrics)


def test_null_filters_are_pushed_down(plan):
    assert "PushedFilters: [IsNotNull(" in plan(preparation.keyed_split)


def test_grouped_regression_uses_partial_aggregation(plan):
    pre_shuffle_plan = plan(regressions.linear_regression_by_shipper).rpartition(
        "Exchange "
    )[2]
    assert "partial_covar_pop" in pre_shuffle_plan and "Python" not in pre_shuffle_plan
