import pytest

from tablemill.storage.workspace import materialize, materialize_steps, get_shared_root


def test_materialize_steps_keeps_only_input_and_final_result(spark):
    source = materialize(spark.range(5))
    tables_before = set(get_shared_root(spark).names())
    table_counts = []

    def count_new_tables() -> int:
        return len(set(get_shared_root(spark).names()) - tables_before)

    def double_ids(df):
        table_counts.append(count_new_tables())
        return materialize(df).selectExpr("2 * id AS id")

    result = materialize_steps(source, [double_ids] * 4)
    assert sorted(row.id for row in result.collect()) == [0, 16, 32, 48, 64]
    assert [*table_counts, count_new_tables()] == [1, 2, 2, 2, 1]
    assert source.count() == 5


def test_previous_result_remains_readable_after_step_failure(spark):
    inputs = []

    def fail(df):
        inputs.append(df)
        raise OSError("this step cannot go on")

    with pytest.raises(OSError):
        materialize_steps(spark.range(5), [lambda df: df.filter("id > 1"), fail])
    assert inputs[0].count() == 3
