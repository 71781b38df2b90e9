"""Tests for BatchLog and StateTable, which track writes by batch ID."""

import pytest

from flowweir.schema import BIGINT, STRING, columns
from flowweir.sources import batch_table
from flowweir.sources.batch_table import BatchLog, StateTable
from tests.builders import fail_on_call, collect_sorted_rows, table

SCHEMA = columns(part=STRING, key=STRING, n=BIGINT)


@pytest.fixture
def logged(spark, tmp_path):
    return BatchLog(spark, str(tmp_path / "a log"), SCHEMA, "part")


@pytest.fixture
def state(spark, tmp_path):
    return StateTable(spark, str(tmp_path / "a table"), SCHEMA, "part")


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, "part string, key string, n long", values)


def test_new_tables_are_empty(logged, state):
    assert (
        collect_sorted_rows(logged.history())
        == collect_sorted_rows(logged.latest())
        == collect_sorted_rows(state.current())
        == []
    )


def test_append_is_idempotent_per_batch_id(logged, rows):
    logged.append(rows(("a", "x", 1)), 9)
    for _ in range(2):
        logged.append(rows(("a", "y", 2), ("b", "z", 3)), 10)
    assert collect_sorted_rows(logged.history(), "key", "batch_id") == [
        ("x", 9),
        ("y", 10),
        ("z", 10),
    ]
    assert collect_sorted_rows(logged.batch(10, {"a"}), "key") == [("y",)]
    assert collect_sorted_rows(logged.latest(), "key") == [("y",), ("z",)]
    assert (
        collect_sorted_rows(logged.latest(before=10))
        == collect_sorted_rows(logged.history({"a"}, before=10))
        == [("a", "x", 1, 9)]
    )


def test_replace_can_empty_a_partition_and_deletes_stale_rows(spark, state, rows):
    state.replace(rows(("a", "x", 1), ("b", "y", 2), ("c", "z", 3)), (), 9)
    assert state.replace(rows(("a", "x", 5)), {"b"}, 10) == {"a", "b"}
    rows_on_disk = collect_sorted_rows(spark.read.parquet(state.path), *SCHEMA.names)
    assert (
        collect_sorted_rows(state.current())
        == rows_on_disk
        == [("a", "x", 5), ("c", "z", 3)]
    )


@pytest.mark.parametrize(
    "stop", [(StateTable, "_commit"), (batch_table, "overwrite_partitions")]
)
def test_failed_batch_is_not_visible_and_retries_are_idempotent(
    state, rows, monkeypatch, stop
):
    state.accumulate(rows(("a", "x", 1), ("b", "x", 1)), ["part", "key"], 0)
    increments_df = rows(("a", "x", 2), ("a", "y", 4))
    fail_on_call(monkeypatch, *stop, 1)
    with pytest.raises(OSError, match="simulated"):
        state.accumulate(increments_df, ["part", "key"], 1)
    assert collect_sorted_rows(state.current()) == [("a", "x", 1), ("b", "x", 1)]
    for _ in range(2):
        state.accumulate(increments_df, ["part", "key"], 1)
    assert collect_sorted_rows(state.current()) == [
        ("a", "x", 3),
        ("a", "y", 4),
        ("b", "x", 1),
    ]
