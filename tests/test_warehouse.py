"""Tests for full loads, incremental daily loads and label review merges."""

from datetime import date

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from flowweir.errors import InputRefused, LoadMismatchError, MissingInputError
from flowweir.plans import baseline, corrections, loading
from flowweir.plans.incremental import DailyWarehouse
from flowweir.queries.warehouse import (
    INCREMENTAL_DAILY_LOAD_SQL,
    MERGE_LABEL_REVIEWS_SQL,
)
from flowweir.schema import LABEL_REVIEWS
from flowweir.sources import warehouse
from flowweir.sources.jdbc import JdbcWarehouse
from flowweir.sources.lake import overwrite_lake
from flowweir.sources.tables import read_flows, read_table
from tests.builders import (
    fail_on_call,
    flow,
    make_df,
    make_review,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_matches_sql

SECONDS_PER_DAY = 86_400


def test_reload_replaces_all_rows_and_preserves_schema(spark, tmp_path, namespace):
    lake_path = str(tmp_path / "lake")
    flow_table = f"{namespace}.flows"
    loading.archive_records(make_df(spark, [flow(1, dataset_split="test")]), lake_path)
    loading.load_flow_table(spark, lake_path, flow_table)
    original_schema = spark.table(flow_table).schema

    loading.archive_records(make_df(spark, [flow(2), flow(3)]).drop("spkts"), lake_path)
    (tmp_path / "lake" / "notes.txt").write_text("not Parquet")
    assert [
        loading.load_flow_table(spark, lake_path, flow_table) for _ in range(2)
    ] == [2, 2]
    stored_df = spark.table(flow_table)
    assert stored_df.schema == original_schema and "rate" not in stored_df.columns
    assert collect_sorted_rows(stored_df, "flow_id", "traffic_volume", "spkts") == [
        (2, "low", None),
        (3, "low", None),
    ]
    assert stored_df.select("id", "loaded_at").dropna().distinct().count() == 2
    with pytest.raises(LoadMismatchError):
        loading.load_flow_table(spark, lake_path, flow_table, expected_rows=3)


@pytest.mark.parametrize("lake", ["absent", "half_written"])
def test_missing_or_incomplete_lake_leaves_warehouse_unchanged(
    spark, tmp_path, namespace, lake
):
    (tmp_path / "half_written" / "_temporary").mkdir(parents=True)
    loading.reload_flows(make_df(spark, [flow(1)]), f"{namespace}.flows")
    with pytest.raises(MissingInputError):
        loading.load_flow_table(spark, str(tmp_path / lake), f"{namespace}.flows")
    assert spark.table(f"{namespace}.flows").count() == 1


def test_publish_features_overwrites_data_and_schema(spark, tmp_path, namespace):
    table(spark, "old string", [("x",)]).write.saveAsTable(f"{namespace}.features")
    table(spark, "dur double, label int", [(1.0, 0)]).write.parquet(
        f"{tmp_path}/features"
    )
    for _ in range(2):
        stored_df = baseline.publish_features(
            spark, f"{tmp_path}/features", f"{namespace}.features"
        )
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
        [("dur", "double"), ("label", "int")],
        [(1.0, 0)],
    )


def test_tables_missing_from_catalog_are_reregistered(spark):
    loading.reload_flows(
        make_df(spark, [flow(1), flow(2, dataset_split="test")]), "forgotten_flows"
    )
    spark.sql("DROP TABLE forgotten_flows")
    warehouse.register_existing_tables(spark)
    assert collect_sorted_rows(
        spark.table("forgotten_flows"), "flow_id", "dataset_split"
    ) == [(1, "train"), (2, "test")]
    assert collect_sorted_rows(
        loading.reload_flows(make_df(spark, [flow(3)]), "forgotten_flows"), "flow_id"
    ) == [(3,)]


def test_reconciliation_reports_missing_rows(spark, tmp_path, namespace):
    lake_path = str(tmp_path / "lake")
    flow_table = f"{namespace}.flows"
    expected_df = loading.publishable_flows(
        make_df(spark, [flow(1), flow(2, sbytes=5_000), flow(3, dataset_split="test")])
    )
    with pytest.raises(MissingInputError):
        loading.reconcile(expected_df, lake_path, flow_table)
    loading.reload_flows(
        overwrite_lake(expected_df.filter("flow_id < 3"), lake_path).filter(
            "flow_id < 2"
        ),
        flow_table,
    )
    assert collect_sorted_rows(
        loading.reconcile(expected_df, lake_path, flow_table)
    ) == [
        ("test", "low", 1, 0, 0, 150, 0, False),
        ("train", "low", 1, 1, 1, 150, 150, True),
        ("train", "medium", 1, 1, 0, 5_050, 0, False),
    ]


@pytest.mark.parametrize("step", ["_update_summaries", "_mark_complete"])
def test_interrupted_daily_load_resumes_from_last_commit(
    spark, odd_dir, namespace, monkeypatch, step
):
    daily_warehouse = DailyWarehouse(spark, namespace)
    records = read_flows(spark, odd_dir)
    fail_on_call(monkeypatch, DailyWarehouse, step, 2)
    with pytest.raises(OSError, match="simulated"):
        daily_warehouse.load(records, days_per_commit=4)
    day_numbers, completed_days = zip(
        *collect_sorted_rows(
            daily_warehouse.table("completed_loads"), "day_number", "load_day"
        )
    )
    committed_files = {
        path
        for path in daily_warehouse.table("daily_flows").inputFiles()
        if any(f"={n}/" in path for n in day_numbers)
    }

    assert (
        committed_files
        and len(completed_days) == 4
        and min(daily_warehouse.load(records, days_per_commit=4))
        > str(max(completed_days))
    )
    assert committed_files < set(daily_warehouse.table("daily_flows").inputFiles())
    assert daily_warehouse.load(records) == []
    history = daily_warehouse.table("summary_history").drop(
        "day_number", "timed_flows", "total_duration"
    )
    assert_matches_sql(history, odd_dir, INCREMENTAL_DAILY_LOAD_SQL)


def test_daily_load_upserts_summary_rows(spark, namespace):
    daily_warehouse = DailyWarehouse(spark, namespace)
    records = make_df(
        spark,
        [flow(1), flow(2, SECONDS_PER_DAY, dur=2.5), flow(3, SECONDS_PER_DAY, label=1)],
    )
    assert daily_warehouse.load(records, before=date(2025, 3, 4)) == ["2025-03-03"]
    for name in (
        "daily_flows",
        "summary_history",
        "current_summary",
        "completed_loads",
    ):
        spark.sql(f"DROP TABLE {namespace}.{name}")
    assert daily_warehouse.load(records) == ["2025-03-04"]
    assert collect_sorted_rows(
        daily_warehouse.table("current_summary"), "label", "flow_count", "avg_duration"
    ) == [(0, 2, 2.0), (1, 1, 1.5)]
    with pytest.raises(InputRefused, match="2025-03-02"):
        daily_warehouse.load(make_df(spark, [flow(4, -SECONDS_PER_DAY)]))


def test_daily_load_handles_calendar_boundary_dates(spark, namespace):
    days = ["0001-01-01", "1582-10-10", "2025-03-03", "9999-12-31"]
    received_at = F.lit([f"{day} 23:59:59Z" for day in days])[F.col("flow_id")].cast(
        "timestamp"
    )
    daily_warehouse = DailyWarehouse(spark, namespace)
    assert (
        daily_warehouse.load(
            make_df(spark, map(flow, range(4))).withColumn("received_at", received_at)
        )
        == days
    )
    history = daily_warehouse.table("summary_history").withColumn(
        "load_day", F.col("load_day").cast("string")
    )
    assert collect_sorted_rows(history, "load_day", "flow_count") == list(
        zip(days, range(1, 5))
    )


def test_late_flows_are_reported_once_and_duplicates_are_ignored(
    spark, namespace, caplog
):
    daily_warehouse = DailyWarehouse(spark, namespace)
    for batch in (
        [flow(1)],
        [flow(1)] * 2,
        [flow(1), flow(2)],
        [flow(1), flow(2), flow(2)],
    ):
        daily_warehouse.load(make_df(spark, batch))
    assert caplog.text.count("1 flows of completed days were not loaded") == 1
    assert [
        collect_sorted_rows(daily_warehouse.table(name), "flow_id")
        for name in ("daily_flows", "late_flows")
    ] == [[(1,)], [(2,)]]


def test_merge_handles_out_of_order_and_duplicate_reviews(spark, odd_dir, namespace):
    reviews = read_table(spark, odd_dir, "label_reviews")
    warehouse.replace_table(read_flows(spark, odd_dir).distinct(), f"{namespace}.flows")
    for predicate in (
        "review_id >= 100",
        "review_id < 50",
        "review_id BETWEEN 40 AND 110",
    ):
        merged_df = corrections.merge_reviews(
            reviews.filter(predicate), f"{namespace}.flows"
        )
    flows = merged_df.select(
        "flow_id", "dataset_split", "label", "attack_cat", "review_id", "label_changed"
    )
    assert_matches_sql(flows, odd_dir, MERGE_LABEL_REVIEWS_SQL)


def test_merge_writes_only_new_verdicts_and_persists_across_failures_reloads_and_sessions(
    spark, monkeypatch
):
    def merge(*reviews):
        corrections.merge_reviews(make_df(spark, reviews, LABEL_REVIEWS), "merged")

    def query_merged_view():
        return collect_sorted_rows(
            spark.sql("SELECT flow_id, label, label_changed, sbytes FROM merged")
        )

    with pytest.raises(MissingInputError):
        merge()
    initial_files = set(
        loading.reload_flows(
            make_df(spark, [flow(1), flow(2, SECONDS_PER_DAY)]), "merged"
        ).inputFiles()
    )
    fail_on_call(monkeypatch, corrections, "_apply_verdicts", 1)
    with pytest.raises(OSError, match="simulated"):
        merge(make_review(2, 2, 10, withdrawn=True))
    merge(make_review(2, 2, 10, withdrawn=True))
    assert query_merged_view() == [(1, 0, False, 100)]
    for _ in range(2):
        merge(make_review(2, 2, 10, withdrawn=True), make_review(3, 2, 20))
    assert query_merged_view() == [(1, 0, False, 100), (2, 1, True, 100)]
    assert (
        spark.table("merged_verdicts").count() == 2
        and set(spark.table("merged_as_loaded").inputFiles()) == initial_files
    )

    for catalog_object in (
        "VIEW merged",
        "TABLE merged_as_loaded",
        "TABLE merged_verdicts",
    ):
        spark.sql(f"DROP {catalog_object}")
    warehouse.register_existing_tables(spark)
    corrections.register_correction_views(spark)
    loading.reload_flows(make_df(spark, [flow(2, sbytes=7)]), "merged")
    assert query_merged_view() == [(2, 1, True, 7)]


def test_jdbc_reload_validates_string_lengths_before_truncating_table(
    spark, monkeypatch
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _writer, **options: save_calls.append(options)
    )
    target = JdbcWarehouse("jdbc:postgresql://warehouse.example/flows", connections=4)
    with pytest.raises(InputRefused, match="proto"):
        target.reload(make_df(spark, [flow(1, proto="p" * 21)]), "flows")
    target.reload(make_df(spark, [flow(1)]).select("flow_id", "proto"), "flows")
    target.replace(make_df(spark, [flow(1)]), "features")
    reload_options, replace_options = save_calls
    assert (reload_options["truncate"], reload_options["createTableColumnTypes"]) == (
        "true",
        "proto VARCHAR(20)",
    )
    assert (
        reload_options["mode"],
        reload_options["numPartitions"],
        reload_options["batchsize"],
    ) == ("overwrite", "4", "1000")
    assert "truncate" not in replace_options


def test_jdbc_read_is_partitioned_by_key_range(spark, monkeypatch):
    load_calls = []
    bounds_df = table(spark, "low long, high long", [(5, 90)])
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _reader, **options: load_calls.append(options) or bounds_df,
    )
    JdbcWarehouse("jdbc:postgresql://warehouse.example/flows").read(spark, "flows")
    expected_options = {
        "dbtable": "flows",
        "partitionColumn": "id",
        "lowerBound": 5,
        "upperBound": 90,
    }
    assert expected_options.items() <= load_calls[-1].items()
