"""Tests for the CSV ingestion jobs. All files, including their malformed records, are synthetic."""

from types import SimpleNamespace

import pytest

from flowweir.errors import (
    InputRefused,
    LoadMismatchError,
    MissingInputError,
    DataQualityError,
)
from flowweir.plans import baseline, curation
from flowweir.plans.retry import Retry
from flowweir.queries.deliveries import CURATE_FLOW_LAKE_SQL
from flowweir.schema import CURATED_LAKE, STRING, columns
from flowweir.sources.delivery import (
    Delivery,
    read_csv,
    read_delivery,
    read_delivery_folder,
)
from flowweir.sources.lake import overwrite_folder
from flowweir.sources.tables import read_flows
from tests.builders import (
    fail_on_call,
    flow,
    collect_sorted_rows,
    write_csv,
    write_tables,
)
from tests.comparison import assert_matches_sql, connect

HEADER = "id,dur,sbytes,dbytes,proto,state,attack_cat,label"
TRAIN_LINES = [
    "1,0.5,10,0,tcp,FIN, ,0",
    '"1",0.50,10,0,tcp,FIN, ,0',
    "",
    "2,0.5,10,0,tcp,FIN, ,0",
    "3,-,5000,,udp,,DoS,1",
]
EXPECTED_SUMMARY = [
    ("test", "Worms", 1, 1, 20.0, 200_001),
    ("train", " ", 0, 2, 0.5, 20),
    ("train", "DoS", 1, 1, 0.0, 5_000),
]
SUMMARY_COLUMNS = (
    "dataset_split",
    "attack_cat",
    "label",
    "flow_count",
    "avg_duration",
    "total_bytes",
)


@pytest.fixture
def job(spark, tmp_path, namespace):
    """Provide the daily job's paths and table names, and a function that runs it."""
    job = SimpleNamespace(
        train=write_csv(
            tmp_path / "train.csv", "\N{BYTE ORDER MARK}" + HEADER, *TRAIN_LINES
        ),
        test=write_csv(
            tmp_path / "test.csv",
            "Label,Attack Cat , Dur,DBytes,SBytes",
            "1,Worms,20,200000,1",
        ),
        lake=str(tmp_path / "lake"),
        flows=f"{namespace}.flows",
        summary=f"{namespace}.summary",
    )
    job.run = lambda retries=0: curation.run_daily_curation(
        read_delivery(spark, job.train, job.test),
        job.lake,
        job.flows,
        job.summary,
        Retry(retries, delay=0),
    )
    return job


def test_curate_files_writes_partitioned_lake_and_reports_stats(spark, job, tmp_path):
    result = curation.curate_files(spark, job.train, job.test, job.lake)
    assert result.lake.schema == CURATED_LAKE
    assert result.lake.select("load_timestamp").distinct().count() == 1
    assert (result.rows_per_split, result.duplicates_removed, result.attack_pct) == (
        {"train": 3, "test": 1},
        1,
        50,
    )
    assert result.attack_types == {"normal": 2, "DoS": 1, "Worms": 1}
    assert sorted(
        str(path.relative_to(job.lake)) for path in tmp_path.glob("lake/*/*")
    ) == [
        "dataset_split=test/traffic_volume=high",
        "dataset_split=train/traffic_volume=low",
        "dataset_split=train/traffic_volume=medium",
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lake_from_many_input_splits_matches_sql_on_landed_lines(
    spark, request, tmp_path, configure, folder
):
    data_dir = request.getfixturevalue(folder)
    contents_sql = "SELECT dataset_split, header_line, list(line_text) FROM csv_lines NATURAL JOIN csv_files GROUP BY ALL"
    paths = {
        split: write_csv(tmp_path / f"{split}.csv", header, *lines)
        for split, header, lines in connect(data_dir).sql(contents_sql).fetchall()
    }
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    lake = curation.curate_files(
        spark, paths["train"], paths["test"], str(tmp_path / "lake")
    ).lake
    assert_matches_sql(lake.drop("load_timestamp"), data_dir, CURATE_FLOW_LAKE_SQL)


def test_overwrites_all_partitions_even_in_dynamic_overwrite_mode(
    spark, job, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    job.run()
    write_csv(tmp_path / "train.csv", HEADER)
    assert collect_sorted_rows(job.run(), *SUMMARY_COLUMNS) == EXPECTED_SUMMARY[:1]
    assert spark.read.parquet(job.lake).count() == spark.table(job.flows).count() == 1


def test_data_quality_failure_leaves_outputs_unchanged_and_is_not_retried(
    spark, job, tmp_path, monkeypatch
):
    job.run()
    write_csv(tmp_path / "train.csv", HEADER, "1,1,1,1,tcp,FIN,DoS,")
    attempts = fail_on_call(monkeypatch, curation, "curate_delivery")
    with pytest.raises(DataQualityError, match="null_label"):
        job.run(retries=2)
    assert len(attempts) == 1
    assert spark.read.parquet(job.lake).count() == spark.table(job.flows).count() == 4
    assert (
        collect_sorted_rows(spark.table(job.summary), *SUMMARY_COLUMNS)
        == EXPECTED_SUMMARY
    )


def test_rejects_lake_path_overlapping_csv_input(spark, job, tmp_path):
    for invalid_path in (str(tmp_path), job.test):
        with pytest.raises(InputRefused, match="not overwritten"):
            curation.curate_files(spark, job.train, job.test, invalid_path)
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_file()) == [
        "test.csv",
        "train.csv",
    ]


def test_rejects_output_path_overlapping_parquet_input(spark, tmp_path):
    records = read_flows(spark, write_tables(tmp_path / "data", flow_records=[flow(1)]))
    extract = overwrite_folder(records, f"{tmp_path}/an extract", ["dataset_split"])
    for invalid_path in (
        "data/flow_records.parquet",
        "data/label_reviews.parquet/",
        "an extract",
        "data/../an extract/.",
    ):
        with pytest.raises(InputRefused, match="overlaps the input"):
            overwrite_folder(extract, f"{tmp_path}/{invalid_path}")
    assert records.count() == extract.count() == 1


def test_each_part_file_uses_its_own_header_and_skips_it_once(spark, job, tmp_path):
    (tmp_path / "parts").mkdir()
    write_csv(
        tmp_path / "parts" / "a.csv", "dur,sbytes,label", "1.5,10,0", "dur,sbytes,label"
    )
    write_csv(tmp_path / "parts" / "b.csv", "", "sbytes,dur,label", "20,2.5,1")
    flows = (
        read_delivery(spark, f"{tmp_path}/parts", job.test)
        .flows()
        .filter("dataset_split = 'train'")
    )
    assert collect_sorted_rows(flows, "dur", "sbytes", "label") == [
        (None, None, None),
        (1.5, 10, 0),
        (2.5, 20, 1),
    ]


def test_spark_job_count_is_independent_of_file_count(spark, tmp_path, count_jobs):
    job_counts, durations = [], []
    for file_count in (2, 20):
        for i in range(file_count):
            write_csv(tmp_path / f"{i}.csv", f"column_{i},dur", f"x,{i}")
        job_counts.append(
            count_jobs(
                lambda: durations.append(
                    collect_sorted_rows(
                        read_delivery_folder(spark, tmp_path).flows(), "dur"
                    )
                )
            )
        )
    assert job_counts[0] == job_counts[1] and durations[1] == [(i,) for i in range(20)]


def test_train_files_are_listed_before_test_files_regardless_of_path(spark, tmp_path):
    for split in ("train", "test"):
        (tmp_path / split).mkdir()
        for i in range(8):
            write_csv(tmp_path / split / f"{i}.csv", "dur", f"{i}")
    delivery = read_delivery(spark, f"{tmp_path}/train", f"{tmp_path}/test")
    assert [file.dataset_split for file in delivery.files] == ["train"] * 8 + [
        "test"
    ] * 8


def test_missing_file_fails_fast(spark, job):
    with pytest.raises(MissingInputError, match="absent.csv"):
        read_delivery(spark, job.train, f"{job.lake}/absent.csv")
    delivery = read_delivery(spark, job.train, job.test)
    with pytest.raises(MissingInputError, match="no test file"):
        curation.run_daily_curation(
            Delivery(delivery.files[:1], delivery.lines),
            job.lake,
            job.flows,
            job.summary,
        )


def test_failed_stage_is_retried_up_to_retry_limit(job, monkeypatch):
    attempts = fail_on_call(monkeypatch, curation, "load_flow_table", 1, 2, 4, 5, 6)
    assert collect_sorted_rows(job.run(retries=2), *SUMMARY_COLUMNS) == EXPECTED_SUMMARY
    with pytest.raises(OSError, match="simulated"):
        job.run(retries=2)
    assert len(attempts) == 6


@pytest.mark.parametrize("stage", ["verify_lake", "rebuild_summary"])
def test_rerun_after_failure_is_idempotent(spark, job, monkeypatch, stage):
    fail_on_call(monkeypatch, curation, stage, 1)
    with pytest.raises(OSError, match="simulated"):
        job.run()
    summary = job.run()
    assert collect_sorted_rows(summary, *SUMMARY_COLUMNS) == EXPECTED_SUMMARY
    assert summary.dropna().select("id").distinct().count() == 3
    assert spark.table(job.flows).count() == 4


def test_lake_with_extra_rows_fails_verification(spark, job):
    result = curation.curate_files(spark, job.train, job.test, job.lake)
    result.lake.limit(1).write.partitionBy("dataset_split", "traffic_volume").parquet(
        job.lake, mode="append"
    )
    with pytest.raises(LoadMismatchError):
        curation.verify_lake(result, job.lake)


def test_malformed_lines_are_stored_with_raw_text(spark, job, namespace):
    malformed = curation.record_damaged_lines(
        read_delivery(spark, job.train, job.test), f"{namespace}.damaged"
    )
    assert collect_sorted_rows(malformed, "bad_fields", "line_text") == [
        ("dur", TRAIN_LINES[-1])
    ]


def test_builds_one_feature_row_per_raw_csv_line(spark, job, tmp_path):
    for _ in range(2):
        features = baseline.build_features_from_folder(spark, str(tmp_path), job.lake)
    assert collect_sorted_rows(features, "dur", "rate", "label", "attack_cat") == [
        (0, 0, 1, "DoS"),
        *[(0.5, 0, 0, " ")] * 3,
        (20, 0, 1, "Worms"),
    ]
    assert features.select("row_id").distinct().count() == 5


def test_read_csv_supports_inferred_and_explicit_schemas(spark, tmp_path):
    path = write_csv(tmp_path / "any.csv", "n,note", '1,"a ""b"", c"')
    assert collect_sorted_rows(read_csv(spark, path)) == [(1, 'a "b", c')]
    assert collect_sorted_rows(
        read_csv(spark, path, columns(n=STRING, note=STRING))
    ) == [("1", 'a "b", c')]
