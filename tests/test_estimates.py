"""Compare sketch-based estimates with exact results."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from flowweir.plans import dashboards
from flowweir.queries import estimates as queries
from flowweir.reports import estimates
from flowweir.schema import MODEL_FEATURES
from flowweir.sources.tables import read_flows
from tests import exact
from tests.builders import collect_sorted_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=2)


def read_attacks_with_day(data_dir, *required_columns):
    attacks = (
        exact.read_distinct_flows(data_dir)
        .query("label == 1")
        .dropna(subset=["started_at", *required_columns])
    )
    return attacks.assign(day=attacks.started_at.dt.date)


def test_distinct_hosts(spark, data_dir):
    attacks = read_attacks_with_day(data_dir, "srcip", "dstip")
    attack_types = (
        attacks.attack_cat.replace(" ", "normal").fillna("unknown").str.strip(" ")
    )
    groups = dict(iter(attacks.groupby(["day", attack_types])))
    actual = {
        (day, attack_type): counts
        for day, attack_type, *counts in queries.approx_distinct_hosts(
            spark, data_dir
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for key, group in groups.items():
        pairs = set(zip(group.srcip, group.dstip))
        assert actual[key] == approx_counts(
            [group.srcip.nunique(), group.dstip.nunique(), len(pairs)]
        )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    flows = spark.range(150_000, numPartitions=1).selectExpr(
        "1 AS label",
        "'DoS' AS attack_cat",
        "timestamp_seconds(0) AS started_at",
        "string(id) AS srcip",
        "string(id % 3000) AS dstip",
    )
    estimate = estimates.distinct_hosts(flows).first()
    assert [estimate.attackers, estimate.victims, estimate.pairs] == approx_counts(
        [150_000, 3_000, 150_000]
    )
    assert (
        estimates.distinct_hosts(flows.union(flows).repartition(7)).first() == estimate
    )


def test_rolling_attackers(spark, data_dir, tmp_path):
    attacks = read_attacks_with_day(data_dir, "srcip")
    actual = collect_sorted_rows(queries.approx_rolling_attackers(spark, data_dir))
    assert [day for day, *_ in actual] == sorted(set(attacks.day))
    for day, *counts in actual:
        windows = (
            attacks[attacks.day.between(day - timedelta(lookback), day)]
            for lookback in (0, 6, 100_000)
        )
        assert counts == approx_counts([window.srcip.nunique() for window in windows])

    for batch_filter in ("flow_id >= 200", "flow_id < 300"):
        dashboards.add_attacker_sketches(
            read_flows(spark, data_dir).where(batch_filter), str(tmp_path)
        )
    assert (
        collect_sorted_rows(dashboards.stored_rolling_attackers(spark, str(tmp_path)))
        == actual
    )


def test_feature_quantiles(spark, data_dir):
    records = pd.read_parquet(f"{data_dir}/flow_records.parquet")
    actual = (
        queries.approx_feature_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("percentile")
    )
    assert len(actual) == 2 * len(MODEL_FEATURES) * 6
    for (label, feature), group in actual.groupby(["label", "feature"]):
        values = records[feature][
            (records.label == label) & np.isfinite(records[feature])
        ]
        assert group.estimate.is_monotonic_increasing and set(group.value_count) == {
            len(values)
        }
        for percent, estimate in zip(group.percentile, group.estimate):
            assert (
                (values < estimate).mean() - 0.002
                <= percent / 100
                <= (values <= estimate).mean() + 0.002
            )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    flows = spark.range(500_000).selectExpr("1 AS label", "id AS dur")
    for row in estimates.feature_quantiles(flows, ["dur"]).collect():
        assert row.estimate / 500_000 == pytest.approx(row.percentile / 100, abs=0.002)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    srcip_expr = "CASE WHEN id % 200 = 0 THEN 'on the limit' WHEN id % 260 = 1 THEN 'below' ELSE string(id) END"
    flows = spark.range(400_000).selectExpr(
        f"{srcip_expr} AS srcip", "if(id < 10, '', NULL) AS dstip"
    )
    assert collect_sorted_rows(estimates.heavy_hitter_hosts(flows)) == [
        ("destination", "", 10, 10),
        ("source", "on the limit", pytest.approx(2_000, abs=400), 400_000),
    ]
