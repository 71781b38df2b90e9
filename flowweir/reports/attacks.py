"""Attack reports: flow and attack counts by split, category and other dimensions.

These functions do not deduplicate their input. They expect one row per flow, as in the lake and warehouse.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.functions import traffic
from flowweir.functions.flows import is_attack, is_normal
from flowweir.functions.numeric import percentage
from flowweir.operators.cleaning import fill_missing_numbers, fill_missing_text
from flowweir.operators.features import derive_features, feature
from flowweir.operators.ranking import top_n, top_per_group
from flowweir.operators.totals import with_total_row
from flowweir.schema import BIGINT, DOUBLE, SUMMARY_COLUMNS, SUMMARY_KEY

SUMMARY_TOTALS = {
    "flow_count": BIGINT,
    "timed_flows": BIGINT,
    "total_duration": DOUBLE,
    "total_bytes": BIGINT,
}
DASHBOARD_FILTERS = ("proto", "service", "duration_category", "traffic_volume")


def _attack_measures() -> list[Column]:
    flow_count = F.count("*")
    attack_count = F.count_if(is_attack())
    return [
        flow_count.alias("flows"),
        attack_count.alias("attacks"),
        percentage(attack_count, flow_count).alias("attack_pct"),
    ]


def summary_totals(flows: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the additive totals for the attack summary. Unlike means, they can be summed across loads."""
    return flows.groupBy(*group_cols, *SUMMARY_KEY).agg(
        F.count("*").alias("flow_count"),
        F.count("dur").alias("timed_flows"),
        F.sum("dur").alias("total_duration"),
        F.sum(traffic.total_bytes(F.col("sbytes"), F.col("dbytes"))).alias(
            "total_bytes"
        ),
    )


def with_mean_duration(totals: DataFrame) -> DataFrame:
    """Add ``avg_duration`` to the output of ``summary_totals``."""
    return totals.withColumn(
        "avg_duration", F.try_divide("total_duration", "timed_flows")
    )


def attack_summary(flows: DataFrame) -> DataFrame:
    """Return flow count, mean duration and total bytes per split, raw attack category and label."""
    return with_mean_duration(summary_totals(flows)).select(*SUMMARY_COLUMNS)


def attack_rate(flows: DataFrame) -> DataFrame:
    """Return one row with the flow count, attack count and attack percentage (null for empty input)."""
    return flows.agg(*_attack_measures())


def class_balance(flows: DataFrame) -> DataFrame:
    """Count flows per label."""
    return flows.groupBy("label").agg(F.count("*").alias("flows"))


def split_counts(flows: DataFrame) -> DataFrame:
    """Count flows per split, adding a grand total row with a null split."""
    by_split = flows.groupBy(
        traffic.unknown_if_null("dataset_split").alias("dataset_split")
    )
    return with_total_row(by_split.agg(F.count("*").alias("flows")), "dataset_split")


def split_label_crosstab(flows: DataFrame) -> DataFrame:
    """Count normal, attack and other flows per split, adding a grand total row with a null split."""
    normal_count = F.count_if(is_normal())
    attack_count = F.count_if(is_attack())
    total_count = F.count("*")
    per_split = flows.groupBy(
        traffic.unknown_if_null("dataset_split").alias("dataset_split")
    ).agg(
        normal_count.alias("normal_flows"),
        attack_count.alias("attack_flows"),
        (total_count - normal_count - attack_count).alias("other_flows"),
        total_count.alias("total_flows"),
    )
    attack_pct = percentage(F.col("attack_flows"), F.col("total_flows"))
    return with_total_row(per_split, "dataset_split").withColumn(
        "attack_pct", attack_pct
    )


def attack_distribution(flows: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent attack types across all flows."""
    type_counts = flows.groupBy(feature("attack_type")).agg(F.count("*").alias("flows"))
    return top_n(type_counts, "attack_type", "flows", limit)


def attack_category_counts(spark: SparkSession, flow_table: str) -> DataFrame:
    """Count attack flows per raw category by querying a warehouse table with SQL, as an analyst would."""
    return spark.sql(
        """
        SELECT coalesce(attack_cat, 'unknown') AS attack_cat, count(*) AS total
        FROM IDENTIFIER(:flow_table)
        WHERE label = 1
        GROUP BY 1
        ORDER BY 2 DESC, 1
        """,
        args={"flow_table": flow_table},
    )


def top_attack_share(flows: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent raw attack categories with their share of all attacks."""
    category_counts = (
        flows.filter(is_attack())
        .groupBy("label", traffic.unknown_if_null("attack_cat").alias("attack_cat"))
        .agg(F.count("*").alias("total"))
    )
    return _top_shares(category_counts, "label", "attack_cat", "total", limit).drop(
        "label"
    )


def top_ports_per_attack(flows: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top destination ports per attack type, with victim counts and share of that type's flows."""
    port_counts = (
        flows.filter(is_attack() & (F.col("dsport") > 0))
        .groupBy(feature("attack_type"), "dsport")
        .agg(F.count("*").alias("flows"), F.count_distinct("dstip").alias("victims"))
    )
    return _top_shares(port_counts, "attack_type", "dsport", "flows", limit)


def _top_shares(
    counts: DataFrame, group_col: str, item_col: str, count_col: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` items per group with their percentage of the group total."""
    top_items = top_per_group(counts, [group_col], limit, [F.desc(count_col), item_col])
    group_totals = counts.groupBy(group_col).agg(F.sum(count_col).alias("whole"))
    share_pct = percentage(F.col(count_col), F.col("whole")).alias("share_pct")
    return top_items.join(group_totals, group_col).select(
        group_col, "place", *counts.drop(group_col).columns, share_pct
    )


def protocol_distribution(flows: DataFrame) -> DataFrame:
    """Return flow count, attack count and attack rate per protocol."""
    return flows.groupBy(traffic.unknown_if_null("proto").alias("proto")).agg(
        *_attack_measures()
    )


def traffic_volume_analysis(flows: DataFrame) -> DataFrame:
    """Return attack rate, total bytes and mean duration for low, medium and high volume flows."""
    binned_flows = derive_features(
        fill_missing_numbers(flows), "traffic_volume", "total_bytes"
    )
    return binned_flows.groupBy("traffic_volume").agg(
        *_attack_measures(),
        F.sum("total_bytes").alias("total_bytes"),
        F.avg("dur").alias("avg_duration"),
    )


def dashboard_cube(flows: DataFrame) -> DataFrame:
    """Compute attack metrics for every combination of dashboard filters. A null filter means all values.

    Flows are pre-aggregated by all filter columns and attacker, so the cube's 16x row expansion applies
    to the aggregates rather than the raw flows.
    """
    filled = fill_missing_text(fill_missing_numbers(flows), ["proto", "service"])
    pre_aggregated = (
        derive_features(filled, "duration_category", "traffic_volume", "total_bytes")
        .groupBy(
            *DASHBOARD_FILTERS, F.when(is_attack(), F.col("srcip")).alias("attacker")
        )
        .agg(*_attack_measures(), F.sum("total_bytes").alias("total_bytes"))
    )
    return pre_aggregated.cube(*DASHBOARD_FILTERS).agg(
        *(F.sum(name).alias(name) for name in ("flows", "attacks", "total_bytes")),
        F.count_distinct("attacker").alias("attackers"),
    )
