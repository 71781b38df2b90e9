"""Threat hunting reports on attack sources, trends and patterns. Each function expects one row per flow."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowweir.functions import clock, traffic
from flowweir.functions.flows import total_flow_bytes, is_attack
from flowweir.functions.numeric import zero_if_null
from flowweir.operators.features import feature
from flowweir.operators.ordered import running_totals

HOST_PAIR = ["srcip", "dstip"]


def source_profiles(flows: DataFrame) -> DataFrame:
    """Summarize each source IP's traffic, peers, victims, attack time range and most frequent attack type."""
    flows_with_source = flows.filter(F.col("srcip").isNotNull())
    attack_time = F.when(is_attack(), F.col("started_at"))
    peer_stats = flows_with_source.groupBy(*HOST_PAIR).agg(
        F.count("*").alias("flows"),
        F.count_if(is_attack()).alias("attacks"),
        F.sum(total_flow_bytes()).alias("total_bytes"),
        F.min(attack_time).alias("first_attack_at"),
        F.max(attack_time).alias("last_attack_at"),
    )
    profiles = peer_stats.groupBy("srcip").agg(
        *(F.sum(name).alias(name) for name in ("flows", "attacks", "total_bytes")),
        F.count("dstip").alias("peers"),
        F.count(F.when(F.col("attacks") > 0, F.col("dstip"))).alias("victims"),
        F.min("first_attack_at").alias("first_attack_at"),
        F.max("last_attack_at").alias("last_attack_at"),
    )
    main_attack_types = (
        flows_with_source.filter(is_attack())
        .groupBy("srcip", feature("attack_type"))
        .count()
        .groupBy("srcip")
        .agg(
            F.min_by("attack_type", F.struct(-F.col("count"), "attack_type")).alias(
                "main_attack_type"
            )
        )
    )
    return profiles.join(main_attack_types, "srcip", "left")


def hourly_attack_trend(
    flows: DataFrame, min_attacks: int = 10, spike_factor: int = 3
) -> DataFrame:
    """Count attacks per type and hour, flagging spikes above ``spike_factor`` times the prior 24-hour mean."""
    hourly_counts = (
        flows.filter(is_attack() & F.col("started_at").isNotNull())
        .groupBy(
            feature("attack_type"),
            clock.time_bucket_start("started_at", clock.HOUR).alias("hour_start"),
        )
        .agg(F.count("*").alias("attacks"))
    )
    window_24h = (
        Window.partitionBy("attack_type")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-clock.DAY, -1)
    )
    attacks = F.col("attacks")
    prior_attacks = zero_if_null(F.sum("attacks").over(window_24h))
    is_spike = (attacks >= min_attacks) & (attacks * 24 > prior_attacks * spike_factor)
    return hourly_counts.select(
        "*", prior_attacks.alias("prior_attacks"), is_spike.alias("spike")
    )


def detect_scans(
    flows: DataFrame, window_seconds: int = 10 * clock.MINUTE, min_targets: int = 20
) -> DataFrame:
    """Find sources and time windows with many distinct (host, port) targets and mostly failed connections."""
    window_start = clock.time_bucket_start("started_at", window_seconds).alias(
        "window_start"
    )
    targets = (
        flows.dropna(subset=[*HOST_PAIR, "dsport", "started_at"])
        .groupBy("srcip", window_start, "dstip", "dsport")
        .agg(
            F.count("*").alias("flows"),
            F.count_if(traffic.is_established(F.col("state"))).alias("established"),
            F.count_if(is_attack()).alias("attacks"),
        )
    )
    group_cols = ["srcip", "window_start"]
    sum_exprs = (
        F.sum(name).alias(name) for name in ("flows", "established", "attacks")
    )
    window_stats = targets.groupBy(*group_cols).agg(
        F.count("*").alias("targets"), *sum_exprs
    )
    scans = window_stats.filter(
        (F.col("targets") >= min_targets) & (F.col("established") * 2 < F.col("flows"))
    )
    # Two distinct aggregates double the row count, so compute them after filtering.
    grouped_targets = (
        targets.select(*group_cols, "dstip", "dsport")
        .join(scans, group_cols)
        .groupBy(*scans.columns)
    )
    result = grouped_targets.agg(
        F.count_distinct("dstip").alias("hosts"),
        F.count_distinct("dsport").alias("ports"),
    )
    return result.select(
        *group_cols, "flows", "targets", "hosts", "ports", "established", "attacks"
    )


def detect_exploits_after_recon(
    flows: DataFrame, lookback_seconds: int = clock.HOUR
) -> DataFrame:
    """Find exploits preceded by probes with the same source and destination, with the probe count and latest probe.

    To avoid a range join, each exploit adds markers for the start and end of its lookback window to the host
    pair's timeline. Its probe count is the difference in the running count between the two markers.
    """
    category = traffic.normalize_category(F.col("attack_cat"))
    is_probe = category == "reconnaissance"
    event_type = F.col("mark")
    timeline = (
        flows.filter(is_attack() & category.isin("reconnaissance", "exploits"))
        .dropna(subset=[*HOST_PAIR, "started_at"])
        .withColumn(
            "mark",
            F.explode(
                F.when(is_probe, F.lit(["probe"])).otherwise(F.lit(["open", "close"]))
            ),
        )
        .select(
            *HOST_PAIR,
            "flow_id",
            "started_at",
            event_type,
            clock.add_seconds(
                "started_at",
                F.when(event_type == "open", -lookback_seconds).otherwise(0),
            ).alias("marked_at"),
            (event_type == "probe").cast("int").alias("probes"),
            F.when(event_type == "probe", F.struct("started_at", "flow_id")).alias(
                "probe"
            ),
        )
    )
    # Markers sort before probes on tied timestamps, so the window start is inclusive and the end is exclusive.
    running_counts = running_totals(
        timeline, HOST_PAIR, ["marked_at", "probes", "flow_id"], ["probes"], ["probe"]
    )
    last_probe = F.max("probe_before")
    return (
        running_counts.filter(event_type != "probe")
        .groupBy("flow_id", *HOST_PAIR, "started_at")
        .agg(
            F.sum(
                F.when(event_type == "close", 1).otherwise(-1) * F.col("probes_before")
            ).alias("probes"),
            last_probe["flow_id"].alias("last_probe_id"),
            last_probe["started_at"].alias("last_probe_at"),
        )
        .filter(F.col("probes") > 0)
    )


def beaconing_pairs(
    flows: DataFrame, min_contacts: int = 10, min_regularity: int = 10
) -> DataFrame:
    """Find host pairs whose mean contact interval is at least ``min_regularity`` times its standard deviation."""
    contacts = (
        flows.dropna(subset=[*HOST_PAIR, "started_at"])
        .groupBy(*HOST_PAIR, "started_at")
        .agg(F.count_if(is_attack()).alias("attacks"))
    )
    gap = clock.seconds_between("started_at_before", "started_at")
    # The floating-point tolerance keeps results exactly at the threshold independent of summation order.
    is_regular = F.col("gap_deviation") * min_regularity <= F.col("mean_gap") * (
        1 + 1e-12
    )
    return (
        running_totals(contacts, HOST_PAIR, ["started_at"], maxima=["started_at"])
        .groupBy(*HOST_PAIR)
        .agg(
            F.count("*").alias("contacts"),
            F.avg(gap).alias("mean_gap"),
            F.stddev_pop(gap).alias("gap_deviation"),
            F.sum("attacks").alias("attacks"),
        )
        .filter((F.col("contacts") >= min_contacts) & is_regular)
    )
