"""Host graph reports: attack campaigns, reachability from compromised hosts, and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowweir.functions import traffic
from flowweir.functions.flows import is_attack
from flowweir.functions.numeric import zero_if_null
from flowweir.operators import graph
from flowweir.operators.joins import salted_lookup_join
from flowweir.sources.storage import checkpoint

# An established attack in one of these categories implies code execution on the destination host.
COMPROMISING_CATEGORIES = ("shellcode", "worms")


def _to_host_edges(flows: DataFrame) -> DataFrame:
    return flows.dropna(subset=["srcip", "dstip"]).withColumnsRenamed(
        {"srcip": "src", "dstip": "dst"}
    )


def attack_campaigns(flows: DataFrame) -> DataFrame:
    """Assign each host involved in an attack to a campaign: its connected component in the attack graph.

    A campaign is identified by its smallest address. ``flows`` must have one row per flow.
    """
    attacks = _to_host_edges(flows.filter(is_attack()))
    edges = checkpoint(attacks.groupBy("src", "dst").agg(F.count("*").alias("weight")))
    host_components = checkpoint(
        graph.outgoing_weights(edges)
        .join(graph.connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    campaigns = host_components.groupBy("component").agg(
        F.min("node").alias("campaign"),
        F.count("*").alias("campaign_hosts"),
        F.sum("outgoing").alias("campaign_flows"),
    )
    return salted_lookup_join(host_components, campaigns, ["component"]).select(
        F.col("node").alias("host"), "campaign", "campaign_hosts", "campaign_flows"
    )


def compromise_reach(flows: DataFrame) -> DataFrame:
    """Return hosts reachable from a compromised host over established connections, with hop count and origin."""
    category = traffic.normalize_category(F.col("attack_cat"))
    is_compromising = is_attack() & category.isin(*COMPROMISING_CATEGORIES)
    connections = checkpoint(
        _to_host_edges(flows.filter(traffic.is_established(F.col("state"))))
        .groupBy("src", "dst")
        .agg(F.bool_or(is_compromising).alias("compromises"))
    )
    compromised = connections.filter("compromises").select(F.col("dst").alias("node"))
    return graph.shortest_hops(
        connections.select("src", "dst"), compromised
    ).withColumnRenamed("node", "host")


def host_centrality(flows: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each host's PageRank, weighted by flow count, and its attacks received. Expects one row per flow."""
    edges = checkpoint(
        _to_host_edges(flows)
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"), F.count_if(is_attack()).alias("attacks"))
    )
    attacks_received = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("attacks").alias("attacks")
    )
    ranks = graph.pagerank(edges.drop("attacks"), iterations)
    return ranks.join(attacks_received, "node", "left").select(
        F.col("node").alias("host"),
        F.col("rank").alias("centrality"),
        zero_if_null("attacks").alias("attacks_received"),
    )
