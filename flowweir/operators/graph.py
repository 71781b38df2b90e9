"""Connected components, shortest paths and PageRank over an edge table with ``src`` and ``dst``.

Skew from high-degree nodes is handled in two ways: joins on a node are salted, and incoming values are combined by
partial aggregation. Iterations are checkpointed to truncate lineage and tolerate executor loss.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowweir.functions.numeric import zero_if_null
from flowweir.operators.joins import Salting, salted_lookup_join
from flowweir.schema import DOUBLE, STRING, columns
from flowweir.session import shuffle_partitions
from flowweir.sources.batch_table import BatchLog
from flowweir.sources.storage import (
    cached,
    checkpoint,
    checkpoint_table,
    scratch_tables,
    new_temp_path,
)
from flowweir.sources.tables import create_small_dataframe

# Up to this many hops, plain breadth-first search is cheaper than building shortcut edges.
PATH_DOUBLING_THRESHOLD = 12
# Path doubling can continue forever on a cycle, so cap it to keep the hop count from overflowing.
MAX_DOUBLINGS = 24

# ID of the virtual node that holds the uniform PageRank component shared by all nodes.
UNIFORM_RANK_KEY = ""
ITERATIONS_PER_CHECKPOINT = 5


def outgoing_weights(edges: DataFrame) -> DataFrame:
    """Return every source or destination ``node`` with its total outgoing edge ``weight`` as ``outgoing``."""
    endpoints = F.array(
        F.struct(F.col("src").alias("node"), F.col("weight")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("weight")),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another, ignoring edge direction.

    The component ID is an arbitrary member. Each iteration merges every node into the neighbour
    with the lowest random priority, which shrinks the graph by a constant factor, so even a long chain
    takes a logarithmic number of iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    symmetric_edges = F.inline(F.array(_edge("src", "dst"), _edge("dst", "src")))
    components = edges.select("src", F.col("dst").alias("component")).limit(0)
    levels = []
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(
            edges.filter(F.col("src") != F.col("dst"))
            .select(symmetric_edges)
            .distinct()
        )
        while edge_count := edges.count():
            representatives = checkpoint_table(
                _select_representatives(edges, seed=len(levels))
            )
            # Edges are symmetric, so the hot source keys are also the hot destination and representative keys.
            salting = Salting.from_counts(representatives, ["src"], edge_count)
            levels.append((representatives, salting))
            edges = materialize(
                _contract_edges(edges, representatives.drop("count"), salting)
            )

    for representatives, salting in reversed(levels):
        members = representatives.select(
            F.col("src").alias("member"), F.col("leader").alias("src")
        )
        components = salting.join(members, components, "left").select(
            F.col("member").alias("src"),
            F.coalesce("component", "src").alias("component"),
        )
    return components.withColumnRenamed("src", "node")


def _edge(src: str, dst: str) -> Column:
    return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # A string seed is not inlined into the generated code, so the code is compiled only once.
    def build_candidate(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(str(seed)), node_col).alias("priority"),
            F.col(node_col).alias("node"),
        )

    representative = F.least(build_candidate("src"), F.min(build_candidate("dst")))[
        "node"
    ]
    return edges.groupBy("src").agg(
        representative.alias("leader"), F.count("*").alias("count")
    )


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, salting: Salting
) -> DataFrame:
    """Replace both endpoints of each edge with their representatives, one endpoint at a time."""
    # Keep the original source so that a hot node's edges stay distinct and get different salts.
    reversed_edges = (
        salting.join(edges, representatives)
        .select("dst", "leader", "src")
        .toDF("src", "dst", "old_source")
    )
    contracted_edges = salting.join(reversed_edges, representatives).select(
        F.col("leader").alias("src"), "dst"
    )
    return contracted_edges.filter(F.col("src") != F.col("dst")).distinct()


@contextmanager
def _cached_edge_joiner(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins each ``node`` in a DataFrame to its outgoing edges.

    The edges are partitioned once and cached, so each iteration shuffles only the nodes.
    """
    salting = Salting.measure(edges, ["src"])
    num_partitions = shuffle_partitions(edges.sparkSession)
    salted_edges = (
        salting.scatter(edges)
        .repartition(num_partitions, *salting.join_key)
        .sortWithinPartitions(*salting.join_key)
    )
    with cached(salted_edges):
        yield lambda nodes: salted_edges.join(
            salting.replicate(nodes.withColumnRenamed("node", "src")), salting.join_key
        )


def shortest_hops(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``origin`` for every node reachable from ``origins``.

    Expects distinct ``edges`` and a ``node`` column in ``origins``. Ties go to the smallest origin. The
    breadth-first search advances one hop per iteration from its frontier: the nodes whose route has just improved.
    Only the frontier is written, to an append-only visit log. After ``PATH_DOUBLING_THRESHOLD`` iterations, the
    search also follows shortcut edges along chains of nodes, doubling their length each time. Each shortcut is a
    real path, so it speeds up convergence without changing the result.
    """
    spark, route = edges.sparkSession, F.col("route")
    updates = origins.select("node", _route_struct(F.lit(0), F.col("node"))).distinct()
    visit_log = BatchLog(spark, new_temp_path(spark, "visits"), updates.schema)
    with _cached_edge_joiner(edges) as join_out_edges, scratch_tables(
        spark
    ) as materialize:
        shortcut_levels = itertools.cycle(_iter_shortcut_edges(edges, materialize))
        for iteration in itertools.count():
            visit_log.append(updates, iteration)
            frontier, visited = (
                df.select("node", route)
                for df in (visit_log.batch(iteration), visit_log.history())
            )
            if not frontier.inputFiles():
                return (
                    visited.groupBy("node")
                    .agg(F.min(route).alias("route"))
                    .select("node", "route.*")
                )
            candidates = join_out_edges(frontier).select(
                "dst", _route_struct(route.hops + 1, route.origin)
            )
            if iteration >= PATH_DOUBLING_THRESHOLD and (
                level := next(shortcut_levels, None)
            ):
                shortcuts, length = level
                shortcut_routes = shortcuts.join(
                    visited.withColumnRenamed("node", "src"), "src"
                )
                candidates = candidates.union(
                    shortcut_routes.select(
                        "dst", _route_struct(route.hops + length, route.origin)
                    )
                )
            best_routes = candidates.groupBy("dst").agg(F.min(route).alias("offer"))
            is_no_better = (F.col("dst") == F.col("node")) & (F.col("offer") >= route)
            updates = best_routes.join(visited, is_no_better, "left_anti").toDF(
                "node", "route"
            )


def _route_struct(hops: Column, origin: Column) -> Column:
    """Build a ``route`` struct that sorts by hops, then origin, so the minimum is the best route."""
    return F.struct(hops.alias("hops"), origin.alias("origin")).alias("route")


def _iter_shortcut_edges(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[DataFrame, int]]:
    """Yield shortcut edges of length 2, 4, 8 and so on along chains, until none remain or the cap is reached.

    Paths are joined only at nodes with at most two incoming and two outgoing paths, so each node produces at most
    four paths.
    """

    def collect_low_degree_neighbours(
        paths: DataFrame, node_col: str, neighbour_col: str
    ) -> DataFrame:
        neighbours = F.array_distinct(
            F.array(F.min(neighbour_col), F.max(neighbour_col))
        )
        grouped = paths.groupBy(F.col(node_col).alias("node"))
        return grouped.agg(
            F.when(F.count("*") <= 2, neighbours).alias(neighbour_col)
        ).dropna()

    paths = edges
    for doublings in range(1, MAX_DOUBLINGS + 1):
        midpoints = collect_low_degree_neighbours(paths, "dst", "src").join(
            collect_low_degree_neighbours(paths, "src", "dst"), "node"
        )
        doubled_paths = midpoints.select(
            F.explode("src").alias("src"), "dst"
        ).withColumn("dst", F.explode("dst"))
        paths = materialize(
            doubled_paths.filter(F.col("src") != F.col("dst")).distinct()
        )
        if paths.isEmpty():
            return
        yield paths, 2**doublings


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node`` and ``rank`` after a fixed number of PageRank iterations over distinct edges with a ``weight``.

    Node IDs are strings. Dangling nodes distribute their rank uniformly, so the ranks sum to 1.

    A node's rank is the sum of its incoming contributions plus a uniform component shared by all nodes. A virtual
    node holds that component, so each iteration is a single join and sum, with no global aggregate in between.
    """
    # Prefix real node IDs to reserve the empty string for the virtual node.
    edges = edges.withColumns(
        {endpoint: F.concat(F.lit("."), endpoint) for endpoint in ("src", "dst")}
    )
    nodes = checkpoint(outgoing_weights(edges))
    uniform_prob = 1 / max(nodes.count(), 1)
    weighted_edges = salted_lookup_join(
        edges, nodes.withColumnRenamed("node", "src"), ["src"]
    )
    edge_transitions = weighted_edges.select(
        "src", "dst", (damping * F.col("weight") / F.col("outgoing")).alias("share")
    )
    teleport_prob = F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0)
    transitions = edge_transitions.union(
        nodes.select("node", F.lit(UNIFORM_RANK_KEY), teleport_prob * uniform_prob)
    )
    # Every node also propagates the uniform component, so the virtual node's transitions are the sum over all nodes.
    uniform_transitions = transitions.groupBy(F.lit(UNIFORM_RANK_KEY), "dst").agg(
        F.sum("share")
    )

    initial_ranks = [{"node": UNIFORM_RANK_KEY, "amount": uniform_prob}]
    ranks = create_small_dataframe(
        edges.sparkSession, initial_ranks, columns(node=STRING, amount=DOUBLE)
    )
    with _cached_edge_joiner(
        checkpoint(transitions.union(uniform_transitions))
    ) as join_out_edges:
        for remaining in reversed(range(iterations)):
            contributions = join_out_edges(ranks).groupBy(F.col("dst").alias("node"))
            ranks = contributions.agg(
                F.sum(F.col("amount") * F.col("share")).alias("amount")
            )
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                ranks = checkpoint(ranks)
    uniform_rank = (
        ranks.filter(F.col("node") == UNIFORM_RANK_KEY).select("amount").scalar()
    )
    return nodes.join(ranks, "node", "left").select(
        F.substr("node", F.lit(2)).alias("node"),
        (zero_if_null("amount") + uniform_rank).alias("rank"),
    )
