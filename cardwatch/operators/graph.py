"""Connected components and shortest paths on undirected graphs given as edge lists (`a`, `b`).

Both algorithms run to convergence. Each iteration is checkpointed to the shared scratch directory,
so a lost executor costs at most one iteration. High-degree nodes are only ever aggregated or joined.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import anti_join, skew_join
from cardwatch.sources.scratch import materialize, new_scratch_path


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    forward = F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour"))
    reverse = F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, reverse)), *extra_cols)


def _relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    joined = skew_join(df, parents.toDF(column, "_parent"), [column], "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).drop("_parent")


def _canonicalize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints, *extra_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with `component`, an arbitrary member of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to whichever of itself
    and its neighbours has the smallest hash, so even a long chain contracts in O(log n) iterations.
    """
    edges = materialize(_canonicalize_edges(edges).distinct())
    parent_mappings = []
    for iteration in count():
        candidates = _symmetrize_edges(edges).select(
            "node", F.explode(F.array("node", "neighbour")).alias("choice")
        )
        priority = F.struct(F.xxhash64(F.lit(iteration), "choice"), "choice")
        parents = candidates.groupBy("node").agg(
            F.min(priority)["choice"].alias("component")
        )
        parent_mappings.append(parents)
        edges = materialize(
            _canonicalize_edges(
                _relabel(_relabel(edges, "a", parents), "b", parents)
            ).distinct()
        )
        if edges.isEmpty():
            break
    components = parent_mappings.pop()
    while parent_mappings:
        components = _relabel(parent_mappings.pop(), "component", components)
    return components


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its `distance` for each reachable `node`. Ties go to the smallest source.

    Edges must have a positive `length`. Chains and branches are contracted first and resolved last,
    which takes O(log n) iterations. The search traverses the remaining core one hop per iteration
    and writes only the routes it has improved.
    """
    spark = edges.sparkSession
    scratch_dir = new_scratch_path(spark)
    part_ids = count()
    initial_routes = sources.select(
        "node", _route(F.lit(0).cast("long"), F.col("node"))
    ).distinct()

    def write_routes(routes: DataFrame) -> DataFrame:
        return materialize(routes, scratch_dir / str(next(part_ids)))

    def read_routes() -> DataFrame:
        return spark.read.schema(initial_routes.schema).parquet(
            scratch_dir.path, recursiveFileLookup=True
        )

    frontier = write_routes(initial_routes)
    core, layers = _contract_graph(edges, stops=frontier)
    while not frontier.isEmpty():
        known_routes = read_routes().withColumnRenamed("route", "known")
        not_improved = F.col("known") <= F.col("route")
        frontier = write_routes(
            skew_join(
                _extend_routes(frontier, core),
                known_routes,
                ["node"],
                "left_anti",
                not_improved,
            )
        )
    for layer in reversed(layers):
        write_routes(_extend_routes(read_routes(), layer))
    return _shortest_routes(read_routes()).select("node", "route.*")


def _route(distance: Column, source: Column) -> Column:
    return F.struct(distance.alias("distance"), source.alias("source")).alias("route")


def _shortest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("node").agg(F.min("route").alias("route"))


def _extend_routes(routes: DataFrame, shortcuts: DataFrame) -> DataFrame:
    """Extend `routes` by one shortcut edge and return the shortest resulting route for each node."""
    joined = skew_join(
        shortcuts, routes.withColumnRenamed("node", "target"), ["target"]
    )
    return _shortest_routes(
        joined.select(
            "node",
            _route(F.col("route.distance") + F.col("length"), F.col("route.source")),
        )
    )


def _contract_graph(
    edges: DataFrame, stops: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the core's shortcut edges and the layers of shortcuts leading towards it, outermost first.

    Pruning a junction's branches makes it part of a chain, so removing one layer exposes the next. A
    tree loses half its leaves per layer. Anything that contracts more slowly stays in the core.
    """
    layers, remaining_iterations = [], math.inf
    while remaining_iterations:
        shortcuts = _chain_shortcuts(edges, stops)
        layer = shortcuts.filter("minor")
        core = shortcuts.filter(~F.col("minor"))
        if layer_size := layer.count():
            layers.append(layer)
        remaining_iterations = min(remaining_iterations - 1, layer_size.bit_length())
        edges = core.withColumnsRenamed({"node": "a", "target": "b"})
    return core, layers


def _chain_shortcuts(edges: DataFrame, stops: DataFrame) -> DataFrame:
    """Extend each edge from a `node` to the `target` that ends its chain: a junction (degree > 2) or a stop.

    All other nodes are flagged `minor`, and edges leading to a dead end are dropped. Uses pointer
    jumping: an unfinished walk stores its next hop in `onward`, and joining it to the walk that starts
    with that hop doubles its length.
    """
    adjacency = _symmetrize_edges(
        _canonicalize_edges(edges, "length")
        .groupBy("a", "b")
        .agg(F.min("length").alias("length")),
        "length",
    )
    nodes = adjacency.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.min("neighbour").alias("one"),
        F.max("neighbour").alias("other"),
    )
    minor_nodes = anti_join(nodes.filter(F.col("degree") <= 2), stops, ["node"])
    adjacency = skew_join(
        adjacency,
        minor_nodes.select("node", F.lit(True).alias("minor")),
        ["node"],
        "left",
    )
    next_hop = F.when(F.col("one") == F.col("node"), F.col("other")).otherwise(
        F.col("one")
    )
    walks = materialize(
        skew_join(
            adjacency,
            minor_nodes.withColumnRenamed("node", "neighbour"),
            ["neighbour"],
            "left",
        ).select(
            "node",
            "neighbour",
            F.col("minor").isNotNull().alias("minor"),
            F.col("neighbour").alias("target"),
            F.when(F.col("degree") == 2, next_hop).alias("onward"),
            F.col("degree").eqNullSafe(1).alias("dead_end"),
            F.col("length").cast("long"),
        )
    )
    prev_active_count = None
    # Walks around an isolated cycle never terminate. Once the active count stops falling, only those remain.
    while (active_count := walks.filter(F.col("onward").isNotNull()).count()) not in (
        0,
        prev_active_count,
    ):
        prev_active_count = active_count
        next_walks = walks.select(
            F.col("node").alias("target"),
            F.col("neighbour").alias("onward"),
            F.struct("target", "onward", "dead_end", "length").alias("sequel"),
        )
        walks = materialize(
            skew_join(walks, next_walks, ["target", "onward"], "left").select(
                "node",
                "neighbour",
                "minor",
                F.coalesce("sequel.target", "target").alias("target"),
                F.col("sequel.onward").alias("onward"),
                F.coalesce("sequel.dead_end", "dead_end").alias("dead_end"),
                (F.col("length") + F.coalesce("sequel.length", F.lit(0))).alias(
                    "length"
                ),
            )
        )
    return walks.filter(F.col("onward").isNull() & ~F.col("dead_end")).select(
        "node", "minor", "target", "length"
    )
