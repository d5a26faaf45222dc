"""Graph algorithms on a DataFrame of edges with the columns ``src`` and ``dst``.

Each algorithm runs until convergence and checkpoints every iteration. There is no iteration limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    stack,
    struct,
    xxhash64,
)

from tillhouse.operators.checkpoints import Checkpoint, broadcast_if_small, checkpoint
from tillhouse.operators.joins import join_skewed, union_all

# Size limits for multi-hop transition (stride) tables. An iteration covers several hops as long as
# the table has at most STRIDES_PER_EDGE rows per edge, or FEW_STRIDES rows in total.
STRIDES_PER_EDGE = 8
FEW_STRIDES = 1_000_000


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``component`` (lowest member id) and component ``size`` for each distinct ``id`` in ``vertices``.

    Edges are treated as undirected. Uses randomised contraction: each iteration draws a new random order
    and merges every vertex into the lowest-ranked vertex in its neighbourhood. This shrinks any graph by a
    constant factor, so even a long chain takes O(log n) iterations (Bögeholz, Brand and Todor, 2020).
    """
    parent_maps: list[Checkpoint] = []
    remaining_edges = checkpoint(_to_undirected(edges))
    while remaining_edges.count:
        parent_map = checkpoint(
            _select_parents(remaining_edges.rows, seed=len(parent_maps))
        )
        parent_maps.append(parent_map)
        relabelled = _relabel_vertices(
            _relabel_vertices(remaining_edges.rows, "src", parent_map.lookup()),
            "dst",
            parent_map.lookup(),
        )
        remaining_edges = checkpoint(_to_undirected(relabelled))

    # Compose the parent mappings in reverse order, since the later ones are smaller.
    root_map = None
    for parent_map in reversed(parent_maps):
        root_map = parent_map.lookup(
            parent_map.rows
            if root_map is None
            else _relabel_vertices(parent_map.rows, "parent", root_map)
        )
    members = vertices.select("id", col("id").alias("root"))
    if root_map is not None:
        members = checkpoint(_relabel_vertices(members, "root", root_map)).rows
    components = members.groupBy("root").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return join_skewed(members, components, ["root"]).select("id", "component", "size")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        # The first iteration orders by id, which contracts a star centred on its lowest id in one step.
        rank = xxhash64(column, lit(seed)) if seed else lit(0)
        return struct(rank.alias("rank"), col(column).alias("id"))

    neighbours = edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("child", "neighbour")
    )
    min_sort_key = least(F.min(build_sort_key("neighbour")), build_sort_key("child"))
    return neighbours.groupBy("child").agg(min_sort_key["id"].alias("parent"))


def _relabel_vertices(df: DataFrame, column: str, parent_map: DataFrame) -> DataFrame:
    """Replace each vertex id in ``column`` with its parent id, leaving unmapped ids unchanged."""
    parents = parent_map.select(
        col("child").alias(column), col("parent").alias("_parent")
    )
    relabelled = df.join(parents, column, "left").withColumn(
        column, coalesce("_parent", column)
    )
    return relabelled.select(*df.columns)


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``in_degree`` and ``out_degree`` of every vertex ``id`` in ``edges``."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("is_end", "id"))
    return endpoints.groupBy("id").agg(
        F.sum("is_end").alias("in_degree"), F.sum(1 - col("is_end")).alias("out_degree")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return the ``degrees`` and PageRank ``score`` of every vertex ``id`` in ``edges``.

    Edges must have a positive ``weight``. The random walk follows an edge with probability ``damping``
    and otherwise, or at a dangling vertex, teleports to a random vertex. Scores sum to 1 and each is
    within the relative ``tolerance`` of its exact value.

    One walker starts at every vertex and ``visits`` accumulate until it teleports. Once the residual mass
    (``walkers``) is at most ``tolerance`` at every vertex, no visit count can grow by more than that
    fraction. While the transition matrix stays sparse, it is squared after every iteration to double the
    number of hops per iteration.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    weighted_edges = checkpoint(edges.select("src", "dst", "weight"))
    out_weights = weighted_edges.rows.groupBy("src").agg(
        F.sum("weight").alias("out_weight")
    )
    transition_prob = (damping * col("weight") / col("out_weight")).alias("share")
    strides = checkpoint(
        join_skewed(
            weighted_edges.rows, weighted_edges.lookup(out_weights), ["src"]
        ).select("src", "dst", transition_prob)
    )
    max_stride_rows = max(FEW_STRIDES, STRIDES_PER_EDGE * weighted_edges.count)

    # first_visits counts the visits made within the first stride (one application of the transition matrix).
    ranks = degrees(weighted_edges.rows).select(
        "id", *(lit(1.0).alias(c) for c in ("first_visits", "visits", "walkers"))
    )
    should_square = True
    while True:
        state = checkpoint(
            _propagate_rank(ranks, strides),
            most_walkers=F.max("walkers"),
            all_visits=F.sum("visits"),
            double_strides=F.sum(col("arriving").cast("double") * col("leaving")),
        )
        ranks = state.rows
        if state.count == 0 or state.metrics["most_walkers"] <= tolerance:
            scores = ranks.select(
                "id", (col("visits") / lit(state.metrics["all_visits"])).alias("score")
            )
            return degrees(weighted_edges.rows).join(state.lookup(scores), "id")
        should_square = (
            should_square and state.metrics["double_strides"] <= max_stride_rows
        )
        if should_square:
            strides = checkpoint(_square_transition_matrix(strides))
            ranks = ranks.withColumn("first_visits", col("visits"))


def _propagate_rank(ranks: DataFrame, strides: Checkpoint) -> DataFrame:
    base_visits = ranks.select(
        "id",
        "first_visits",
        col("first_visits").alias("visits"),
        lit(0.0).alias("walkers"),
    )
    outgoing = strides.rows.select(col("src").alias("id"), lit(1).alias("leaving"))
    incoming = (
        ranks.withColumnRenamed("id", "src")
        .join(strides.lookup(), "src")
        .select(
            col("dst").alias("id"),
            (col("visits") * col("share")).alias("visits"),
            (col("walkers") * col("share")).alias("walkers"),
            lit(1).alias("arriving"),
        )
    )
    contributions = base_visits.unionByName(
        outgoing, allowMissingColumns=True
    ).unionByName(incoming, allowMissingColumns=True)
    return contributions.groupBy("id").agg(
        *(coalesce(F.sum(c), lit(0)).alias(c) for c in contributions.columns[1:])
    )


def _square_transition_matrix(strides: Checkpoint) -> DataFrame:
    next_strides = strides.lookup(strides.rows.toDF("middle", "dst", "second_share"))
    stride_pairs = strides.rows.toDF("src", "middle", "share").join(
        next_strides, "middle"
    )
    return stride_pairs.groupBy("src", "dst").agg(
        F.sum(col("share") * col("second_share")).alias("share")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the ``hops`` and ``first_step`` of the shortest path from each ``src`` to every other reachable ``dst``.

    Ties are broken by the lowest ``first_step``. Runs a breadth-first search from all vertices at once.
    A shortest path longer than ``depth`` passes through a vertex at exactly that distance, so only that
    frontier is expanded. It is joined to all known paths while the graph is chain-like, which doubles the
    depth, and to single edges when the branching factor is too high.
    """
    distinct_edges = (
        edges.filter(col("src") != col("dst")).select("src", "dst").distinct()
    )
    layers = [
        checkpoint(
            distinct_edges.withColumns({"hops": lit(1), "first_step": col("dst")})
        )
    ]
    depth = 1
    while True:
        path_count = sum(layer.count for layer in layers)
        known_paths = broadcast_if_small(
            union_all(layer.rows for layer in layers), path_count
        )
        is_chain_like = path_count <= STRIDES_PER_EDGE * depth * layers[0].count
        extensions, depth_increment = (
            (known_paths, depth) if is_chain_like else (layers[0].lookup(), 1)
        )
        frontier = layers[-1].rows.filter(col("hops") == depth)
        layers.append(
            checkpoint(
                _expand_frontier(frontier, extensions, known_paths), depth=F.max("hops")
            )
        )
        depth += depth_increment
        if layers[-1].metrics["depth"] != depth:
            return union_all(layer.rows for layer in layers)


def _expand_frontier(
    frontier: DataFrame, extensions: DataFrame, known_paths: DataFrame
) -> DataFrame:
    path_suffixes = extensions.select(
        col("src").alias("middle"), "dst", col("hops").alias("more_hops")
    )
    path = struct((col("hops") + col("more_hops")).alias("hops"), "first_step")
    return (
        frontier.withColumnRenamed("dst", "middle")
        .join(path_suffixes, "middle")
        .filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(F.min(path).alias("path"))
        .join(known_paths.select("src", "dst"), ["src", "dst"], "left_anti")
        .select("src", "dst", "path.*")
    )
