"""Graph algorithms built on iterative joins. Each chain is a separate graph of addresses.

Every loop checkpoints its state to the shared directory, which keeps query plans short and limits
recomputation after an executor failure to one iteration. Loops run to convergence regardless of
graph depth. Skew from high-degree nodes is handled by :func:`lookup_join` and map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.operators.skew import lookup_join, with_chain_totals
from chainmill.scratch import Saved, cached, materialize

FIRST_PRUNING_ITERATION = 4
PAGERANK_CHECKPOINT_INTERVAL = 5

# Sources with at least this many links are salted to spread them across several tasks.
LINKS_PER_SLICE = 1_000_000


def iterate_until_converged(
    start: DataFrame, step: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Update the state with ``step(state, active_rows)`` until no row is ``active``.

    Active rows are saved separately so that Spark can broadcast them once they are small enough.
    This avoids shuffling the edges during the long tail of a search.
    """
    state = Saved(start, flag="active")
    while state.flagged is not None:
        previous = state
        state = Saved(step(state.rows, state.flagged), flag="active")
        previous.discard()
    return state.rows


def _join_target_state(active: DataFrame, state: DataFrame, *columns: str) -> DataFrame:
    """Join each active row to its target node, adding the target's ``columns`` as struct ``far``."""
    targets = state.selectExpr(
        "chain", "node AS target", f"struct({', '.join(columns)}) AS far"
    )
    return lookup_join(active, targets, ["chain", "target"], "inner")


def compute_forest_stats(forest: DataFrame) -> DataFrame:
    """Compute the ``root``, ``depth`` and number of ``descendants`` for each (chain, node, parent).

    Uses pointer jumping, so the number of iterations is logarithmic in the depth. After k
    iterations, an active node points exactly 2^k levels up, and ``size`` counts the nodes fewer
    than 2^k levels below it, including itself. Adding that count to its target also doubles the
    depth covered by the counts, without enumerating ancestor-descendant pairs.
    """

    def jump_pointers(state: DataFrame, active: DataFrame) -> DataFrame:
        updated = _join_target_state(
            active, state, "target", "depth", "active"
        ).selectExpr(
            "chain",
            "node",
            "far.target",
            "depth + far.depth AS depth",
            "size",
            "far.active",
        )
        size_increments = active.groupBy(F.expr("target AS node"), "chain").agg(
            F.expr("sum(size) AS further")
        )
        return (
            updated.unionByName(state.filter("NOT active"))
            .join(size_increments, ["node", "chain"], "left")
            .withColumn("size", F.expr("size + coalesce(further, 0)"))
            .drop("further")
        )

    initial_state = forest.selectExpr(
        "chain",
        "node",
        "coalesce(parent, node) AS target",
        "int(parent IS NOT NULL) AS depth",
        "1L AS size",
        "parent IS NOT NULL AS active",
    )
    return iterate_until_converged(initial_state, jump_pointers).selectExpr(
        "chain", "node", "target AS root", "depth", "size - 1 AS descendants"
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` to both endpoints of each (chain, node, parent) link.

    Each node has at most one parent, so following parents leads to a root or a cycle. The component
    ID is that root or the minimum node in that cycle. Only parents take part in the iterations; the
    far more numerous leaves are joined at the end. Each iteration doubles the path from a node to
    its ``target`` (pointer jumping), and ``lowest`` tracks the minimum node on that path. If the
    next path segment has the same minimum, that node was visited twice, so the two segments cover
    the entire cycle.
    """

    def jump_pointers(state: DataFrame, active: DataFrame) -> DataFrame:
        updated = _join_target_state(
            active, state, "target", "lowest", "active"
        ).selectExpr(
            "chain",
            "node",
            "far.target",
            "IF(far.active, least(lowest, far.lowest), far.lowest) AS lowest",
            "far.active AND lowest != far.lowest AS active",
        )
        return updated.unionByName(state.filter("NOT active"))

    links = materialize(links)
    parents = links.selectExpr("parent AS node", "chain").distinct()
    initial_state = parents.join(links, ["node", "chain"], "left").selectExpr(
        "chain",
        "node",
        "parent AS target",
        "coalesce(parent, node) AS lowest",
        "parent IS NOT NULL AS active",
    )
    converged = iterate_until_converged(initial_state, jump_pointers).withColumnRenamed(
        "lowest", "component"
    )
    components = converged.selectExpr("chain", "node AS parent", "component")
    members = lookup_join(links, components, ["chain", "parent"]).drop("parent")
    roots = converged.filter("target IS NULL AND component = node")
    return members.unionByName(roots.select(*members.columns))


def compute_shortest_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Find each node's minimum ``hops`` from any start node over (chain, source, target) edges."""

    def expand_frontier(visited: DataFrame, active: DataFrame) -> DataFrame:
        frontier = active.selectExpr("chain", "node AS source", "hops")
        neighbours = lookup_join(
            edges, frontier, ["chain", "source"], "inner"
        ).selectExpr("chain", "target AS node", "hops + 1 AS hops", "true AS active")
        return (
            neighbours.unionByName(visited.withColumn("active", F.lit(False)))
            .groupBy("chain", "node")
            .agg(F.expr("min(hops) AS hops"), F.expr("every(active) AS active"))
        )

    initial_state = start_nodes.selectExpr(
        "chain", "node", "0 AS hops", "true AS active"
    )
    return iterate_until_converged(initial_state, expand_frontier).drop("active")


def compute_earliest_arrivals(edges: DataFrame, seed_edges: DataFrame) -> DataFrame:
    """Find the nodes reachable by temporal paths, whose edge times must strictly increase.

    Edges are (chain, source, target, at), and each path starts with one of ``seed_edges``. Returns
    the minimum ``hops`` and earliest ``arrival`` across all paths to each node. A node is revisited
    whenever a longer path reaches it earlier, since more edges may become traversable. Each
    iteration saves only the nodes whose arrival improved. Whenever the iteration count doubles,
    those results are compacted and edges that can no longer improve their target are pruned.

    The visited set is never broadcast, as that would send it through the driver on every iteration.
    Only the frontier is broadcast, when small, to avoid shuffling the edges. Each frontier row
    corresponds to a different edge, so at most one row per edge is broadcast over the whole run.
    """

    def aggregate_arrivals(arrivals: Sequence[DataFrame], *columns: str) -> DataFrame:
        combined = reduce(DataFrame.unionByName, (df.drop("former") for df in arrivals))
        by_node = combined.groupBy("node", "chain")
        return by_node.agg(*map(F.expr, columns), F.expr("min(arrival) AS arrival"))

    def merge_arrivals(*arrivals: DataFrame) -> DataFrame:
        return aggregate_arrivals(arrivals, "min(hops) AS hops")

    def to_arrivals(steps: DataFrame, hops: int) -> DataFrame:
        return steps.selectExpr(
            "target AS node", "chain", f"{hops} AS hops", "at AS arrival"
        )

    def find_improved_arrivals(
        steps: DataFrame, hops: int, *visited: DataFrame
    ) -> DataFrame:
        """Return nodes that ``steps`` reach for the first time or before their ``former`` arrival."""
        previous_arrival = f"min(arrival) FILTER (WHERE hops < {hops}) AS former"
        merged = aggregate_arrivals(
            [to_arrivals(steps, hops), *visited], "max(hops) AS hops", previous_arrival
        )
        return merged.filter("arrival IS DISTINCT FROM former")

    def filter_traversable_edges(steps: DataFrame, frontier: DataFrame) -> DataFrame:
        """Return newly traversable edges. Shorter paths already covered those after ``former``."""
        arrivals = frontier.selectExpr("chain", "node AS source", "arrival", "former")
        joined = lookup_join(steps, arrivals, ["chain", "source"], "inner")
        return joined.filter("at > arrival AND (former IS NULL OR at <= former)")

    def prune_edges(steps: DataFrame, visited: DataFrame) -> DataFrame:
        arrivals = visited.selectExpr("chain", "node AS target", "arrival").hint(
            "merge"
        )
        joined = lookup_join(steps, arrivals, ["chain", "target"])
        return joined.filter("arrival IS NULL OR at < arrival").drop("arrival")

    frontier = materialize(merge_arrivals(to_arrivals(seed_edges, 1))).withColumn(
        "former", F.lit(None)
    )
    visited, hops, pruned = [frontier], 1, None
    while not frontier.isEmpty():
        if hops >= FIRST_PRUNING_ITERATION and hops.bit_count() == 1:
            visited = [materialize(merge_arrivals(*visited))]
            previous = pruned
            pruned = Saved(prune_edges(edges, *visited))
            edges = pruned.rows
            if previous:
                previous.discard()
        hops += 1
        frontier = materialize(
            find_improved_arrivals(
                filter_traversable_edges(edges, frontier), hops, *visited
            )
        )
        visited.append(frontier)
    return merge_arrivals(*visited)


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each node with its degrees, a numeric ``id``, its graph's ``size`` and ``stand_in``.

    ``stand_in`` is the node's ID in the lumped graph. Nodes with outgoing edges use their own ID,
    while all dangling nodes in a graph share the ID ``lump``.
    """
    nodes = materialize(
        edges.selectExpr(
            "chain", "stack(2, source, 0, 1, target, 1, 0) AS (node, ins, outs)"
        )
        .groupBy("chain", "node")
        .agg(F.expr("sum(ins) AS in_degree"), F.expr("sum(outs) AS out_degree"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    nodes_with_totals = with_chain_totals(
        nodes, nodes, "count(*) AS size", "-1 - min(id) AS lump"
    )
    return nodes_with_totals.selectExpr("*", "IF(out_degree > 0, id, lump) AS stand_in")


def pagerank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return each node's degrees and PageRank ``score`` after ``steps`` iterations.

    Edges must be distinct. Dangling nodes distribute their score across all nodes and are lumped
    into one node (Ipsen and Selee, "PageRank computation, with special attention to dangling
    nodes", 2007). Each iteration is therefore one join and one sum over numeric IDs, with no total
    to collect in between, and all but the last run on the smaller lumped graph. Its links are
    partitioned once and cached, so only the scores are shuffled after that.
    """
    edges = materialize(edges)
    nodes = _index_nodes(edges)
    sources = nodes.selectExpr(
        "chain", "node AS source", "id AS source_id", "out_degree"
    )
    targets = nodes.selectExpr("chain", "node AS target", "id AS target_id", "stand_in")
    indexed_edges = lookup_join(edges, sources, ["chain", "source"])
    indexed_edges = lookup_join(indexed_edges, targets, ["chain", "target"])

    # Each link contributes `base + weight * score` to its target, using its source's score.
    edge_links = indexed_edges.selectExpr(
        "source_id",
        "target_id",
        "stand_in",
        f"{damping}D / out_degree AS weight",
        "0D AS base",
        f"out_degree DIV {LINKS_PER_SLICE} AS last_slice",
    )
    teleport_links = nodes.selectExpr(
        "lump AS source_id",
        "id AS target_id",
        "stand_in",
        f"{damping}D / size AS weight",
        f"(1 - {damping}D) / size AS base",
        f"size DIV {LINKS_PER_SLICE} AS last_slice",
    )
    links = materialize(edge_links.unionByName(teleport_links))
    hot_keys = materialize(
        links.filter("last_slice > 0").select("source_id", "last_slice").distinct()
    )

    def add_salt(df: DataFrame) -> DataFrame:
        salted = df.withColumn(
            "slice", F.expr("pmod(xxhash64(target_id), last_slice + 1)")
        )
        return salted.drop("last_slice")

    lumped_links = materialize(
        links.groupBy("source_id", "last_slice", F.expr("stand_in AS target_id"))
        .agg(F.expr("sum(weight) AS weight"), F.expr("sum(base) AS base"))
        .transform(add_salt)
    )

    def propagate_scores(scores: DataFrame, salted_links: DataFrame) -> DataFrame:
        replicated_scores = (
            scores.withColumnRenamed("id", "source_id")
            .join(hot_keys, "source_id", "left")
            .withColumn(
                "slice", F.expr("explode(sequence(0L, coalesce(last_slice, 0)))")
            )
        )
        return (
            salted_links.join(replicated_scores, join_keys, "left")
            .groupBy(F.expr("target_id AS id"))
            .agg(F.expr("sum(base + weight * coalesce(score, 0)) AS score"))
        )

    join_keys = ["source_id", "slice"]
    checkpoint = None
    scores = nodes.groupBy(F.expr("stand_in AS id")).agg(
        F.expr("sum(1D / size) AS score")
    )
    with cached(
        lumped_links.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as cached_links:
        for iteration in range(1, steps):
            scores = propagate_scores(scores, cached_links)
            if iteration % PAGERANK_CHECKPOINT_INTERVAL == 0 or iteration == steps - 1:
                previous, checkpoint = checkpoint, Saved(scores)
                scores = checkpoint.rows
                if previous:
                    previous.discard()
    ranked = propagate_scores(scores, add_salt(links)).join(nodes, "id")
    return ranked.select("chain", "node", "score", "in_degree", "out_degree")
