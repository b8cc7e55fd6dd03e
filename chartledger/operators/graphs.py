"""Connected components and shortest paths, iterated to convergence with no depth limit.

Each iteration is checkpointed to shared scratch storage, which truncates the lineage and survives
executor loss. Checkpoints are deleted once they are no longer needed. Neighbourhoods are reduced
by partial aggregation and never collected, and joins are salted, so even a node with a third of
all edges does not become a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.operators.grouping import union_all
from chartledger.operators.skew import (
    HotKeys,
    detect_hot_keys,
    materialize_with_hot_keys,
    salted_join,
)
from chartledger.sources.tables import CheckpointManager, materialize, scratch_steps

# The shortest-path search prunes the edges of settled nodes after this many iterations.
PASSES_PER_PRUNING = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` for the undirected edges (`a`, `b`).

    The label is an arbitrary member of the component. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    neighbour with the smallest hash, and edges within a group are dropped. Each iteration removes
    a constant fraction of the nodes, so even a long chain takes a logarithmic number of
    progressively smaller iterations. The first iteration orders by node ID instead, which resolves
    a star centred on its smallest node immediately. Leader selection also computes degrees, so
    the joins in each iteration know their hot keys without a separate sketch.
    """
    with scratch_steps(edges.sparkSession) as checkpoints:
        remaining_edges, edge_count = checkpoints.keep_counting(
            edges.filter("a != b").select("a", "b")
        )
        iterations = []
        while edge_count:
            assignments = _choose_leaders(remaining_edges, seed=len(iterations))
            leaders, hot_keys = materialize_with_hot_keys(
                checkpoints, assignments, ["node"], 2 * edge_count
            )
            iterations.append((leaders.drop("count"), hot_keys))
            contracted, edge_count = checkpoints.keep_counting(
                _contract_edges(remaining_edges, *iterations[-1])
            )
            checkpoints.drop(remaining_edges)
            remaining_edges = contracted

        labels = (
            iterations.pop()[0]
            if iterations
            else remaining_edges.toDF("node", "component")
        )
        for earlier_labels, hot_keys in reversed(iterations):
            final_labels = labels.toDF("component", "final")
            joined = salted_join(
                earlier_labels,
                final_labels,
                ["component"],
                "left",
                spread_by="node",
                hot=hot_keys,
            )
            labels = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(labels)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        priority = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(priority.alias("lot"), F.col(endpoint).alias("node"))

    candidate = F.least(build_sort_key("a"), build_sort_key("b")).alias("offer")
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), candidate)
    leader = F.min("offer")["node"].alias("component")
    return candidates.groupBy("node").agg(leader, F.count("*").alias("count"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    with_leader_a = salted_join(
        edges, leaders.toDF("a", "leader_a"), ["a"], spread_by="b", hot=hot_keys
    )
    return (
        salted_join(
            with_leader_a,
            leaders.toDF("b", "leader_b"),
            ["b"],
            spread_by="a",
            hot=hot_keys,
        )
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest target of each node that can reach one, as `node`, `hops` and `goal`.

    `edges` are directed from `node` to `via`, and `targets` assigns a `goal` to a `node`. Ties are
    broken by the smallest `goal`.

    Nodes with a single outgoing edge form chains, which are compressed by pointer doubling. The
    main search therefore visits only branch nodes and takes one iteration per branch node on a
    path. Finally, each node in a chain inherits the path from the end of its chain.
    """
    target_aggs = [F.lit(0).cast("long").alias("hops"), F.min("goal").alias("goal")]
    target_paths = materialize(targets.groupBy("node").agg(*target_aggs))
    with scratch_steps(edges.sparkSession) as checkpoints:
        distinct_edges, edge_count = checkpoints.keep_counting(
            edges.filter("node != via").distinct()
        )
        out_degrees = distinct_edges.groupBy("node").agg(
            F.count("*").alias("count"), F.min("via").alias("via")
        )
        non_targets = out_degrees.join(target_paths, "node", "left_anti")
        source_nodes, hot_keys = materialize_with_hot_keys(
            checkpoints, non_targets, ["node"], edge_count
        )
        chains = _resolve_chain_ends(
            checkpoints, source_nodes.filter("count = 1").drop("count")
        )

        branch_nodes = source_nodes.filter("count > 1")
        branch_edges = salted_join(
            distinct_edges,
            branch_nodes,
            ["node"],
            "left_semi",
            spread_by="via",
            hot=hot_keys,
        )
        chain_ends = chains.toDF("via", "far", "further")
        shortcuts = salted_join(
            branch_edges,
            chain_ends,
            ["via"],
            "left",
            spread_by="node",
            skew_of=distinct_edges,
        )
        shortcut_exprs = [
            "node",
            "coalesce(far, via) AS via",
            "1 + coalesce(further, 0) AS hops",
        ]
        paths = _search_shortest_paths(
            checkpoints,
            checkpoints.keep(shortcuts.selectExpr(*shortcut_exprs)),
            target_paths,
        )
        return paths.unionByName(materialize(_extend_paths(chains, paths)))


def _resolve_chain_ends(
    checkpoints: CheckpointManager, chain_edges: DataFrame
) -> DataFrame:
    """Return each `node`, the end of its chain as `via`, and the distance in `hops`.

    Chains that run into a cycle have no end and are omitted.
    """
    pending = chain_edges.selectExpr("node", "via", "1L AS hops", "false AS ended")
    resolved = []
    while True:
        successors = union_all([pending, *resolved]).toDF(
            "via", "far", "further", "ends"
        )
        advanced = salted_join(
            pending, successors, ["via"], "left", spread_by="node"
        ).selectExpr(
            "node",
            "coalesce(far, via) AS via",
            "hops + coalesce(further, 0) AS hops",
            "coalesce(ends, true) AS ended",
        )
        advanced, metrics = checkpoints.keep_observing(
            advanced, go_on=F.expr("any(ended) AND any(NOT ended)")
        )
        resolved.append(advanced.filter("ended"))
        pending = advanced.filter("NOT ended")
        if not metrics["go_on"]:
            return union_all(resolved).drop("ended")


def _search_shortest_paths(
    checkpoints: CheckpointManager, edges: DataFrame, target_paths: DataFrame
) -> DataFrame:
    """Search backwards from the targets over weighted `edges`, joining only the paths that changed.

    Candidates in later iterations are longer than the shortest one this iteration can produce, so
    any path within that bound is settled: it is never rewritten, and its node's edges are pruned.
    """
    hot_keys = detect_hot_keys(edges, ["via"])
    result_checkpoints = CheckpointManager()
    settled = [target_paths]
    unpruned = []
    frontier = target_paths
    tentative = target_paths.limit(0)
    min_frontier_hops = 0
    while min_frontier_hops is not None:
        if len(unpruned) == PASSES_PER_PRUNING:
            active_edges = salted_join(
                edges, union_all(unpruned), ["node"], "left_anti", spread_by="via"
            )
            stale_edges = edges
            edges = checkpoints.keep(active_edges)
            unpruned = []
            checkpoints.drop(stale_edges)
        best_paths = _select_shortest_paths(
            tentative, offers=_extend_paths(edges, frontier, hot_keys)
        )
        if unpruned:
            best_paths = best_paths.join(union_all(unpruned), "node", "left_anti")
        best_paths, metrics = result_checkpoints.keep_observing(
            best_paths, least=F.expr("min(if(changed, hops, NULL))")
        )
        is_settled = F.col("hops") <= min_frontier_hops + 1
        settled.append(best_paths.filter(is_settled).drop("changed"))
        unpruned.append(settled[-1])
        tentative = best_paths.filter(~is_settled).drop("changed")
        frontier = best_paths.filter("changed").drop("changed")
        min_frontier_hops = metrics["least"]
    return union_all([*settled, tentative])


def _extend_paths(
    edges: DataFrame, paths: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Prepend each weighted edge to the path that starts at its `via` node."""
    suffixes = paths.toDF("via", "further", "goal")
    joined = salted_join(edges, suffixes, ["via"], spread_by="node", hot=hot_keys)
    return joined.selectExpr("node", "hops + further AS hops", "goal")


def _select_shortest_paths(current_paths: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each node's shortest path, flagged `changed` if a candidate in `offers` improved it."""
    all_paths = current_paths.withColumn("changed", F.lit(False)).union(
        offers.select("*", F.lit(True))
    )
    best_path = F.min(F.struct("hops", "goal", "changed")).alias("best")
    return all_paths.groupBy("node").agg(best_path).select("node", "best.*")
