"""Graph algorithms over an edge table with integer nodes ``source`` and ``target``.

All use iterative joins regardless of graph size, and checkpoint to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wakeline.operators.distribution import broadcast_if_small
from wakeline.storage.workspace import Scratch, materialize

_ITERATIONS_PER_CHECKPOINT = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the lowest node id in its ``component``.

    Each iteration contracts every node into the node with the lowest hash within two hops. This
    shrinks any graph, including long chains, by a constant factor, and collapses a star or clique
    in one iteration (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local
    contractions", 2018).
    """
    with Scratch(edges.sparkSession) as scratch:
        contractions = []
        edges = scratch.materialize(_simplify_edges(edges))
        while not contractions or not edges.isEmpty():
            leaders = _find_leaders(edges, len(contractions), scratch)
            for endpoint in ("source", "target"):
                joined_edges = edges.join(
                    leaders.withColumnRenamed("node", endpoint), endpoint
                )
                edges = joined_edges.drop(endpoint).withColumnRenamed(
                    "leader", endpoint
                )
            edges = scratch.materialize(_simplify_edges(edges))
            contractions.append(leaders)

        labels = contractions.pop()
        for leaders in reversed(contractions):
            with_roots = leaders.join(labels.toDF("leader", "root"), "leader", "left")
            labels = scratch.materialize(
                with_roots.selectExpr("node", "coalesce(root, leader) AS leader")
            )
        component_ids = scratch.materialize(
            labels.groupBy("leader").agg(expr("min(node) AS component"))
        )
        return materialize(
            labels.join(component_ids, "leader").select("node", "component")
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by ``weight``.

    The random walk teleports to a uniformly chosen node with probability ``1 - damping``, and
    always from a dangling node. Iteration stops once the L1 change in scores is within
    ``tolerance``.

    The teleport mass only scales the solution, so it is held fixed for
    ``_ITERATIONS_PER_CHECKPOINT`` iterations, which run as one job. Scores are normalised between
    jobs.
    """
    with Scratch(edges.sparkSession) as scratch:
        endpoints = edges.selectExpr(
            "stack(2, source, double(weight), target, 0D) AS (node, weight)"
        )
        nodes = scratch.materialize(
            endpoints.groupBy("node").agg(expr("sum(weight) AS outgoing"))
        )
        out_edges = edges.join(nodes, expr("source = node")).selectExpr(
            "node", "target", f"{damping}D * try_divide(weight, outgoing) AS share"
        )
        # Zero-weight self-loops keep nodes with no incoming edges in the result.
        self_loops = nodes.selectExpr("node", "node", "0D")
        transitions = broadcast_if_small(
            scratch.materialize(out_edges.union(self_loops))
        )

        num_nodes, non_dangling_mass = nodes.selectExpr(
            "count(*)", "count_if(outgoing > 0)"
        ).first()
        scores, total_mass, delta = (
            nodes.withColumn("score", lit(1.0)),
            num_nodes,
            num_nodes,
        )
        while delta > tolerance * total_mass:
            score_expr = expr(
                f"sum(score * share) + {(total_mass - damping * non_dangling_mass) / num_nodes}D AS score"
            )
            new_scores = scores
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                new_scores = (
                    new_scores.join(transitions, "node")
                    .groupBy(expr("target AS node"))
                    .agg(score_expr)
                )
            previous_scores = scores.selectExpr("node", "outgoing", "score AS before")
            scores = scratch.materialize(new_scores.join(previous_scores, "node"))
            total_mass, non_dangling_mass, delta = scores.selectExpr(
                "sum(score)",
                "sum(if(outgoing > 0, score, 0))",
                "sum(abs(score - before))",
            ).first()
        return materialize(
            scores.selectExpr("node", f"try_divide(score, {total_mass}D) AS score")
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by total ``cost``, breaking ties by fewest ``hops``.

    Each iteration extends only the paths improved by the previous iteration, by one edge.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.materialize(edges.select("source", "target", "cost"))
        next_edges = broadcast_if_small(edges.toDF("target", "beyond", "step"))
        paths = edges.filter("source != target").selectExpr(
            "*", "1 AS hops", "true AS improved"
        )
        while not paths.filter("improved").isEmpty():
            extended_paths = (
                paths.filter("improved")
                .join(next_edges, "target")
                .filter("beyond != source")
                .selectExpr("source", "beyond", "cost + step", "hops + 1", "true")
            )
            candidates = paths.withColumn("improved", lit(False)).union(extended_paths)
            best_paths = candidates.groupBy("source", "target").agg(
                expr("min(struct(cost, hops, improved)) AS best")
            )
            paths = scratch.materialize(best_paths.select("source", "target", "best.*"))
        return materialize(paths.drop("improved"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return canonical_edges.filter("source != target").distinct()


def _find_leaders(edges: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Return each ``node`` with its ``leader``, the node with the lowest hash within two hops."""
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    rank_exprs = (
        f"named_struct('rank', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in ("node", "neighbour")
    )
    one_hop = adjacency.groupBy("neighbour").agg(
        expr(f"min(least({', '.join(rank_exprs)})) AS best")
    )
    two_hop = adjacency.join(scratch.materialize(one_hop), "neighbour").groupBy("node")
    return scratch.materialize(two_hop.agg(expr("min(best).node AS leader")))
