"""Graph algorithms implemented as iterative joins. Each runs to convergence and materializes every iteration."""

from functools import partial

from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.schema import LANE_KEY
from lotflow.session import run_concurrently
from lotflow.sources.scratch import materialize, delete_materialized


def find_shortest_routes(edges: DataFrame) -> DataFrame:
    """Return the shortest `route` and its `leg_count` for every reachable pair, breaking ties lexicographically.

    `edges` contains distinct (`from_branch`, `to_branch`) pairs. Any subpath of such a route is itself optimal,
    so extending the longest known routes by all known routes doubles the search depth in each iteration.
    """
    direct_routes = with_columns(
        edges, leg_count="1", route="array(from_branch, to_branch)"
    )
    routes = materialize(direct_routes.filter("from_branch <> to_branch"))
    max_legs = 1
    while not (frontier := routes.filter(f"leg_count = {max_legs}")).isEmpty():
        prefixes = frontier.selectExpr(
            "from_branch", "to_branch AS relay", "route AS head"
        )
        joined = prefixes.join(
            routes.withColumnRenamed("from_branch", "relay"), "relay"
        )
        new_pairs = joined.filter("from_branch <> to_branch").join(
            routes.selectExpr(*LANE_KEY), LANE_KEY, "anti"
        )
        extended_route = f"struct(leg_count + {max_legs} AS leg_count, concat(head, slice(route, 2, leg_count)) AS route)"
        new_routes = new_pairs.groupBy(*LANE_KEY).agg(
            *named_columns(best=f"min({extended_route})")
        )
        previous_routes = routes
        routes = materialize(routes.union(new_routes.selectExpr(*LANE_KEY, "best.*")))
        delete_materialized(previous_routes)
        max_legs *= 2
    return routes


def find_min_ancestors(edges: DataFrame) -> DataFrame:
    """Return each `node` per `graph` with its minimum ancestor, including itself, as `label`.

    `edges` contains distinct (`graph`, `tail`, `head`) rows. Labels propagate along the edges, and along a
    walk from each edge that doubles in length every iteration, so a chain of n nodes needs log n iterations.
    """
    spark = edges.sparkSession
    endpoints = edges.selectExpr(
        "graph", "stack(2, tail, tail, head, least(tail, head)) AS (node, label)"
    )
    labels = with_columns(
        endpoints.groupBy("graph", "node").agg(*agg_each("min", "label")),
        has_changed="true",
    )
    walks = _pair_successor_edges(edges)
    previous_tables = []
    while True:
        labels, walks = run_concurrently(
            spark, partial(materialize, labels), partial(materialize, walks)
        )
        delete_materialized(*previous_tables)
        previous_tables = [labels, walks]
        if labels.filter("has_changed").isEmpty():
            return labels.drop("has_changed")
        links = walks.selectExpr(
            "graph", "tail AS node", "explode(array(head, last_head)) AS reached"
        )
        messages = links.join(labels, ["graph", "node"]).selectExpr(
            "graph", "reached AS node", "label AS offer"
        )
        messages_by_node = union_all(
            [with_columns(labels, offer="label"), messages]
        ).groupBy("graph", "node")
        labels = messages_by_node.agg(
            *named_columns(has_changed="min(offer) < min(label)", label="min(offer)")
        )
        next_walks = walks.toDF(
            "graph", "last_tail", "last_head", "next_tail", "next_head"
        )
        doubled_walks = walks.join(next_walks, ["graph", "last_tail", "last_head"])
        walks = doubled_walks.selectExpr(
            "graph", "tail", "head", "next_tail AS last_tail", "next_head AS last_head"
        )


def _pair_successor_edges(edges: DataFrame) -> DataFrame:
    """Pair each edge with a successor, avoiding its reverse edge if possible. An edge with no successor pairs with itself."""
    successors = edges.groupBy("graph", "tail").agg(
        *named_columns(first="min(head)", other="max(head)")
    )
    return edges.join(
        successors.withColumnRenamed("tail", "head"), ["graph", "head"], "left"
    ).selectExpr(
        "graph",
        "tail",
        "head",
        "IF(first IS NULL, tail, head) AS last_tail",
        "coalesce(IF(first = tail, other, first), head) AS last_head",
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the `tail`-to-`head` edges with the minimum node of its `strong` and `weak` component.

    A node whose minimum ancestor equals its minimum descendant belongs to that node's strongly connected
    component. The remaining nodes are relabelled using only the edges whose endpoints match on both labels.
    """
    directions = {
        "forward": ["tail, head"],
        "backward": ["head, tail"],
        "weak": ["tail, head", "head, tail"],
    }

    def compute_labels(links: DataFrame, *graphs: str) -> DataFrame:
        edge_exprs = [
            f"'{graph}', {endpoints}"
            for graph in graphs
            for endpoints in directions[graph]
        ]
        stacked = links.selectExpr(
            f"stack({len(edge_exprs)}, {', '.join(edge_exprs)}) AS (graph, tail, head)"
        )
        labels = find_min_ancestors(stacked.distinct())
        return (
            labels.groupBy("node")
            .pivot("graph", list(graphs))
            .agg(*named_columns(label="min(label)"))
        )

    edges = materialize(edges.filter("tail <> head"))
    nodes = labels = compute_labels(edges, "forward", "backward", "weak")
    resolved = []
    while True:
        resolved.append(
            labels.filter("forward = backward").selectExpr("node", "forward AS strong")
        )
        unresolved = labels.filter("forward <> backward").selectExpr(
            "node", "forward", "backward"
        )
        outgoing_edges = edges.join(
            unresolved.withColumnRenamed("node", "tail"), "tail"
        )
        same_label_edges = outgoing_edges.join(
            unresolved.withColumnRenamed("node", "head"),
            ["head", "forward", "backward"],
        )
        edges = materialize(same_label_edges.selectExpr("tail", "head"))
        if edges.isEmpty():
            break
        labels = compute_labels(edges, "forward", "backward")
    return nodes.join(union_all(resolved), "node", "left").selectExpr(
        "node", "coalesce(strong, node) AS strong", "weak"
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth` in a forest given as `node` and nullable `parent`.

    Uses pointer jumping, so a chain of n nodes needs log n iterations.
    """
    resolved = links.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0 AS depth", "true AS is_final"
    )
    unresolved = links.filter("parent IS NOT NULL").selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS is_final"
    )
    while not unresolved.isEmpty():
        ancestors = resolved.union(unresolved).toDF(
            "root", "next_root", "further", "is_final"
        )
        updated = unresolved.drop("is_final").join(ancestors, "root")
        updated = materialize(
            updated.selectExpr(
                "node", "next_root AS root", "depth + further AS depth", "is_final"
            )
        )
        resolved = resolved.union(updated.filter("is_final"))
        unresolved = updated.filter("NOT is_final")
    return resolved.drop("is_final")
