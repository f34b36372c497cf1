"""Shared similarity join helpers: exact deduplication, tiled pairwise comparison and connected components.

Exact duplicates collapse into one `node`. Candidate nodes are grouped into blocks, and large blocks are
split into tiles of bounded size. For each node, a tile emits the number of matching rows and a parent node.
Individual links never leave the task, so output for a near-duplicate cluster scales with nodes, not pairs.
When only the components are needed, comparisons between nodes known to be connected are skipped.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.kernels.batches import group_slices
from lotflow.llm.sparse import SparseRows
from lotflow.operators.groups import map_groups
from lotflow.operators.joins import join_summary
from lotflow.operators.scans import with_running_aggregates, sum_before
from lotflow.sources.scratch import materialize, delete_materialized

# Takes a task's rows and returns a function that computes the boolean match matrix for two slices of them.
Comparison = Callable[[pa.Table], Callable[[slice, slice], np.ndarray]]

TILE_ROWS = 512

# A row with more values than this counts as more than one row when sizing tiles.
_VALUES_PER_ROW = 2048

_TILE_KEY = ["block", "left_strip", "right_strip"]

# The `side` shared by all small components in a block. Each large component uses its own root as its `side`.
_UNASSIGNED = -1


class _Tiling(NamedTuple):
    """SQL expressions for pairing a block's strips: a `strip`'s partners, the tile count and a 0-based tile index."""

    partners: str
    tiles: str
    number: str


_ALL_PAIRS_TILING = _Tiling(
    "sequence(0, strips - 1)",
    "strips * (strips + 1) div 2",
    "right_strip * (right_strip + 1) div 2 + left_strip",
)
_TREE_TILING = _Tiling(
    "filter(array_distinct(array(strip div 2, strip, 2 * strip, 2 * strip + 1)), each -> each < strips)",
    "2 * strips - 1",
    "2 * right_strip - int(left_strip < right_strip)",
)
# Pair each of the first `strips` with each of the following `far_strips`. Fall back to all pairs if there are none.
_BIPARTITE_TILING = _Tiling(
    f"IF(far_strips = 0 OR strip >= strips, {_ALL_PAIRS_TILING.partners}, sequence(strips, strips + far_strips - 1))",
    f"IF(far_strips = 0, {_ALL_PAIRS_TILING.tiles}, strips * far_strips)",
    f"IF(far_strips = 0, {_ALL_PAIRS_TILING.number}, left_strip * far_strips + right_strip - strips)",
)


def group_exact_duplicates(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize one `node` per distinct non-null `content`, with its `copies` count, minimum `id` and `extra_cols`."""
    extra_aggs = {name: f"any_value({name})" for name in extra_cols}
    grouped = rows.filter("content IS NOT NULL").groupBy("content")
    classes = grouped.agg(*named_columns(id="min(id)", copies="count(*)", **extra_aggs))
    return materialize(with_columns(classes, node="monotonically_increasing_id()"))


def link_in_blocks(
    nodes: DataFrame, comparison: Comparison, numbers: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compare nodes that share a block and return rows of `node`, `links` (match count) and `parent`.

    `nodes` must contain `node`, `copies`, the sorted array `blocks` and any columns that `comparison` reads.
    `numbers` is a SQL expression for the number of values read per row. Blocks are split into strips of about
    `tile_rows` rows, and each pair of strips forms a tile. A node pair is counted only in its first shared block.
    """
    return _compare_tiles(
        _assign_strips(
            nodes, _find_large_blocks(nodes, numbers, tile_rows, _ALL_PAIRS_TILING)
        ),
        _ALL_PAIRS_TILING,
        comparison,
    )


def connect_in_blocks(
    nodes: DataFrame,
    comparison: Comparison,
    numbers: str,
    within_reach: Callable[[DataFrame], DataFrame],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Produce exactly the same components as `link_in_blocks` without counting every link.

    The first pass compares each strip only with itself and its neighbours in a binary tree of strips, which
    connects most of a near-duplicate cluster. Blocks that still have multiple components are partitioned into
    sides. `within_reach` receives their nodes with `block`, `root` and `side`, and returns each `block`, `node`
    and `other_side` for which it cannot rule out a link to another component on that side. Only those
    candidates are compared, so clusters that it can separate take linear work.
    """
    large = _find_large_blocks(nodes, numbers, tile_rows, _TREE_TILING)
    linked = _compare_tiles(_assign_strips(nodes, large), _TREE_TILING, comparison)
    pending_blocks = large.filter("strips > 2").select("block")
    if pending_blocks.isEmpty():
        return linked

    roots = connected_components(linked.select("node", "parent"))
    known_edges = roots.selectExpr("node", "0L AS links", "root AS parent")
    exploded = _explode_blocks(
        with_columns(nodes.join(roots, "node", "left"), root="coalesce(root, node)")
    )
    side_agg = named_columns(
        side=f"IF({_weighted_row_count(numbers)} > {tile_rows}, root, {_UNASSIGNED})"
    )
    components = materialize(
        exploded.join(pending_blocks, "block", "semi")
        .groupBy("block", "root")
        .agg(*side_agg)
    )
    disconnected_blocks = materialize(
        components.groupBy("block").count().filter("count > 1")
    )
    if disconnected_blocks.isEmpty():
        return known_edges
    members = materialize(
        exploded.join(disconnected_blocks, "block", "semi").join(
            components, ["block", "root"]
        )
    )
    candidates = join_summary(members, within_reach(members), ["block", "node"])
    return known_edges.union(
        _compare_tiles(
            _assign_bipartite_strips(candidates, numbers, tile_rows),
            _BIPARTITE_TILING,
            comparison,
        )
    )


def label_rows(rows: DataFrame, classes: DataFrame, linked: DataFrame) -> DataFrame:
    """Add `is_linked`, `n_links` and `component_id` (the minimum reachable `id`) to rows of `id` and `content`.

    Exact duplicates are linked to each other. Rows with null content have no links.
    """
    roots = connected_components(linked.select("node", "parent"))
    node_attrs = union_all(
        [
            classes.select("node", "content", "id", "copies"),
            linked.select("node", "links"),
            roots,
        ]
    )
    node_aggs = named_columns(
        content="max(content)",
        id="min(id)",
        root="coalesce(min(root), node)",
        is_linked="count(root) > 0 OR max(copies) > 1",
        n_links="coalesce(sum(links), 0) + max(copies) - 1",
    )
    linked_nodes = materialize(
        node_attrs.groupBy("node").agg(*node_aggs).filter("is_linked")
    )
    component_ids = linked_nodes.groupBy("root").agg(
        *named_columns(component_id="min(id)")
    )
    labels = join_summary(linked_nodes, component_ids, ["root"]).select(
        "content", "is_linked", "n_links", "component_id"
    )
    return with_columns(
        rows.join(labels, "content", "left"),
        is_linked="is_linked IS TRUE",
        n_links="coalesce(n_links, 0)",
        component_id="coalesce(component_id, id)",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each endpoint of the (`node`, `parent`) edges as `node`, with its component's minimum node as `root`.

    Each node's parent is its smallest neighbour. An iteration redirects that edge to the grandparent, and the
    node's other edges to the parents of their endpoints (Liu and Tarjan, 2019), until every component is a
    star. The edge count never grows, and a chain of n nodes takes about log n iterations.
    """
    previous_edges = []
    while True:
        edges = edges.filter("node <> parent").selectExpr(
            "greatest(node, parent) AS high", "least(node, parent) AS low"
        )
        endpoints = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, below)"
        ).groupBy("node")
        in_star = (
            "count(below) = 0 OR count(below) = count(*) AND min(below) = max(below)"
        )
        nodes = materialize(
            endpoints.agg(
                *named_columns(root="coalesce(min(below), node)", in_star=in_star)
            )
        )
        if nodes.filter("NOT in_star").isEmpty():
            return nodes.drop("in_star")
        with_parents = edges.join(
            nodes.selectExpr("node AS high", "root AS high_parent"), "high"
        )
        with_parents = with_parents.join(
            nodes.selectExpr("node AS low", "root AS parent"), "low"
        )
        edges = materialize(
            with_parents.selectExpr(
                "IF(low = high_parent, high, high_parent) AS node", "parent"
            )
        )
        delete_materialized(nodes, *previous_edges)
        previous_edges = [edges]


def _explode_blocks(nodes: DataFrame) -> DataFrame:
    """Return one row per node and `block`, with the node's preceding blocks in `earlier_blocks`."""
    exploded = nodes.selectExpr("*", "posexplode(blocks) AS (place, block)")
    return with_columns(exploded, earlier_blocks="slice(blocks, 1, place)").drop(
        "blocks", "place"
    )


def _weighted_row_count(numbers: str) -> str:
    return f"sum(greatest(1, {numbers} / {_VALUES_PER_ROW}))"


def _find_large_blocks(
    nodes: DataFrame, numbers: str, tile_rows: int, tiling: _Tiling
) -> DataFrame:
    """Materialize the `strips` count and `first_tile` of each `block` that needs more than one strip."""
    strips = f"least(count(*), ceil({_weighted_row_count(numbers)} / {tile_rows}))"
    return _with_first_tile(
        _explode_blocks(nodes)
        .groupBy("block")
        .agg(*named_columns(strips=strips))
        .filter("strips > 1"),
        tiling,
    )


def _with_first_tile(blocks: DataFrame, tiling: _Tiling) -> DataFrame:
    """Number tiles consecutively across blocks for round-robin partitioning. Hash partitioning would cause skew."""
    materialized = materialize(blocks)
    if materialized.isEmpty():
        return with_columns(materialized, first_tile="0L")
    tile_counts = materialized.selectExpr(
        "struct(*) AS whole", f"{tiling.tiles} AS tiles"
    )
    return materialize(
        with_running_aggregates(
            tile_counts, ["whole"], first_tile=sum_before("tiles")
        ).select("whole.*", "first_tile")
    )


def _assign_strips(nodes: DataFrame, large: DataFrame) -> DataFrame:
    joined = _explode_blocks(nodes).join(large, "block", "left")
    with_defaults = with_columns(
        joined,
        strips="coalesce(strips, 1)",
        first_tile="coalesce(first_tile, hash(block))",
    )
    return with_columns(with_defaults, strip="pmod(xxhash64(node), strips)")


def _assign_bipartite_strips(
    candidates: DataFrame, numbers: str, tile_rows: int
) -> DataFrame:
    """Create a block for each pair of sides with mutual candidates, numbering the lower side's strips first."""
    pair_key = "xxhash64(block, least(side, other_side), greatest(side, other_side))"
    rows = with_columns(candidates, block=pair_key, is_far="side > other_side")
    block_aggs = named_columns(
        strips=f"ceil({_weighted_row_count(numbers)} FILTER (WHERE NOT is_far) / {tile_rows})",
        far_strips=f"coalesce(ceil({_weighted_row_count(numbers)} FILTER (WHERE is_far) / {tile_rows}), 0)",
        is_mutual="bool_or(side <= other_side) AND bool_or(side >= other_side)",
    )
    blocks = _with_first_tile(
        rows.groupBy("block").agg(*block_aggs).filter("is_mutual"), _BIPARTITE_TILING
    )
    strip = "IF(is_far, strips + pmod(xxhash64(node), far_strips), pmod(xxhash64(node), strips))"
    return with_columns(rows.join(blocks, "block"), strip=strip)


def _compare_tiles(
    strip_rows: DataFrame, tiling: _Tiling, comparison: Comparison
) -> DataFrame:
    """Pair each `strip` with its partners to form tiles, and materialize the link results for each tile."""
    paired = strip_rows.selectExpr("*", f"explode({tiling.partners}) AS other")
    tiles = with_columns(
        paired, left_strip="least(strip, other)", right_strip="greatest(strip, other)"
    ).drop("other")
    link_fn = partial(_link_tiles, comparison)
    schema = "node bigint, links bigint, parent bigint"
    return materialize(
        map_groups(
            tiles,
            _TILE_KEY,
            link_fn,
            schema,
            order=["strip"],
            number=f"first_tile + {tiling.number}",
        )
    )


def _link_tiles(comparison: Comparison, rows: pa.Table) -> pa.Table:
    nodes, copies, strip, left_strip, right_strip = (
        rows[name].to_numpy()
        for name in ("node", "copies", "strip", "left_strip", "right_strip")
    )
    find_matches = comparison(rows)
    earlier_blocks = SparseRows.of(rows["earlier_blocks"])
    links = np.zeros(len(rows), np.int64)
    parents = nodes.copy()
    for tile in group_slices(rows, _TILE_KEY):
        if tile.stop - tile.start == 1:
            continue
        left = right = tile
        if left_strip[tile.start] != right_strip[tile.start]:
            boundary = tile.start + np.searchsorted(
                strip[tile], right_strip[tile.start]
            )
            left = slice(tile.start, boundary)
            right = slice(boundary, tile.stop)
        matches = find_matches(left, right)
        if left == right:
            matches = np.triu(matches, 1)
        if matches.any():
            new_matches = matches & (earlier_blocks.product(left, right) == 0)
            links[left] += new_matches @ copies[right]
            links[right] += copies[left] @ new_matches
            left_idx, right_idx = np.nonzero(matches)
            parents[tile] = _find_component_roots(
                nodes[tile], left_idx, right_idx + right.start - tile.start
            )
    return pa.table({"node": nodes, "links": links, "parent": parents}).filter(
        links > 0
    )


def _find_component_roots(
    nodes: np.ndarray, source: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node for each node in a tile. `source` and `other` hold edge endpoint indices."""
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    source = ranks[source]
    other = ranks[other]
    parents = np.arange(len(nodes))
    while (is_unmerged := parents[source] != parents[other]).any():
        source = parents[source[is_unmerged]]
        other = parents[other[is_unmerged]]
        np.minimum.at(parents, np.maximum(source, other), np.minimum(source, other))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return nodes[order[parents[ranks]]]
