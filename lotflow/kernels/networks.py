"""Flow optimization and cycle detection on an item's branch graph, after Spark has aggregated its lots.

The graph has one node per branch, so its size is bounded regardless of the number of lots.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa

from lotflow.kernels.batches import combine_codes, group_slices, value_codes

# Minimum path improvement, relative to the largest score, so that rounding errors can't cause cycling.
_RELATIVE_TOLERANCE = 1e-12


def best_flows(
    keys: Sequence[str], rows: pa.Table, all_alike: bool = False
) -> pa.Table:
    """Return the routes with positive `flow_qty` in each group's highest-scoring plan.

    Rows with a null `destination_branch` are tiers of a sender's stock; all other rows are routes.
    Tiers must be sorted by `score` descending. `branch_limit` is the capacity of a tier's sender or a
    route's receiver. `all_alike` assumes one tier per sender and the same positive score for every unit.
    """
    sender_codes = value_codes(rows["source_branch"])
    receiver_codes = value_codes(rows["destination_branch"])
    is_route = rows["destination_branch"].is_valid().to_numpy()
    score, units, limit = (
        rows[name].to_numpy() for name in ("score", "units", "branch_limit")
    )
    flow_qty = np.zeros(len(rows))
    for group in group_slices(rows, keys):
        routes, tiers = (
            group.start + np.flatnonzero(is_route[group] == flag)
            for flag in (True, False)
        )
        if not (len(routes) and len(tiers)):
            continue
        senders, receivers = np.unique(sender_codes[group]), np.unique(
            receiver_codes[routes]
        )
        edges = np.searchsorted(senders, sender_codes[routes]), np.searchsorted(
            receivers, receiver_codes[routes]
        )
        gain = np.full((len(senders), len(receivers)), -np.inf)
        capacity = np.zeros(len(receivers))
        gain[edges], capacity[edges[1]] = score[routes], limit[routes]
        stock, supply = [[] for _ in senders], np.zeros(len(senders))
        for tier, sender in zip(tiers, np.searchsorted(senders, sender_codes[tiers])):
            if supply[sender] < limit[tier]:
                stock[sender].append(
                    [score[tier], min(units[tier], limit[tier] - supply[sender])]
                )
                supply[sender] += units[tier]
        stock, flow = [tier_stack[::-1] for tier_stack in stock], np.zeros_like(gain)
        if all_alike:
            _fill_routes_greedily(stock, edges, capacity, flow)
        flow_qty[routes] = (
            _augment_flow(stock, gain, capacity, flow)
            if any(stock) and capacity.any()
            else flow
        )[edges]
    flows = rows.select([*keys, "source_branch", "destination_branch"]).append_column(
        "flow_qty", pa.array(flow_qty)
    )
    return flows.filter(flow_qty > 0)


def _fill_routes_greedily(
    stock: list[list[list[float]]],
    routes: tuple[np.ndarray, np.ndarray],
    room: np.ndarray,
    flow: np.ndarray,
) -> None:
    """Saturate each route in order. When all units have the same score, any feasible flow is a valid warm start."""
    for sender, receiver in zip(*(endpoints.tolist() for endpoints in routes)):
        if (tier_stack := stock[sender]) and room[receiver] > 0:
            amount = min(tier_stack[-1][1], room[receiver])
            flow[sender, receiver] += amount
            room[receiver] -= amount
            tier_stack[-1][1] -= amount
            if not tier_stack[-1][1] > 0:
                tier_stack.pop()


def _augment_flow(
    stock: list[list[list[float]]], gain: np.ndarray, room: np.ndarray, flow: np.ndarray
) -> np.ndarray:
    """Push flow along the highest-gain augmenting path until no path has a positive gain.

    `stock` holds each sender's [score, units] tiers, best last, and `room` each receiver's remaining
    capacity. Unlike greedy allocation, a path may reroute existing flow through reverse edges.
    """
    best_tier = np.array(
        [tier_stack[-1][0] if tier_stack else -np.inf for tier_stack in stock]
    )
    scores = np.abs(np.append(gain, best_tier))
    tolerance = _RELATIVE_TOLERANCE * scores.max(where=np.isfinite(scores), initial=0.0)
    while path := _best_path(best_tier, gain, flow, room, tolerance):
        senders, receivers = path
        tier_stack, reverse_edges = stock[senders[-1]], (senders[:-1], receivers[1:])
        amount = min(tier_stack[-1][1], room[receivers[0]], *flow[reverse_edges])
        flow[senders, receivers] += amount
        flow[reverse_edges] -= amount
        room[receivers[0]] -= amount
        tier_stack[-1][1] -= amount
        if not tier_stack[-1][1] > 0:
            tier_stack.pop()
            best_tier[senders[-1]] = tier_stack[-1][0] if tier_stack else -np.inf
    return flow


def _best_path(
    best_tier: np.ndarray,
    gain: np.ndarray,
    flow: np.ndarray,
    room: np.ndarray,
    tolerance: float,
) -> tuple[list[int], list[int]] | None:
    """Find the best augmenting path with Bellman-Ford; return its senders and receivers in reverse order, or None."""
    reverse_gain = np.where(flow > 0, -gain, -np.inf)
    sender_gain = best_tier.copy()
    receiver_gain = np.full(len(room), -np.inf)
    prev_receiver = np.full(len(sender_gain), -1)
    prev_sender = np.full(len(room), -1)

    def relax(
        best: np.ndarray, predecessors: np.ndarray, candidates: np.ndarray
    ) -> bool:
        best_candidate = candidates.max(axis=1)
        is_better = best_candidate > best + tolerance
        if improved := is_better.any():
            best[is_better], predecessors[is_better] = (
                best_candidate[is_better],
                candidates.argmax(axis=1)[is_better],
            )
        return improved

    while relax(receiver_gain, prev_sender, gain.T + sender_gain) and relax(
        sender_gain, prev_receiver, reverse_gain + receiver_gain
    ):
        pass
    path_gain = np.where(room > 0, receiver_gain, -np.inf)
    receiver = path_gain.argmax()
    if not path_gain[receiver] > tolerance:
        return None
    senders, receivers = [], []
    while receiver >= 0:
        receivers.append(receiver)
        senders.append(prev_sender[receiver])
        receiver = prev_receiver[senders[-1]]
    return senders, receivers


def label_loops(keys: Sequence[str], flows: pa.Table) -> pa.Table:
    """Return the flows on a cycle, labeled with their strongly connected component's minimum branch and size."""
    group_ids = combine_codes(*(value_codes(flows[key]) for key in keys)).tolist()
    tails, heads = (
        list(zip(group_ids, flows[column].to_pylist()))
        for column in ("source_branch", "destination_branch")
    )
    component = _strongly_connected_components(tails, heads)
    is_circular = [
        component[tail] is component[head] for tail, head in zip(tails, heads)
    ]
    loops = [component[tail] for tail in compress(tails, is_circular)]
    min_branch = pa.array([loop[0][1] for loop in loops], flows["source_branch"].type)
    circular_flows = flows.filter(is_circular).append_column("loop_branch", min_branch)
    return circular_flows.append_column(
        "loop_size", pa.array(map(len, loops), pa.int64())
    )


def _strongly_connected_components(tails: Sequence, heads: Sequence) -> dict:
    """Map each node to its component using Kosaraju's algorithm. Members share the same sorted list object."""
    unexplored = defaultdict(list)
    predecessors = defaultdict(list)
    for tail, head in zip(tails, heads):
        unexplored[tail].append(head)
        predecessors[head].append(tail)
    seen, postorder = set(), []
    for start in tails:
        path = [] if start in seen else [start]
        while path:
            seen.add(path[-1])
            if not unexplored[path[-1]]:
                postorder.append(path.pop())
            elif (head := unexplored[path[-1]].pop()) not in seen:
                path.append(head)
    component = {}
    for root in reversed(postorder):
        members, stack = [], [root]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = members
                members.append(node)
                stack.extend(predecessors[node])
        members.sort()
    return component
