"""Fair-share allocation of an item's stock among the receivers in its branch graph."""

import numpy as np
import pyarrow as pa

from lotflow.kernels.batches import group_slices, value_codes
from lotflow.schema import ITEM_KEY, ROUTE_KEY


def allocate_equal_shares(demand: np.ndarray, units: float) -> np.ndarray:
    """Split `units` into equal integer shares capped by demand; distribute the remainder in order, up to one each."""
    sorted_demand = np.sort(demand)
    share_cap = np.floor(
        np.max(
            (units - (np.cumsum(sorted_demand) - sorted_demand))
            / np.arange(len(demand), 0, -1)
        )
    )
    shares = np.minimum(demand, share_cap)
    max_extra = np.minimum(demand - shares, 1)
    return shares + np.clip(
        units - shares.sum() - (np.cumsum(max_extra) - max_extra), 0, max_extra
    )


def share_items(routes: pa.Table) -> pa.Table:
    """Compute each route's quantity and its receiver's `ration`, given all of each item's routes in priority order."""
    route_qty = routes["greedy_qty"].to_numpy().copy()
    receiver_shares = routes["need"].to_numpy().copy()
    for item_slice in group_slices(routes, ITEM_KEY):
        senders, receivers = (
            routes[column][item_slice].to_pylist() for column in ROUTE_KEY
        )
        # Receivers are encoded first, in order of appearance, so their codes follow priority order.
        receiver_codes, sender_codes = np.split(
            value_codes(pa.array(receivers + senders)), 2
        )
        stock, demand = np.zeros((2, max(receiver_codes.max(), sender_codes.max()) + 1))
        stock[sender_codes], demand[receiver_codes] = (
            routes["stock"][item_slice].to_numpy(),
            receiver_shares[item_slice],
        )
        stock = np.minimum(stock, demand.sum())
        if np.isfinite(stock.sum()):
            shares = allocate_equal_shares(
                np.minimum(demand, stock.sum() - stock), stock.sum()
            )
            receiver_shares[item_slice] = shares[receiver_codes]
            if not np.allclose(
                np.bincount(receiver_codes, route_qty[item_slice], len(shares)),
                shares,
                rtol=1e-12,
            ):
                route_qty[item_slice] = _fill_routes(
                    sender_codes, receiver_codes, stock, shares
                )
    columns = {"route_capacity": route_qty, "ration": receiver_shares}
    return pa.table(
        {name: routes[name] for name in (*ITEM_KEY, *ROUTE_KEY)} | columns
    ).filter(route_qty > 0)


def _fill_routes(
    sender_codes: np.ndarray,
    receiver_codes: np.ndarray,
    stock: np.ndarray,
    demand: np.ndarray,
) -> np.ndarray:
    """Fill routes in order. A branch cannot supply itself, so each route leaves enough stock for other branches."""
    amounts = np.zeros(len(sender_codes))
    for route, (sender, receiver) in enumerate(zip(sender_codes, receiver_codes)):
        if stock[sender] > 0 and demand[receiver] > 0:
            slack = stock.sum() - stock - demand
            slack[[sender, receiver]] = stock[sender], demand[receiver]
            amounts[route] = max(0, slack.min())
            stock[sender] -= amounts[route]
            demand[receiver] -= amounts[route]
    return amounts
