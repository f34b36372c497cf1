"""Weekly inventory simulation for each item, with transfers every Monday."""

from collections import defaultdict

import pyarrow as pa

from lotflow.kernels.batches import group_slices
from lotflow.schema import ITEM_KEY, POSITION_KEY

RESULT_COLUMNS = [
    "used_qty",
    "sent_qty",
    "received_qty",
    "lost_qty",
    "lost_without_qty",
    "closing_qty",
]


def replay_items(weeks: int, rows: pa.Table) -> pa.Table:
    """Simulate each item and return `RESULT_COLUMNS`. `rows` must hold all of an item's positions, sorted by branch."""
    positions = rows.to_pylist(maps_as_pydicts="strict")
    for item_slice in group_slices(rows, ITEM_KEY):
        _simulate_weeks(positions[item_slice], weeks)
    results = {
        name: pa.array([position[name] for position in positions], pa.float64())
        for name in RESULT_COLUMNS
    }
    return pa.table({name: rows[name] for name in POSITION_KEY} | results)


def _simulate_weeks(positions: list[dict], weeks: int) -> None:
    usage_by_week = defaultdict(list)
    for position in positions:
        position.update(
            dict.fromkeys(RESULT_COLUMNS, 0.0), closing_qty=position["stock"]
        )
        for week, units in (position["usage"] or {}).items():
            usage_by_week[week].append((position, units))
    for week in range(weeks):
        # Transfers exhaust either supply or demand, so only new usage can trigger further transfers.
        if week == 0 or usage_by_week[week - 1]:
            _apply_transfers(positions, week)
        for position, units in usage_by_week[week]:
            fulfilled_qty = min(units, position["closing_qty"])
            position["closing_qty"] -= fulfilled_qty
            position["used_qty"] += units
            position["lost_qty"] += units - fulfilled_qty
            position["lost_without_qty"] = max(
                0.0, position["used_qty"] - position["stock"]
            )


def _apply_transfers(positions: list[dict], week: int) -> None:
    supply = {
        i: units
        for i, position in enumerate(positions)
        if (units := position["closing_qty"] - position["kept"]) > 0
    }
    demand = {
        i: units
        for i, position in enumerate(positions)
        if (units := position["target"] - position["closing_qty"]) > 0
    }

    def priority_key(sender: int, receiver: int) -> tuple[float, float, int, int]:
        source = positions[sender]
        destination = positions[receiver]
        lane_weeks = (source["lanes"] or {}).get(destination["branch_code"])
        lane_bonus = bool(lane_weeks) and lane_weeks[week] == "1"
        return (
            -source["supply_score"],
            -(destination["demand_score"] + lane_bonus),
            sender,
            receiver,
        )

    for *_, sender, receiver in sorted(
        priority_key(sender, receiver) for sender in supply for receiver in demand
    ):
        if units := min(supply[sender], demand[receiver]):
            supply[sender] -= units
            demand[receiver] -= units
            positions[sender]["sent_qty"] += units
            positions[sender]["closing_qty"] -= units
            positions[receiver]["received_qty"] += units
            positions[receiver]["closing_qty"] += units
