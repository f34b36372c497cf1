"""Daily ledger of the stock in transit to each branch."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.calendar import utc_date
from lotflow.functions.columns import with_columns, agg_each, named_columns, union_all
from lotflow.functions.parsing import is_finite
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import EXTRACT_DATE, load

_FLOW_COLUMNS = ["shipped_qty", "received_qty", "lost_qty"]
_BALANCE_COLUMNS = ["transit_orders", "transit_qty", "transit_value"]


def build_transit_ledger(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the shipped, received, lost and in-transit quantities per receiver and UTC day of a period.

    A shipment is a shipped order with a finite, positive quantity, unless `delivered_at` precedes
    `shipped_at`. A null or non-finite delivered quantity defaults to the ordered quantity, and a null or
    non-finite cost to zero. Every branch with a shipment gets a row per day, including days with no activity.

    Shipments are pre-aggregated by branch, ship date and arrival date, so later work is bounded by the date
    range. Balances sum the open shipments instead of netting flows, so rounding errors do not accumulate.
    """
    if last_day < first_day:
        raise ValueError("the period ends before it starts")
    shipment_totals = materialize(
        _group_shipments_by_dates(
            orders, first_day - timedelta(1), last_day + timedelta(1)
        )
    )
    # For each ship date, the in-transit balance between two consecutive arrivals is the sum of all later arrivals.
    window_spec = (
        "OVER (PARTITION BY destination_branch, left_on ORDER BY arrived_on DESC)"
    )
    balance_intervals = with_columns(
        shipment_totals,
        since=f"coalesce(lead(arrived_on) {window_spec}, left_on)",
        oldest_shipped_on=f"min(oldest_shipped_on) {window_spec}",
        **{name: f"sum({name}) {window_spec}" for name in _BALANCE_COLUMNS},
    ).filter("since < arrived_on")

    def select_entries(df: DataFrame, date_expr: str, *metrics: str) -> DataFrame:
        return df.selectExpr(
            "destination_branch", f"{date_expr} AS ledger_date", *metrics
        )

    date_bounds = f"DATE '{first_day}', DATE '{last_day}'"
    ledger_entries = union_all(
        [
            select_entries(
                shipment_totals.select("destination_branch").distinct(),
                f"explode(sequence({date_bounds}))",
            ),
            select_entries(shipment_totals, "left_on", "transit_qty AS shipped_qty"),
            select_entries(shipment_totals, "arrived_on", "received_qty", "lost_qty"),
            select_entries(
                balance_intervals,
                "explode(sequence(since, arrived_on - 1))",
                *_BALANCE_COLUMNS,
                "oldest_shipped_on",
            ),
        ]
    ).filter(f"ledger_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
    sum_exprs = named_columns(
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in _FLOW_COLUMNS + _BALANCE_COLUMNS
        }
    )
    return ledger_entries.groupBy("destination_branch", "ledger_date").agg(
        *sum_exprs, *agg_each("min", "oldest_shipped_on")
    )


def _group_shipments_by_dates(
    orders: DataFrame, min_date: date, max_date: date
) -> DataFrame:
    """Aggregate shipments by receiver, `left_on` and `arrived_on`, clamping both dates to [`min_date`, `max_date`]."""
    is_shipment = f"shipped_at <= coalesce(delivered_at, shipped_at) AND ordered_qty > 0 AND {is_finite('ordered_qty')}"
    ship_date_expr, arrival_date_expr = (
        f"greatest(least({utc_date(timestamp_column)}, DATE '{max_date}'), DATE '{min_date}')"
        for timestamp_column in ("shipped_at", "delivered_at")
    )
    received_qty_expr = f"IF({is_finite('delivered_qty')}, delivered_qty, ordered_qty)"
    agg_exprs = named_columns(
        transit_orders="count(*)",
        transit_qty="sum(ordered_qty)",
        transit_value=f"sum(ordered_qty * IF({is_finite('unit_cost_pmar_amount')}, unit_cost_pmar_amount, 0))",
        received_qty=f"sum({received_qty_expr})",
        lost_qty=f"sum(ordered_qty - {received_qty_expr})",
        oldest_shipped_on=f"min({utc_date('shipped_at')})",
    )
    date_columns = named_columns(left_on=ship_date_expr, arrived_on=arrival_date_expr)
    return (
        orders.filter(is_shipment)
        .groupBy("destination_branch", *date_columns)
        .agg(*agg_exprs)
    )


def stock_in_transit_ledger(
    spark: SparkSession,
    data_dir: str,
    first_day: date = EXTRACT_DATE - timedelta(weeks=52),
    last_day: date = EXTRACT_DATE - timedelta(days=1),
) -> DataFrame:
    """Report the daily quantity and value in transit to each branch, along with transit losses."""
    return build_transit_ledger(
        load(spark, data_dir, "transfer_orders"), first_day, last_day
    )
