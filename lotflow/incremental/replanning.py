"""Update a stored plan incrementally. Items are independent, so only changed items are replanned."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.incremental.changes import MergedExtract
from lotflow.operators.joins import join_summary
from lotflow.plans.standard import compute_guarded_moves
from lotflow.schema import ITEM_KEY, MOVE_KEY, MOVE_QTY, QTY_TOLERANCE
from lotflow.session import run_concurrently
from lotflow.sources.extracts import Extracts, load_extracts
from lotflow.sources.keyed_table import KeyedTable
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.tables import EXTRACT_DATE, load


class LivePlan:
    """The guarded plan for a run date, stored in `folder` with its supply and demand inputs."""

    def __init__(self, folder: str, lanes: DataFrame, run_date: date):
        self.spark = lanes.sparkSession
        self.lanes = lanes
        self.run_date = run_date
        self.supply = MergedExtract.of_supply(self.spark, f"{folder}/supply")
        self.demand = MergedExtract.of_demand(self.spark, f"{folder}/demand")
        self.moves = KeyedTable(self.spark, f"{folder}/moves", ITEM_KEY)

    def start(self, supply: DataFrame, demand: DataFrame) -> None:
        """Write the extracts and their initial plan as version 0."""
        run_concurrently(
            self.spark,
            lambda: self.supply.start(supply),
            lambda: self.demand.start(demand),
            lambda: self.moves.write(0, self._plan(supply, demand)),
        )

    def apply(
        self, version: int, supply_changes: DataFrame, demand_changes: DataFrame
    ) -> None:
        """Merge a batch of changes, and replace the moves of the affected items.

        After a partial failure, retrying with the same version and changes completes the update.
        """
        applied_changes = run_concurrently(
            self.spark,
            lambda: self.supply.merge(version, supply_changes),
            lambda: self.demand.merge(version, demand_changes),
        )
        # Materialize because several steps read this, and so Spark can use its size to decide whether to broadcast it.
        changed_items = materialize(
            union_all(df.selectExpr(*ITEM_KEY) for df in applied_changes)
            .dropna()
            .distinct()
        )
        if changed_items.isEmpty():
            return
        supply, demand = run_concurrently(
            self.spark,
            lambda: materialize(self.supply.rows(only=changed_items)),
            lambda: materialize(self.demand.rows(only=changed_items)),
        )
        self.moves.write(version, self._plan(supply, demand), cleared=changed_items)

    def current(self) -> DataFrame:
        """Return the stored moves with `plan_as_of`, the timestamp of each item's latest change, if any."""
        change_times = union_all(
            extract.table.read().selectExpr(*ITEM_KEY, "changed_at")
            for extract in (self.supply, self.demand)
        )
        latest = (
            change_times.filter("changed_at IS NOT NULL")
            .groupBy(*ITEM_KEY)
            .agg(*named_columns(plan_as_of="max(changed_at)"))
        )
        return join_summary(self.moves.read(), latest, ITEM_KEY, "left")

    def _plan(self, supply: DataFrame, demand: DataFrame) -> DataFrame:
        return compute_guarded_moves(
            Extracts(supply, demand, self.lanes), self.run_date
        )


def compare_plans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the moves that were added, dropped, increased or decreased between two guarded plans."""
    old = old.selectExpr(*MOVE_KEY, f"{MOVE_QTY} AS was")
    new = new.selectExpr(*MOVE_KEY, f"{MOVE_QTY} AS becomes")
    return (
        old.join(new, MOVE_KEY, "full")
        .selectExpr(
            *MOVE_KEY,
            "coalesce(was, 0) AS old_qty",
            "coalesce(becomes, 0) AS new_qty",
            "new_qty - old_qty AS delta_qty",
            """CASE WHEN was IS NULL THEN 'added' WHEN becomes IS NULL THEN 'dropped'
                WHEN becomes > was THEN 'increased' ELSE 'decreased' END AS change_kind""",
        )
        .filter(f"abs(delta_qty) > {QTY_TOLERANCE}")
    )


def create_live_plan(spark: SparkSession, data_dir: str, run_date: date) -> LivePlan:
    """Create and initialize a `LivePlan` from the extracts in `data_dir`."""
    supply, demand, lanes = load_extracts(spark, data_dir)
    plan = LivePlan(new_scratch_path(spark, "live-plan"), lanes, run_date)
    plan.start(supply, demand)
    return plan


def _load_changes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "supply_changes"), load(
        spark, data_dir, "demand_changes"
    )


def replan_changed_items(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Update the stored plan with supply and demand changes, and flag the replanned items.

    The changes are then replayed, which is a no-op.
    """
    plan = create_live_plan(spark, data_dir, run_date)
    changes = _load_changes(spark, data_dir)
    for version in (1, 2):
        plan.apply(version, *changes)
    return with_columns(plan.current(), replanned="plan_as_of IS NOT NULL").drop(
        "plan_as_of"
    )


def plan_diff(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Report to the warehouses which moves were added, dropped or resized by changes since the extracts."""
    plan = create_live_plan(spark, data_dir, run_date)
    plan.apply(1, *_load_changes(spark, data_dir))
    return compare_plans(plan.moves.read(before=1), plan.moves.read())
