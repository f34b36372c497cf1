"""Demand history and point-in-time demand lookups for receiving branches."""

from pyspark.sql import DataFrame, SparkSession

from lotflow.functions.columns import with_columns, named_columns, union_all
from lotflow.incremental.changes import split_into_batches, get_latest_per_key
from lotflow.operators.candidates import prepare_needs
from lotflow.operators.fan_out import fan_out_join
from lotflow.operators.groups import Groups
from lotflow.operators.scans import last_before, scan
from lotflow.schema import DEMAND_VALUE_COLUMNS, ITEM_KEY, POSITION_KEY
from lotflow.sources.keyed_table import KeyedTable
from lotflow.sources.scratch import materialize, new_scratch_path
from lotflow.sources.tables import load

_VERSION_KEY = [*POSITION_KEY, "valid_from"]
_STATE = f"struct(is_deleted, {', '.join(DEMAND_VALUE_COLUMNS)})"


class DemandHistory:
    """SCD Type 2 history of each position's score and capacity, stored in `folder`.

    Changes that don't open a version are stored too, because they may open one once an earlier change arrives late.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, _VERSION_KEY)

    def merge(self, version: int, changes: DataFrame) -> None:
        """Merge a batch of changes, writing only new rows and rows corrected by a late-arriving change."""
        incoming = prepare_needs(changes.dropna(subset=POSITION_KEY)).selectExpr(
            *POSITION_KEY,
            "changed_at AS valid_from",
            "change_id",
            "change_type = 'delete' AS is_deleted",
            *DEMAND_VALUE_COLUMNS,
            "boolean(NULL) AS opens_version",
            "timestamp(NULL) AS valid_to",
        )
        combined = self.table.together_with(incoming, POSITION_KEY, before=version)
        deduplicated = materialize(
            get_latest_per_key(combined, _VERSION_KEY, ["change_id", "opens_version"])
        )
        with_prev_state = scan(
            Groups.of(deduplicated, POSITION_KEY),
            ["valid_from"],
            state_before=last_before(_STATE),
        )
        state_changed = f"NOT ({_STATE} <=> state_before)"
        with_next_change = scan(
            with_prev_state,
            ["valid_from desc"],
            next_change=last_before(f"IF({state_changed}, valid_from, NULL)"),
        )
        flagged = with_columns(
            with_next_change.rows(), opens=f"{state_changed} AND NOT is_deleted"
        )
        upserts = flagged.filter(
            "NOT (opens <=> opens_version AND next_change <=> valid_to)"
        )
        upserts = with_columns(upserts, opens_version="opens", valid_to="next_change")
        self.table.write(version, upserts.selectExpr(*incoming.columns))

    def versions(self) -> DataFrame:
        """Return one row per version, valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""
        version_rows = self.table.read().filter("opens_version")
        return version_rows.selectExpr(
            *_VERSION_KEY,
            "valid_to",
            "valid_to IS NULL AS is_current",
            "change_id",
            *DEMAND_VALUE_COLUMNS,
        )


def join_demand_as_of(
    supply_changes: DataFrame, demand_changes: DataFrame, demand: DataFrame
) -> DataFrame:
    """For each lot upsert, aggregate other branches' demand for its item as of the change timestamp.

    Each upsert generates one probe row per other branch that ever lists the item. Probes are sorted
    together with that branch's demand changes, and take the most recent preceding demand value.
    """
    initial_demand = (
        prepare_needs(demand)
        .groupBy(*POSITION_KEY)
        .agg(*named_columns(need="max(max_available_to_receive)"))
    )
    demand_updates = prepare_needs(demand_changes).selectExpr(
        *POSITION_KEY,
        "changed_at",
        "change_id",
        "IF(change_type = 'delete', 0D, max_available_to_receive) AS need",
    )
    demand_events = materialize(
        with_columns(
            union_all([demand_updates, initial_demand]), need="greatest(need, 0D)"
        ).dropna(subset=POSITION_KEY)
    )

    upserts = supply_changes.filter("change_type <> 'delete'").dropna(
        subset=POSITION_KEY
    )
    upserts = materialize(
        upserts.selectExpr(
            *ITEM_KEY, "branch_code AS own_branch", "changed_at", "change_id"
        ).distinct()
    )
    probes = fan_out_join(
        upserts, demand_events.selectExpr(*POSITION_KEY).distinct(), ITEM_KEY
    ).rows()
    timeline = union_all(
        [demand_events, probes.filter("own_branch <> branch_code").drop("own_branch")]
    )
    timeline = with_columns(
        timeline, is_dated="changed_at IS NOT NULL", is_look="need IS NULL"
    )
    order = ["is_dated", "changed_at", "is_look", "change_id"]
    open_demand = (
        scan(Groups.of(timeline, POSITION_KEY), order, asked=last_before("need"))
        .rows()
        .filter("is_look AND asked > 0")
    )
    totals = open_demand.groupBy("change_id").agg(
        *named_columns(
            open_need_qty="sum(asked)",
            needing_branches="count(*)",
            top_branch="min_by(branch_code, struct(-asked, branch_code))",
        )
    )
    return upserts.select("change_id").join(totals, "change_id", "left").fillna(0)


def demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each receiver's score and capacity for auditing past plans."""
    history = DemandHistory(spark, new_scratch_path(spark, "demand-history"))
    for version, changes in enumerate(
        split_into_batches(load(spark, data_dir, "demand_changes"))
    ):
        history.merge(version, changes)
    return history.versions()


def need_at_lot_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lot upsert, report other branches' demand for its item at the time of the change."""
    return join_demand_as_of(
        *(
            load(spark, data_dir, name)
            for name in ("supply_changes", "demand_changes", "branch_demand")
        )
    )
