"""Clean the lane extract and find the lanes that are active on a given date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lotflow.functions.columns import named_columns
from lotflow.functions.parsing import cast_columns
from lotflow.operators.groups import Groups
from lotflow.operators.scans import max_before, scan, sum_before
from lotflow.schema import LANE_KEY, ROUTE_KEY

# Sentinel end for open-ended periods, in days since the epoch. Later than any real date.
_OPEN_END = 2**31 - 1


def clean_lanes(lanes: DataFrame, strict: bool = False) -> DataFrame:
    """Trim spaces, but not tabs, from both branch codes and parse both dates.

    An unparseable date becomes null, or fails the job if `strict` is set.
    """
    trimmed = lanes.selectExpr(
        *(f"trim({key}) AS {key}" for key in LANE_KEY),
        "effective_from",
        "effective_thru",
    )
    return cast_columns(
        trimmed, {"effective_from": "date", "effective_thru": "date"}, strict
    )


def drop_incomplete(
    lanes: DataFrame, required_columns: Sequence[str] = (*LANE_KEY, "effective_from")
) -> DataFrame:
    """Drop lanes with a null branch code or start date. Empty strings don't count as null."""
    return lanes.dropna(subset=list(required_columns))


def distinct_lanes(lanes: DataFrame) -> DataFrame:
    """Deduplicate lanes with the same branch codes and effective dates."""
    return lanes.distinct()


def active_on_expr(day: str) -> str:
    """Build a SQL predicate for periods covering `day`. The start is inclusive; the end is exclusive, or open if null."""
    return f"(effective_from <= {day} AND coalesce({day} < effective_thru, true))"


def filter_active_on(lanes: DataFrame, day: date | None = None) -> DataFrame:
    """Return the periods active on `day`, which defaults to today."""
    return lanes.filter(active_on_expr(f"DATE '{day or date.today()}'"))


def get_lane_periods(lanes: DataFrame, strict: bool = False) -> DataFrame:
    """Return the complete, deduplicated periods of a raw lane extract, with no date filter."""
    return distinct_lanes(drop_incomplete(clean_lanes(lanes, strict)))


def merge_periods(periods: DataFrame) -> DataFrame:
    """Merge each lane's overlapping or adjacent periods, and compute the gaps between them (gaps and islands)."""
    intervals = periods.selectExpr(
        *LANE_KEY,
        "unix_date(effective_from) AS first_day",
        f"coalesce(unix_date(effective_thru), {_OPEN_END}) AS end_day",
    ).filter("first_day < end_day")
    order = ["first_day", "end_day"]
    is_island_start = "coalesce(first_day > covered_until, true)"
    with_prior_end = scan(
        Groups.of(intervals, LANE_KEY), order, covered_until=max_before("end_day")
    )
    numbered = scan(
        with_prior_end, order, opened_before=sum_before(f"int({is_island_start})")
    ).rows()
    merged = numbered.groupBy(
        *LANE_KEY, *named_columns(stretch=f"opened_before + int({is_island_start})")
    ).agg(
        *named_columns(
            effective_from="date_from_unix_date(min(first_day))",
            effective_thru=f"date_from_unix_date(nullif(max(end_day), {_OPEN_END}))",
            period_count="count(*)",
            gap_days=f"max(IF({is_island_start}, first_day - covered_until, NULL))",
        )
    )
    return merged.drop("stretch")


def active_periods(
    lanes: DataFrame, day: date | None = None, strict: bool = False
) -> DataFrame:
    """Return the periods of a raw lane extract that are active on `day`. A branch pair may have several."""
    return filter_active_on(get_lane_periods(lanes, strict), day)


def count_active_periods(lanes: DataFrame, day: date | None = None) -> DataFrame:
    """Count the `periods` active on `day` per branch pair. The lane join produces that many rows per candidate."""
    return (
        active_periods(lanes, day)
        .groupBy(*LANE_KEY)
        .agg(*named_columns(periods="count(*)"))
    )


def active_pairs(
    lanes: DataFrame, day: date | None = None, strict: bool = False
) -> DataFrame:
    """Return the distinct directed branch pairs with an active lane on `day`."""
    return (
        filter_active_on(drop_incomplete(clean_lanes(lanes, strict)), day)
        .selectExpr(*LANE_KEY)
        .distinct()
    )


def rename_to_route_keys(lanes: DataFrame) -> DataFrame:
    """Rename the lane key columns to the route key columns, for joining lanes to moves."""
    return lanes.withColumnsRenamed(dict(zip(LANE_KEY, ROUTE_KEY)))
