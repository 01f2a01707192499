"""Dense calendar grids of schedule entries, including empty cells.

Entries are aggregated per cell first. Empty cells are then generated from each clinic's own weeks,
which avoids a cross join with a table of all dates or hours.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.functions.times import clock_label, week_start

WEEK_VIEW_HOURS = (8, 17)
WORKING_HOURS = (9, 17)
WORKING_DAYS = 5

_DAY_NAMES = "array('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')"
_COUNTS = {"entry_count": "count(*)", "confirmed_count": "count_if(is_confirmed)"}
_COLOUR_COUNTS = {
    "entry_count": "count(*)",
    "general_count": "count_if(category NOT IN ('yellow', 'cardiology'))",
    "yellow_count": "count_if(category = 'yellow')",
    "cardiology_count": "count_if(category = 'cardiology')",
}


def week_grid(
    entries_df: DataFrame,
    hours: tuple[int, int] = WEEK_VIEW_HOURS,
    sunday_first: bool = False,
) -> DataFrame:
    """Build a day-by-hour grid per clinic and week, with each cell's appointment IDs in time order."""
    first_hour, last_hour = hours
    cell_keys = ["clinic_id", "slot_date", "slot_hour"]
    slot_entries_df = entries_df.withColumnRenamed("entry_date", "slot_date")
    sorted_ids_expr = (
        "sort_array(collect_list((slot_minute, appointment_id))).appointment_id"
    )
    occupied_df = (
        slot_entries_df.filter(f"slot_hour BETWEEN {first_hour} AND {last_hour}")
        .groupBy(*cell_keys)
        .agg(*aliased_columns({**_COUNTS, "appointment_ids": sorted_ids_expr}))
    )
    grid_df = derive_columns(
        slot_entries_df.select(
            "clinic_id",
            *aliased_columns({"week_start": week_start("slot_date", sunday_first)}),
        ).distinct(),
        {"slot_date": "explode(sequence(week_start, week_start + 6))"},
        {"slot_hour": f"explode(sequence({first_hour}, {last_hour}))"},
    )
    return grid_df.join(occupied_df, cell_keys, "left").selectExpr(
        "clinic_id",
        "week_start",
        "slot_date",
        f"{_short_day_name('slot_date')} AS day_name",
        "slot_hour",
        "lpad(string(slot_hour), 2, '0') || ':00' AS slot_label",
        *_coalesce_to_zero(_COUNTS),
        "coalesce(appointment_ids, array()) AS appointment_ids",
    )


def day_summary(entries_df: DataFrame, today: date) -> DataFrame:
    """Return daily counts and first and last entry times per clinic, in full weeks starting on Sunday."""
    time_range_aggs = {
        "first_minute": "min(minute_of_day)",
        "last_minute": "max(minute_of_day)",
    }
    daily_df = derive_columns(
        entries_df.groupBy("clinic_id", "entry_date").agg(
            *aliased_columns({**_COUNTS, **time_range_aggs})
        ),
        {
            "week_start": week_start("entry_date", sunday_first=True),
            "cell": "dayofweek(entry_date) - 1",
        },
    )
    weekly_df = _pack_cells(
        daily_df, ["clinic_id", "week_start"], [*_COUNTS, *time_range_aggs]
    )
    return derive_columns(
        _explode_cells(weekly_df, 7), {"entry_date": "week_start + cell"}
    ).selectExpr(
        "clinic_id",
        "week_start",
        "entry_date",
        f"{_short_day_name('entry_date')} AS day_name",
        "day(entry_date) AS day_number",
        f"entry_date = DATE '{today}' AS is_today",
        *_coalesce_to_zero(_COUNTS),
        f"{clock_label('first_minute')} AS first_time",
        f"{clock_label('last_minute')} AS last_time",
    )


def weekday_grid(
    entries_df: DataFrame, clinics_df: DataFrame, hours: tuple[int, int] = WORKING_HOURS
) -> DataFrame:
    """Build a working-week grid for every clinic, counting entries across all dates by weekday, hour and colour."""
    first_hour, last_hour = hours
    hours_per_day = last_hour - first_hour + 1
    cells_df = (
        entries_df.filter(
            f"weekday(entry_date) < {WORKING_DAYS} AND slot_hour BETWEEN {first_hour} AND {last_hour}"
        )
        .groupBy(
            "clinic_id",
            F.expr(
                f"weekday(entry_date) * {hours_per_day} + slot_hour - {first_hour} AS cell"
            ),
        )
        .agg(*aliased_columns(_COLOUR_COUNTS))
    )
    weekly_df = clinics_df.select("clinic_id").join(
        _pack_cells(cells_df, ["clinic_id"], _COLOUR_COUNTS), "clinic_id", "left"
    )
    position_exprs = {
        "day_index": f"int(cell div {hours_per_day})",
        "slot_hour": f"cell % {hours_per_day} + {first_hour}",
    }
    return derive_columns(
        _explode_cells(weekly_df, WORKING_DAYS * hours_per_day), position_exprs
    ).selectExpr(
        "clinic_id",
        "day_index",
        f"{_DAY_NAMES}[day_index] AS day_name",
        "slot_hour",
        "string(slot_hour) || ':00' AS slot_label",
        *_coalesce_to_zero(_COLOUR_COUNTS),
    )


def _pack_cells(
    cells_df: DataFrame, group_cols: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per grid with a map of its ``occupied`` cells (a few dozen at most)."""
    map_entry = F.struct("cell", F.struct(*metric_cols))
    return cells_df.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("occupied")
    )


def _explode_cells(grids_df: DataFrame, cell_count: int) -> DataFrame:
    """Explode each packed grid into one row per cell, with null metrics for empty cells."""
    cells_df = derive_columns(
        grids_df,
        {"cell": f"explode(sequence(0, {cell_count - 1}))"},
        {"figures": "occupied[cell]"},
    )
    return cells_df.select("*", "figures.*")


def _short_day_name(date_expr: str) -> str:
    return f"left({_DAY_NAMES}[weekday({date_expr})], 3)"


def _coalesce_to_zero(count_cols: Sequence[str]) -> list[str]:
    return [f"coalesce({name}, 0) AS {name}" for name in count_cols]
