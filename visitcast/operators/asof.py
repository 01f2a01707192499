"""As-of join: match each row to the latest record for its key at or before the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.formulas import derive_columns
from visitcast.operators.slices import Slices, running_maxima


def join_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Add the ``right_id`` of the latest right row at or before ``left_time``, breaking ties by highest ID.

    Both sides are unioned into one timeline per key and split into slices, so each left row has at most
    one match and hot keys are spread across tasks. Null keys never match. Both inputs must be materialized.
    """
    valid_right_df = right_df.dropna(subset=[right_time]).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in on)
    )
    right_events_df = valid_right_df.select(
        *on,
        F.col(right_time).alias("_moment"),
        F.lit(False).alias("_is_row"),
        F.col(right_id).alias("_id"),
        F.struct(right_time, right_id).alias("_entry"),
    )
    left_events_df = derive_columns(
        left_df, {"_moment": left_time, "_is_row": "true", "_id": left_id}
    )
    timeline_df = left_events_df.unionByName(right_events_df, allowMissingColumns=True)
    latest_df = Slices.cut(timeline_df, on, ["_moment", "_is_row", "_id"]).running(
        running_maxima(_newest="_entry")
    )
    return latest_df.filter("_is_row").select(*left_df.columns, f"_newest.{right_id}")
