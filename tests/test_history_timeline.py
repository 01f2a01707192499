"""Compare history from a horizon-offset window over visits with history from separate prediction rows."""

from datetime import datetime, timedelta

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_appointment, write_inputs
from visitcast.features.history import OUTCOME_FEATURES, with_history
from visitcast.features.visits import explode_horizons, materialize_visits
from visitcast.operators.slices import Slices
from visitcast.sources.tables import read_table


@pytest.mark.parametrize(("horizons", "rows_per_visit"), [([7, 3], 1), ([0], 2)])
def test_history_reuses_visit_rows_unless_horizon_is_zero(
    spark, tmp_path, as_if_huge, monkeypatch, horizons, rows_per_visit
):
    timestamps = [
        datetime(1969, 12, 20) + timedelta(days=day, microseconds=micros)
        for day in range(30)
        for micros in (0, 0, 1)
    ]
    records = [
        make_appointment(i, ts, "No" if i % 4 else "Yes")
        for i, ts in enumerate(timestamps)
    ]
    raw_df = read_table(
        spark, write_inputs(tmp_path, appointments=records), "appointments"
    )
    df = explode_horizons(materialize_visits(raw_df), horizons)
    timelines = []
    original_cut = Slices.cut
    monkeypatch.setattr(
        Slices,
        "cut",
        lambda timeline, *args: timelines.append(timeline)
        or original_cut(timeline, *args),
    )
    actual, expected = (
        with_history(df, OUTCOME_FEATURES, history_df).toArrow()
        for history_df in (df, df.select("*"))
    )
    assert_same_rows(actual, expected)
    assert timelines[0].count() == rows_per_visit * len(records) * len(horizons)
