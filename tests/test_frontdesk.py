from datetime import date

from tests.made_up import write_inputs
from visitcast.frontdesk.entries import entries_with_valid_slot
from visitcast.frontdesk.grids import week_grid
from visitcast.plans import frontdesk
from visitcast.sources.tables import read_table


def make_entries(*times):
    defaults = {
        "clinic_id": 1,
        "doctor_name": "Dr. Test",
        "visit_type": "general",
        "booking_status": "pending",
    }
    return [
        {
            "appointment_id": appointment_id,
            "date_text": "2024-03-18",
            "time_text": time,
            **defaults,
        }
        for appointment_id, time in enumerate(times, start=1)
    ]


def test_week_grid_supports_sunday_start_and_all_hours(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, calendar_entries=make_entries("09:30", "9:05", "9:30", "23:59")
    )
    grid_df = week_grid(
        entries_with_valid_slot(read_table(spark, data_dir, "calendar_entries")),
        (0, 23),
        sunday_first=True,
    )
    cells = grid_df.collect()
    assert len(cells) == 7 * 24 and {cell.week_start for cell in cells} == {
        date(2024, 3, 17)
    }
    occupied = {
        (cell.day_name, cell.slot_label): cell.appointment_ids
        for cell in cells
        if cell.entry_count
    }
    assert occupied == {("Mon", "09:00"): [2, 1, 3], ("Mon", "23:00"): [4]}


def test_quarantines_entries_with_unparseable_time(spark, tmp_path):
    data_dir = write_inputs(tmp_path, calendar_entries=make_entries("9:30", "noon"))
    frontdesk.calendar_entries_load(spark, data_dir, tmp_path / "out")
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("entries", "quarantine")
    )
    assert valid_df.select(
        "appointment_id", "slot_hour", "slot_minute", "faults"
    ).collect() == [(1, 9, 30, [])]
    assert quarantined_df.select("appointment_id", "time_text", "faults").collect() == [
        (2, "noon", ["time"])
    ]
