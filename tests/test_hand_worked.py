"""Tests for jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.made_up import make_appointment, write_inputs
from visitcast.plans import frontdesk, history, splits, weather


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns sorted rows with doubles rounded."""

    def run_job(job, **tables):
        rows = job(spark, write_inputs(tmp_path, **tables)).collect()
        return sorted(
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    return run_job


def make_scores(*pairs, day=4, horizon=7, first_id=1):
    common_fields = {"horizon": horizon, "scored_ts": datetime(2024, 3, day)}
    return [
        {
            "appointment_id": appointment_id,
            "probability": probability,
            "outcome": outcome,
            **common_fields,
        }
        for appointment_id, (probability, outcome) in enumerate(pairs, first_id)
    ]


def entry(appointment_id, day="2024-03-18", time="9:00", **more):
    return {
        "appointment_id": appointment_id,
        "clinic_id": 1,
        "date_text": day,
        "time_text": time,
        **more,
    }


FOUR_SCORES = make_scores((0.9, 1), (0.5, 0), (0.4, 1), (0.1, 0))


def test_first_training_fold_includes_remainder_rows(run):
    visits = [
        make_appointment(day, datetime(2024, 1, day), "No" if day % 3 else "Yes", 2)
        for day in range(1, 18)
    ]
    assert [row[:8] for row in run(splits.expanding_folds, appointments=visits)] == [
        (1, 1, 3, 2, 1, 0, 4, 5),
        (1, 2, 5, 2, 1, 1, 6, 7),
        (1, 3, 7, 2, 2, 1, 8, 9),
        (1, 4, 9, 2, 3, 0, 10, 11),
        (1, 5, 11, 2, 3, 1, 12, 13),
    ]


def test_habit_scores_after_two_monday_morning_appointments(run):
    outcomes = {1: "Yes", 8: "No", 20: "No"}
    visits = [
        make_appointment(day, datetime(2024, 1, day, 9), outcome)
        for day, outcome in outcomes.items()
    ]
    assert run(history.habit_scores, appointments=visits)[-1] == (
        7,
        20,
        2 * 2 * 2,
        0.5,
        0.5 + 0.5,
        0.5,
    )


def test_assigns_highest_risk_slots_to_highest_acuity_patients(run):
    acuity = {11: 3.0, 12: 9.0, 13: float("inf")}
    tables = {
        "calendar_entries": [*map(entry, (1, 2, 3, 4)), entry(5, day="2024-03-17")],
        "logged_scores": make_scores(
            (0.3, None), (0.8, None), (0.8, None), (0.29, None), (0.99, None)
        ),
        "patients": [
            {"patient_id": patient_id, "clinic_id": 1, "acuity_score": score}
            for patient_id, score in acuity.items()
        ],
    }
    assert run(frontdesk.split_slot_assignment, **tables) == [
        (1, 1, date(2024, 3, 18), 0.3, 3, None, None),
        (2, 1, date(2024, 3, 18), 0.8, 1, 12, 9),
        (3, 1, date(2024, 3, 18), 0.8, 2, 11, 3),
    ]


def test_day_summary_starts_week_on_sunday_and_uses_12_hour_format(run):
    entries = [
        entry(1, time="12:00", booking_status="confirmed"),
        entry(2, time="0:15"),
        entry(3, time="noon"),
    ]
    days = run(frontdesk.calendar_day_summary, calendar_entries=entries)
    assert [day[3] for day in days] == ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
    assert days[:2] == [
        (1, date(2024, 3, 17), date(2024, 3, 17), "Sun", 17, False, 0, 0, None, None),
        (
            1,
            date(2024, 3, 17),
            date(2024, 3, 18),
            "Mon",
            18,
            True,
            2,
            1,
            "12:15 AM",
            "12:00 PM",
        ),
    ]


def test_requests_weather_only_for_days_without_successful_response(run):
    location = {"lat": 1.0, "lon": 2.0}
    ts_by_day = {day: datetime(2024, 3, day, 9) for day in (17, 18, 19)}
    responses = [
        {
            "response_id": day,
            "target_ts": ts_by_day[day],
            "http_status": status,
            "body_text": "{}",
            **location,
        }
        for day, status in [(18, 500), (18, 500), (19, 200)]
    ]
    visits = [
        make_appointment(1, ts_by_day[18]),
        make_appointment(2, datetime(2024, 3, 19, 8)),
    ]
    tables = {
        "appointments": visits,
        "clinics": [{"clinic_id": 1, **location}],
        "weather_responses": responses,
    }
    assert run(weather.weather_request_plan, **tables) == [
        (1, 2, date(2024, 3, 17), ts_by_day[17], "historical", 1, 0),
        (1, 2, date(2024, 3, 18), datetime(2024, 3, 18, 8), "forecast", 2, 1),
    ]
