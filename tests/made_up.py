"""Input tables for tests. All people, visits, files and responses are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from visitcast.sources.tables import TABLES, get_table_path

_COLUMN_PAIR_TYPE = pa.struct(
    [("source_column", pa.string()), ("target_column", pa.string())]
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_COORDINATES = [(-37.5, -120.25), (-36.0, -110.5), (0.0, 0.0)]
_START = datetime(2023, 10, 20)

# New York DST transitions: the first local time does not exist and the second is ambiguous.
_DST_EDGE_CASES = [datetime(2024, 3, 10, 2, 30), datetime(2023, 11, 5, 1, 30)]


def write_inputs(data_dir, **tables: list[dict]) -> str:
    """Write records to Parquet input tables, filling missing columns with null."""
    for name, records in tables.items():
        pq.write_table(
            to_arrow_table(name, records), get_table_path(str(data_dir), name)
        )
    return str(data_dir)


def to_arrow_table(name: str, records: list[dict]) -> pa.Table:
    fields = [
        (column, _ARROW_TYPES.get(dtype, pa.list_(_COLUMN_PAIR_TYPE)))
        for column, dtype in TABLES[name].items()
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_appointment(
    appointment_id: int, at: datetime, no_show="No", lead_days=10, **overrides
) -> dict:
    return {
        "appointment_id": appointment_id,
        "patient_id": 1,
        "clinic_id": 1,
        "gender": "F",
        "scheduled_ts": at - timedelta(days=lead_days),
        "appointment_ts": at,
        "age": 30,
        **dict.fromkeys(
            ["scholarship", "hypertension", "diabetes", "alcoholism", "handicap"], 0
        ),
        "sms_received": 0,
        "no_show": no_show,
        "received_ts": at,
        **overrides,
    }


def write_edge_case_tables(data_dir, seed: int = 7) -> str:
    """Write small tables with ties, boundary values, nulls, duplicates and a third of the rows on one hot key."""
    rng = random.Random(seed)
    clinics = [
        {"clinic_id": clinic_id, "lat": lat, "lon": lon}
        for clinic_id, (lat, lon) in enumerate(_COORDINATES)
    ]
    return write_inputs(
        data_dir,
        appointments=_add_duplicates(rng, _generate_appointments(rng)),
        clinics=[
            *clinics,
            {**clinics[0], "clinic_id": 3},
            {"clinic_id": 4, "lat": 1.0},
        ],
        patients=_generate_patients(rng),
        weather_responses=_add_duplicates(rng, _generate_responses(rng)),
        logged_scores=_add_duplicates(rng, _generate_scores(rng)),
        calendar_entries=_entries(rng),
        calendar_actions=_add_duplicates(rng, _generate_actions(rng)),
    )


def _add_duplicates(rng, records):
    records = (
        records
        + rng.sample(records, len(records) // 10)
        + [records[0]] * (len(records) // 3)
    )
    rng.shuffle(records)
    return records


def _skewed_key(rng, num_keys):
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _inject_nulls(rng, record, *non_nullable):
    return {
        name: value
        for name, value in record.items()
        if name in non_nullable or rng.random() > 0.03
    }


def _generate_appointments(rng):
    records, epsilon_days = [], 1 / 86_400_000_000
    for appointment_id in range(420):
        for version in range(rng.choice([1, 1, 1, 2, 3])):
            ts = _START + timedelta(
                days=rng.randrange(175), hours=rng.choice([0, 8, 10, 11, 12, 16, 19])
            )
            ts = rng.choice(
                [ts] * 8 + [ts + timedelta(microseconds=1), rng.choice(_DST_EDGE_CASES)]
            )
            record = make_appointment(
                appointment_id,
                ts,
                no_show=rng.choice(
                    ["No"] * 12 + ["Yes"] * 8 + [None, None, "yes", " No", ""]
                ),
                lead_days=rng.choice(
                    [
                        -1,
                        0,
                        0.5,
                        1,
                        1.5,
                        3,
                        5 - epsilon_days,
                        7,
                        7,
                        7.1,
                        7.1,
                        30,
                        200 * rng.random(),
                    ]
                ),
                patient_id=_skewed_key(rng, 70),
                clinic_id=_skewed_key(rng, 6),
                gender=rng.choice(["F", "F", "M", "M", "f", "M ", ""]),
                age=rng.choice(
                    [-1, 0, 11, 12, 17, 18, 20, 64, 65, 118, *rng.sample(range(99), 12)]
                ),
                handicap=rng.choice([0, 0, 0, 1, 4]),
                sms_received=rng.choice([0, 0, 1, 1, 2]),
                received_ts=_START
                + timedelta(days=rng.randrange(150), seconds=version),
                **{
                    name: rng.randrange(2)
                    for name in (
                        "scholarship",
                        "hypertension",
                        "diabetes",
                        "alcoholism",
                    )
                },
            )
            records.append(_inject_nulls(rng, record, "appointment_id", "received_ts"))
    return records


def _generate_patients(rng):
    scores = [None, math.nan, math.inf, -math.inf, 0.0, 5.0, 5.0, 10.0]
    return [
        _inject_nulls(
            rng,
            {
                "patient_id": patient_id,
                "clinic_id": _skewed_key(rng, 9),
                "patient_name": rng.choice(["Ana Test", " Bo Test ", "Łia Test"]),
                "acuity_score": rng.choice(
                    [*scores, 10 * rng.random(), 10 * rng.random()]
                ),
            },
            "patient_id",
        )
        for patient_id in range(120)
    ]


def _generate_scores(rng):
    records = []
    for appointment_id in range(-5, 260):
        for horizon in rng.sample([7, 5, 3, 1], 2):
            for day in rng.sample(range(0, 40, 4), rng.choice([1, 1, 2])):
                threshold = rng.randrange(100) / 99
                boundaries = [
                    threshold,
                    math.nextafter(threshold, -1),
                    math.nextafter(threshold, 2),
                    0.0,
                    -0.0,
                    1.0,
                    0.5,
                ]
                invalid_score = rng.choice([None, math.nan, math.inf, -0.1, 1.5])
                records.append(
                    {
                        "appointment_id": appointment_id,
                        "horizon": horizon,
                        "scored_ts": datetime(2024, 2, 5) + timedelta(days=day),
                        "probability": rng.choice(
                            [*boundaries, invalid_score, rng.random(), *[0.3] * 4]
                        ),
                        "outcome": rng.choice([0, 0, 0, 0, 1, 1, 1, None, -1]),
                    }
                )
    common_fields = {
        "horizon": 2,
        "scored_ts": datetime(2024, 2, 5),
        "probability": 0.4,
    }
    return records + [
        {"appointment_id": i, "outcome": outcome, **common_fields}
        for i, outcome in enumerate([0, 0, None])
    ]


def _generate_weather_entry(rng, epoch_seconds):
    conditions = [
        {
            "main": rng.choice(["Clear", "Rain", "Thunderstorm"]),
            "description": 'a "made-up"\nsky é',
        }
    ]
    field_options = {
        "dt": [epoch_seconds] * 40
        + [epoch_seconds + 0.5, None, str(epoch_seconds), ...],
        "temp": [19.99, 20, 25.0, 3e1, {"min": 20, "max": 40}, {"max": 9.5}, {}, ...]
        * 4
        + [None, "21", True, [1], {"min": None}, {"max": "9"}],
        "rain": [0, 0.0, -1, 2.5, 7.6, {"1h": 2.4}, {"3h": 9}, None, ...] * 4
        + ["0", False, [], {"1h": None}],
        "weather": [conditions] * 20
        + [
            [{}],
            [{"main": ""}],
            ...,
            [],
            None,
            ["x"],
            conditions[0],
            [{"main": None}],
            [{"main": 5}],
        ],
    }
    entry = {
        name: value
        for name, options in field_options.items()
        if (value := rng.choice(options)) is not ...
    }
    return rng.choice([entry] * 40 + [None, 5, [entry]])


def _generate_responses(rng):
    records = []
    for response_id in rng.sample(range(1000), 450):
        lat, lon = _COORDINATES[_skewed_key(rng, 3)]
        target_ts = _START + timedelta(
            days=rng.randrange(175), minutes=90 * rng.randrange(16)
        )
        midnight = int(target_ts.replace(hour=0, minute=0, tzinfo=UTC).timestamp())
        entries = [
            _generate_weather_entry(rng, midnight + 10_800 * step) for step in range(5)
        ]
        daily = {"daily": entries[:2]}
        edge_cases = [
            {"daily": []},
            {"daily": None, "list": entries},
            {**daily, "list": entries},
            {"list": []},
            {},
        ]
        body = rng.choice(
            [daily, {"list": entries}, {"list": entries[::-1]}] * 6
            + [*edge_cases, {"list": "x"}, [daily]]
        )
        text = json.dumps(body, indent=rng.choice([None, 1]))
        malformed = [
            text[:-1],
            text + " x",
            text + text,
            text + "]",
            f"{text},{text}",
            "<html>",
            "",
            "null",
            None,
        ]
        records.append(
            {
                "response_id": response_id,
                "lat": lat,
                "lon": lon,
                "target_ts": target_ts,
                "fetched_ts": _START + timedelta(days=rng.randrange(20, 150, 3)),
                "http_status": rng.choice([200] * 12 + [500, None]),
                "body_text": rng.choice(
                    [text] * 5 + [f" \n{text}\t", rng.choice(malformed)]
                ),
            }
        )
    return records


def _generate_entry_fields(rng):
    date_text = (
        (datetime(2024, 3, 9) + timedelta(days=rng.randrange(20))).date().isoformat()
    )
    invalid_dates = [
        "2024-02-30",
        "2024-3-18",
        " " + date_text,
        date_text + "\n",
        date_text + "T09",
        "0000-01-01",
        "",
        None,
    ]
    time_text = rng.choice(
        [
            "0:15",
            "7:59",
            "8:00",
            "9:30",
            "09:30",
            "9:05",
            "12:00",
            "17:59",
            "18:00",
            "23:59",
        ]
    )
    invalid_times = [
        "24:00",
        "9:60",
        "9:5",
        " 9:00",
        "9:00\n",
        "009:00",
        "noon",
        "٩:٣٠",
        "",
        None,
    ]
    return {
        "doctor_name": rng.choice(
            ["Dr. Test", "Dr. Test", "dr. test", "Dr. Émile", "😀", "ｚ", "", None]
        ),
        "patient_name": rng.choice(["Ana Test", "", None]),
        "date_text": rng.choice([date_text] * 6 + [rng.choice(invalid_dates)]),
        "time_text": rng.choice([time_text] * 6 + [rng.choice(invalid_times)]),
        "booking_status": rng.choice(
            ["confirmed", "confirmed", "pending", "Confirmed", "", None]
        ),
        "notes": rng.choice(
            [None, "", " \t", "one\u00a0word", "a\tb\r\nc\x0cd 😀", "word " * 3000]
        ),
    }


def _entries(rng):
    visit_types = [
        "general",
        "cardiology",
        "dentistry",
        "orthopedics",
        "yellow",
        "Yellow",
        " general",
        None,
    ]
    return [
        {
            "appointment_id": appointment_id,
            "clinic_id": _skewed_key(rng, 7),
            "visit_type": rng.choice(visit_types),
            "specialty": rng.choice(["Skin", "skin", None]),
            **_generate_entry_fields(rng),
        }
        for appointment_id in range(20, 300)
    ]


def _generate_actions(rng):
    action_kinds = ["edit", "reschedule", "call"] * 4 + ["split", "view", "CANCEL"]
    records = []
    for action_id in rng.sample(range(2000), 600):
        appointment_id = 20 + _skewed_key(rng, 300)
        records.append(
            {
                "action_id": action_id,
                "appointment_id": appointment_id,
                "action_kind": rng.choice(
                    action_kinds if appointment_id == 20 else [*action_kinds, "cancel"]
                ),
                "acted_ts": _START + timedelta(days=rng.randrange(0, 175, 25)),
                "call_type": rng.choice(["reminder", "confirmation", "custom", None]),
                **{
                    name: value
                    for name, value in _generate_entry_fields(rng).items()
                    if rng.random() < 0.6
                },
            }
        )
    return records
