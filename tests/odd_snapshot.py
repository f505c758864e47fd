"""Build a small snapshot in which nearly every row is an edge case. All data, including malformed text, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary values are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from civiclake.schema import SILVER_NAMES
from tests.builders import (
    DAY,
    EARLIER_RUN,
    EVE,
    NEXT_DAY,
    at,
    make_page,
    write_snapshot,
)

KEYS = [None] * 8 + [7] * 30 + [0, -5, 2**40, 2**63 - 1, -(2**63), *range(100, 220)]
DAYS = [DAY] * 6 + [
    EVE,
    NEXT_DAY,
    date(2025, 3, 25),
    date(2025, 3, 30),
    date(2025, 5, 1),
    date(2025, 5, 20),
]
TIMES_OF_DAY = [
    "00:00",
    "00:00:00.000001",
    "02:30",
    "09:00",
    "10:00",
    "10:00",
    "23:59:59",
    "23:59:59.5",
    "23:59:59.9995",
]
HOUR_OFFSETS = [None, None, 0, 1, 24, 100.5, 720, -3, -1_100_000]

COLUMN_VALUES = {
    "agency": [None, "RSB", "rsb", "RSB ", "PKD"],
    "agency_name": [None, "Roads", "Parks", "Ｐarks", "🌳"],
    "complaint_type": [None, "Noise", "Noise", "Noise", "noise", ""],
    "descriptor": [None, "N/A", "1.50", 'say "location": "here"', "back\\slash"],
    "incident_zip": [None, 7302, 21341],
    "incident_address": [None, "", "1 ÉLM STREET", "2 OAK LANE"],
    "status": [None, "Open", "Closed", " CLOSED ", "Pending"],
    "resolution_description": [None, "N/A", "Line one.\nIt was repaired.", "x" * 3000],
    "community_board": [None, "01", "02"],
    "bbl": [None, 1, 1, 5_000_000_001],
    "borough": [None, "", "Unspecified", "N/A", "NORTH", "SOUTH"],
    "x_coordinate_state_plane": [
        None,
        0,
        0,
        180,
        300,
        -1,
        -1000,
        1703,
        1704,
        2**31 - 1,
        -(2**31),
    ],
    "y_coordinate_state_plane": [None, 0, 0, 0, 240, 1000],
    "open_data_channel_type": [None, "WEB"],
    "facility_type": [None, "N/A", "n/a", "Depot"],
    "vehicle_type": [None, "Car"],
}

BAD_FIELDS = [
    {"unique_key": "12A"},
    {"unique_key": "9223372036854775808"},
    {"unique_key": " +007 "},
    {"created_date": "2025-02-30T10:00:00"},
    {"created_date": f" {DAY} 08:00:00 "},
    {"created_date": f"{DAY}T08:00:00Z"},
    {"closed_date": ""},
    {"incident_zip": "21341-4410", "agency": "A" * 51},
    {"incident_zip": "07302", "agency": "🌳" * 50},
]
LOCATIONS = [
    None,
    {},
    {"latitude": "40.7128", "longitude": " -73.5 "},
    {"latitude": 0, "longitude": 12.25, "human_address": None},
    {
        "latitude": "1",
        "human_address": {
            "address": "1 ÉLM STREET",
            "city": "",
            "state": None,
            "zip": 21341,
        },
    },
    {"human_address": json.dumps({"address": '2 "OAK" LANE', "zip": "07302"})},
    {"human_address": '{"address": "cut o'},
    {"human_address": [{"address": "in a list"}]},
]
BAD_LOCATIONS = [
    {"latitude": "1000"},
    {"longitude": "NaN"},
    {"human_address": {"state": "S" * 21}},
    [1],
    "somewhere",
]
MALFORMED_BODIES = [
    "",
    "null",
    '{"unique_key": "1"}',
    '[{"unique_key": "1"}, 2]',
    '[{"unique_key": "1"}, {"uniq',
]


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    source = [_make_random_record(rng) for _ in range(300)]
    source = [
        row
        | {"location": None if row["location"] is None else json.dumps(row["location"])}
        for row in source
    ]
    source += [
        source[0] | {"location": text}
        for text in ("", '{"latitude": "1"} trailing', '{"latitude": "1"')
    ]
    bronze = [_make_random_request(rng) for _ in range(500)]
    silver = [
        {SILVER_NAMES[name]: value for name, value in row.items()}
        | {"dt_process": EARLIER_RUN - timedelta(days=rng.choice([0, 30, 70]))}
        for row in bronze[:120] + [_make_random_request(rng) for _ in range(60)]
        if row["created_date"]
    ]
    valid_row = {
        "id_service_request": 999,
        "dt_created": at("08:00", date(2025, 4, 2)),
        "dt_process": EARLIER_RUN,
    }
    silver += [*silver[:10], valid_row]
    return write_snapshot(
        folder,
        source + source[:20],
        _make_random_pages(rng),
        bronze + bronze[:50],
        silver,
    )


def _make_random_request(rng: random.Random) -> dict:
    created_at = at(rng.choice(TIMES_OF_DAY), rng.choice(DAYS))
    row = {
        "unique_key": rng.choice(KEYS),
        "created_date": created_at if rng.random() > 0.04 else None,
    }
    for name in ("closed_date", "resolution_action_updated_date", "due_date"):
        hours = rng.choice(HOUR_OFFSETS)
        row[name] = None if hours is None else created_at + timedelta(hours=hours)
    return row | {name: rng.choice(choices) for name, choices in COLUMN_VALUES.items()}


def _make_random_record(rng: random.Random) -> dict:
    non_null = {
        name: value
        for name, value in _make_random_request(rng).items()
        if value is not None
    }
    fields = {
        name: value.isoformat() if isinstance(value, datetime) else str(value)
        for name, value in non_null.items()
    }
    fields["location"] = rng.choice(LOCATIONS if rng.random() > 0.1 else BAD_LOCATIONS)
    return fields | (rng.choice(BAD_FIELDS) if rng.random() < 0.2 else {})


def _make_random_pages(rng: random.Random) -> list[dict]:
    field_overrides = [{}] * 8 + [
        {"bbl": 17},
        {"bbl": 1.5},
        {"city": True},
        {"Status": "x"},
        {"new field": None},
    ]
    pages = [
        make_page(
            [_make_random_record(rng) | rng.choice(field_overrides) for _ in range(40)],
            offset,
            day,
            EARLIER_RUN + timedelta(hours=rng.randrange(3)),
        )
        for day in (EVE, DAY, NEXT_DAY)
        for offset in rng.sample([0, 100, 150, 400, 30_000_000], 3)
    ]
    pages += [
        make_page(body, 1000 + position, NEXT_DAY)
        for position, body in enumerate(MALFORMED_BODIES)
    ]
    return [
        *pages,
        make_page([], 0, date(2025, 5, 1)),
        make_page([{}], 100, date(2025, 5, 4)),
    ]
