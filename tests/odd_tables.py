"""Small test tables covering edge cases.

All data is synthetic, including the intentionally mis-encoded names and malformed JSON.
"""

import json
from datetime import datetime
from math import nan

from tests.support import at, body, city, document, fact, response, staged, write_tables
from vanehouse.operators import gauges
from vanehouse.schemas import (
    CITY_CANDIDATES,
    LOCATIONS,
    METRIC_SAMPLES,
    POLLS,
    WATERMARKS,
)

LONGEST_NAME = "\U0001f327" * 100

CITIES = [
    city(1, "Alder"),
    city(2, "Bréal", "45.2", "1.5"),
    city(4, "bréal", "45.4", "1.5", region=None),
    city(7, "L'Île, Haute", "45.7", "1.5", region=None),
    city(8, "East of the line", "10", "-179.95", "Sea"),
    city(9, "West of the line", "10", "179.95", "Sea"),
    city(11, LONGEST_NAME),
    city(12, "Sète"),
    city(13, "SÃ¨te"),
]

DOCUMENTS = [
    document("a01"),
    document("a02", fetched=at(0, 19.999999)),
    document(
        "a03", temperature_2m=[1.005, 2.675, -0.125], cloud_cover=[72.9, -0.9, None]
    ),
    document("a00", fetched=at(2.5), n_hours=168),
    document("a04", "BrÃ©al", at(1)),
    document("a05", " BRÉAL ", at(1)),
    document("a06", "Breal", at(-1)),
    document(
        "a07", "Bréal", at(1), temperature_2m=[5.0], pressure_msl=[1.0] * 3 + [1e9]
    ),
    document("a08", "Bréal", at(1, 40), precipitation=None),
    document("a09", "Bréal", at(3.5), soil_moisture_0_to_7cm=None, wind_speed_10m=[]),
    document(
        "a10",
        "Sète",
        at(4),
        n_hours=12,
        time=[
            "2026-03-29T02:00",
            "2026-03-29T02:00:00",
            "2026-03-29T02:30:15",
            None,
            "",
            "2026-02-30T05:00",
            "2026-03-29T24:00",
            "2026-03-29 03:00",
            "2026-03-29T03:00Z",
            "2026-03-29T03:00\n",
            "2026-03-29T03:00:60",
            "2026-03-29",
        ],
    ),
    document(
        "a11",
        "SÃ¨te",
        at(5),
        n_hours=6,
        temperature_2m=[999.994, 999.995, -999.995, 0.0, 0.0, 0.0],
        precipitation=[9999.994, 9999.995, 0.0, 0.0, 0.0, 0.0],
        wind_direction_10m=[0.0, 0.0, 0.0, 2147483647.9, 2147483648.0, -2147483648.9],
    ),
    document("a12", n_hours=0, fetched=at(6)),
    document("a13", "Only empty", at(6), envelope={"payload": None}),
    document("a14", fetched=at(7), envelope={"payload": {}, "execution_date": ""}),
    document(
        "a15", fetched=at(8), time=None, envelope={"execution_date": "soon/later"}
    ),
    document("a16", None, at(9), envelope={"doc_timestamp": None}),
    document("a17", None, at(9), relative_humidity_2m=[None] * 3),
    document("a18", fetched=None),
    document("a19", LONGEST_NAME, at(10), relative_humidity_2m=None),
    document("a20", LONGEST_NAME, at(10, 1), relative_humidity_2m=[None] * 3),
    document("a21", LONGEST_NAME + " ", at(10)),
    document("a22", "", at(10), n_hours=1),
    document("b" * 50, fetched=at(11)),
    document("b" * 51, fetched=at(12)),
]

RESPONSES = [
    response(10, body(temperature_2m=[1.0, 2.0, 3.0]), fetched_at=at(2.5)),
    response(9, body(temperature_2m=[4.0, 5.0, 999.995]), fetched_at=at(2.5)),
    response(-3, body(1, temperature_2m=[7.0]), fetched_at=at(2.5)),
    response(
        11,
        body(6, precipitation=["n/a", "12.5", True, [1], {"a": 1}, 0.25]),
        city="Bréal",
    ),
    response(
        12, body(cloud_cover="none", pressure_msl={"a": [1]}, haze=[1], Time=[]), 203
    ),
    response(13, json.dumps(json.loads(body(wind_speed_10m=[])), indent=2), city=None),
    response(
        14,
        ' {"hourly": {}, "elevation": null, "note": "say \\"hi\\"\\\\", "on": false} ',
    ),
    response(
        15,
        '{"hourly": "{\\"time\\": [1]}", "Timezone": "x", "": 1}',
        304,
        latitude=46.0,
    ),
    response(16, '{"hourly": [1, 2], "timezone": "", "latitude": -1.5e1}'),
    response(17, '{"hourly": {"time": [null, 5, "x"], "cloud_cover": [null]}}'),
    response(18, "{}"),
    response(19, "{} trailing", latitude=47.0),
    response(20, "{},{}"),
    response(21, "{}]"),
    response(22, '[{"a": 1}]'),
    response(23, "null"),
    response(24, ""),
    response(25, "{'a': 1}"),
    response(26, body()[:-1]),
    response(27, "<html>busy</html>"),
    response(28, None),
    response(29, body(), 400, dag_run_id="lost", latitude=48.0),
    response(30, body(), None, dag_run_id="lost", try_number=2, latitude=49.0),
    response(31, None, 503, dag_run_id="saved"),
    response(
        32, body(), dag_run_id="saved", try_number=2, city="Nowhere", latitude=None
    ),
]

FACTS = [
    fact(1, 1, 0, temperature_2m=30),
    fact(2, 1, 0, at(-24), temperature_2m=28.5),
    fact(3, 1, 0, at(-47.99), temperature_2m=28.5, created_at=None),
    fact(5, 1, 0, at(-72), temperature_2m=30, created_at=at(-72, -1.5)),
    fact(6, 1, 0, at(-96), temperature_2m=None, created_at=None),
    fact(7, 1, 1, at(-24), temperature_2m=9, cloud_cover=-(2**31)),
    fact(
        8, 1, 1, at(-1), temperature_2m=None, precipitation=None, cloud_cover=2**31 - 1
    ),
    fact(9, 1, 3.5, temperature_2m=-2.25, precipitation=4, created_at=at(3.5)),
    fact(10, 1, 15.5, temperature_2m=8, wind_direction_10m=360),
    fact(11, 1, 24, temperature_2m=7, precipitation=5, wind_direction_10m=23),
    fact(12, 1, 37, temperature_2m=6, wind_direction_10m=361),
    fact(13, 2, 2, precipitation=5, wind_direction_10m=337),
    fact(14, 4, 2, precipitation=6, wind_direction_10m=338, temperature_2m=None),
    fact(15, 7, 2, precipitation=7, wind_speed_10m=None),
    fact(16, 7, 50, precipitation=7, wind_direction_10m=-1),
    fact(17, 7, 26, precipitation=4.99, wind_direction_10m=22),
    fact(18, 8, 2, precipitation=9),
    fact(19, 9, 2, precipitation=9, source_doc_id=None),
    fact(20, None, 0),
    fact(21, None, 1),
    *(fact(100 + n, 12, 5 * n, at(-2), temperature_2m=n % 9 - 3.33) for n in range(80)),
]

STAGING = [
    staged(3, temperature_2m=31, pressure_msl=None),
    staged(4, temperature_2m=30),
    staged(5, hour=2, processed=True, temperature_2m=3),
    staged(6, hour=2, temperature_2m=None, source_doc_id=None, created_at=None),
    staged(7, hour=2, temperature_2m=4),
    staged(8, hour=2, processed=None),
    staged(9, hour=1, fetched=at(2.5, 0.000001), temperature_2m=None),
    staged(10, hour=3.5, fetched=at(-30)),
    staged(12, "Alder ", processed=False),
    staged(13, "BrÃ©al", 5, processed=True),
    staged(14, "Bréal", 5, processed=True),
    staged(15, "BrÃ©al", 2, processed=True),
    staged(16, "BrÃ©al", 6),
    staged(17, "SÃ¨te", processed=True),
    staged(18, "Nowhere", processed=None),
    staged(19, "Ālder", processed=True),
    staged(20, LONGEST_NAME),
]

_LOCATIONS = [
    ("Alder", 45.0, 1.5),
    ("Alder", 45.0, 1.5),
    ("Twin", 45.0, 1.5),
    *(("Spread", latitude, 1.5) for latitude in (49.0, 48.0, 47.0, 46.0)),
    ('Quote " and \\ and\nline', -0.0004, 1e-07),
    ("Far", 12345678.9, 0.1 + 0.2),
    ("Far", 1.000005, -1.000005),
    ("Zero", 0.0, 100.0),
    ("BrÃ©al", 999.999994, -999.999995),
    ("No latitude", None, 1.5),
    (None, 45.0, 1.5),
    (None, None, None),
]

_CANDIDATES = [
    (9, "New", 1.000005, -1.000005, None),
    (3, "New", None, 2.0, "South"),
    (12, "New", 5.0, 5.0, "South"),
    (1, "Alder", 0.0, 0.0, "Moved"),
    (2, "alder", 999.999994, 0.0, "r" * 100),
    (4, "Too far", 999.999995, 0.0, None),
    (5, "Long region", 1.0, 1.0, "r" * 101),
    (6, LONGEST_NAME + "x", 1.0, 1.0, None),
    (7, None, 1.0, 1.0, None),
    (8, "", 1.0, 1.0, ""),
]

_WATERMARKS = [
    (1, "lake_hourly_load", at(2), None),
    (2, "Lake_Hourly_Load", at(500), None),
    (3, "Spark_Weather_Transform", at(1), None),
    (5, "never_ran", None, None),
    (8, None, at(), None),
]

_SAMPLES = [
    (at(1, seconds), exporter, metric, city_name, source, value)
    for seconds, exporter, metric, city_name, source, value in [
        (1799.999, "old", gauges.RAW_DOCUMENTS, None, None, 1.0),
        (1800, "edge", gauges.EXPORTER_INFO, None, None, 1.0),
        (5400, "late", gauges.RAW_DOCUMENTS, None, None, None),
        (3600, "main", gauges.RAW_DOCUMENTS, None, None, 10.0),
        (3600, "main", gauges.RAW_DOCUMENTS, None, None, 10.0),
        (3600, "main", gauges.PROCESSED_ROWS, None, None, 839.0),
        (3607, "main", gauges.RAW_DOCUMENTS, None, None, 10.0),
        (3607, "main", gauges.PROCESSED_ROWS, None, None, 840.0),
        (3614.9, "main", gauges.RAW_DOCUMENTS, None, None, nan),
        (3615, "main", gauges.RAW_DOCUMENTS, None, None, 10.0),
        (3615, "main", gauges.PROCESSED_ROWS, None, None, 1344.0),
        (3630, "main", gauges.RAW_DOCUMENTS, None, None, 0.0),
        (3630, "main", gauges.PROCESSED_ROWS, None, None, 0.0),
        (3645, "main", gauges.PROCESSED_ROWS, None, None, 5.0),
        (3660, "main", gauges.RAW_DOCUMENTS, None, "lake", 77.0),
        (3660, "main", gauges.PROCESSED_ROWS, "Alder", None, 77.0),
        (3600, "main", gauges.STAGING_UNPROCESSED, None, None, 3.0),
        (3600, "main", gauges.LAST_COLLECTION, None, None, 1774749600.25),
        (3600, "main", gauges.RAW_DOCUMENTS_BY_CITY, "Alder", None, 4.0),
        (3601, "main", gauges.PROCESSED_ROWS_BY_CITY, "alder", None, 5.0),
        (3602, "main", gauges.PROCESSED_ROWS_BY_CITY, None, None, 6.0),
        (3603, "cities only", gauges.RAW_DOCUMENTS_BY_CITY, "Alder", None, 7.0),
        *(
            (3600 + 15 * n, "main", gauges.COLLECTION_ERRORS, None, source, value)
            for source in ("lake", None)
            for n, value in enumerate([0.0, 1.0, 4.0, nan, 5.0, None, 0.0])
        ),
    ]
]

_OUTCOMES = [False, True, False, None, False, False, True, True, False, False, None]
_POLLS = [
    *(
        (at(1.9, 100 * n), "main", "lake", ok)
        for n, ok in enumerate(_OUTCOMES)
        for _ in range(2)
    ),
    (at(2.5, 0.999999), "main", "warehouse", True),
    (at(), "never", "lake", False),
    (at(), "silent", "lake", None),
    (datetime(1969, 12, 31, 23, 59, 59, 999500), "ancient", "lake", True),
]


def write_edge_case_tables(folder):
    def to_dicts(schema, rows):
        return [dict(zip(schema.names, row, strict=True)) for row in rows]

    return write_tables(
        folder,
        cities=CITIES,
        documents=DOCUMENTS,
        responses=RESPONSES,
        facts=FACTS,
        staging=STAGING,
        locations=to_dicts(LOCATIONS, _LOCATIONS),
        candidates=to_dicts(CITY_CANDIDATES, _CANDIDATES),
        watermarks=to_dicts(WATERMARKS, _WATERMARKS),
        samples=to_dicts(METRIC_SAMPLES, _SAMPLES),
        polls=to_dicts(POLLS, _POLLS),
    )
