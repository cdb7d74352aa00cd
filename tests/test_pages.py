"""Tests for scanning, validating and flattening landed pages. All page bodies are synthetic."""

import json
from datetime import date

from fieldtally.jobs.pages import ACCEPTED_DOCUMENTS, validate_pages
from fieldtally.plans import pages
from fieldtally.schemas import OBSERVATION_PAGES, QUARANTINE
from tests.support import at, page, raw_page, collect_records, rows

INVALID_ELEMENTS = [
    None,
    3,
    "x",
    '{"id":5}',
    [{"id": 6}],
    {},
    {"id": None},
    {"id": "7"},
    {"id": 1.0},
]


def flatten(contest, plan, *documents) -> list[dict]:
    contest.add(
        OBSERVATION_PAGES, [page(1, *({"id": 1, **fields} for fields in documents))]
    )
    return collect_records(contest.run(plan).orderBy("pos"))


def test_validation_assigns_status_for_each_body_type(contest):
    cases = {
        None: ("unreadable", 0, 0),
        "": ("unreadable", 0, 0),
        "<html>502</html>": ("unreadable", 0, 0),
        '{"results":[{"id":1}],"page":': ("unreadable", 0, 0),
        '{"results":[{"id":1},{"id":2': ("unreadable", 0, 0),
        '{"results":[{"id":1}]} trailing': ("unreadable", 0, 0),
        '{"results":[{"id":1}]}],"x":[1': ("unreadable", 0, 0),
        '{"results":[{"id":2}]}],"complete":true} <html>': ("unreadable", 0, 0),
        '{"results":[{"id":1}]},"x":null': ("unreadable", 0, 0),
        '{},"value":{"results":[{"id":1}]}': ("unreadable", 0, 0),
        '{"results":[{"id":1}]},"x":null},"y":{"z":1': ("unreadable", 0, 0),
        '{"results":[{"id":NaN}]}': ("unreadable", 0, 0),
        '[{"results":[{"id":1}]}]': ("unreadable", 0, 0),
        '{"error":"too many requests"}': ("no_results", 0, 0),
        '{"Results":[{"id":1}]}': ("no_results", 0, 0),
        '{"results":null}': ("no_results", 0, 0),
        '{"results":{"id":1}}': ("no_results", 0, 0),
        '{"results":"[1]"}': ("no_results", 0, 0),
        '{"results":[ ]}': ("empty", 0, 0),
        '\n{"results" :\n[{"id":1},\n{"id":1}]}\n': ("ok", 2, 0),
        '{"results":[null]}': ("ok", 0, 1),
        json.dumps({"results": [*INVALID_ELEMENTS, {"id": 0}, {"id": -4}]}): (
            "ok",
            2,
            len(INVALID_ELEMENTS),
        ),
    }
    contest.add(
        OBSERVATION_PAGES,
        [raw_page(page_id, body) for page_id, body in enumerate(cases)],
    )
    report = rows(
        validate_pages(contest.warehouse), "page_id", "status", "documents", "rejected"
    )
    assert {body: row[1:] for body, row in zip(cases, report)} == cases


def test_validation_writes_accepted_and_quarantined_records_once(contest):
    landed_pages = [
        page(1, None, {"id": 8, "note": "é"}, {"x": 1}),
        raw_page(2, "<html>"),
        page(3),
    ]
    contest.add(OBSERVATION_PAGES, landed_pages + landed_pages[:2])
    report_df = validate_pages(contest.warehouse)
    assert rows(report_df, "page_id", "copies") == [(1, 2), (2, 2), (3, 1)]
    assert rows(contest.warehouse.read(ACCEPTED_DOCUMENTS)) == [
        (1, 1, '{"id":8,"note":"é"}')
    ]
    assert rows(contest.warehouse.read_parts(QUARANTINE)) == [
        (1, 0, "no_id", None),
        (1, 2, "no_id", '{"x":1}'),
        (2, None, "unreadable", "<html>"),
    ]


def test_skips_invalid_elements_without_shifting_positions(contest):
    document = {"id": 9, "user": {"id": 2, "login": "ana"}, "photos": [{"url": "u"}]}
    contest.add(OBSERVATION_PAGES, [page(1, *INVALID_ELEMENTS, document)])
    actual = rows(
        contest.run(pages.normalize_wide),
        "pos",
        "inat_obs_id",
        "user_login",
        "photo_url",
    )
    assert actual == [(len(INVALID_ELEMENTS), 9, "ana", "u")]


def test_wide_and_narrow_mappings_use_different_coordinate_fallbacks(contest):
    cases = [
        (
            {"geojson": {"coordinates": [-84.0, 9.8]}, "location": "1,2"},
            (9.8, -84),
            (9.8, -84),
        ),
        (
            {"geojson": {"coordinates": [-84.0, 9.8, 1]}, "location": "1,2"},
            (1, 2),
            (9.8, -84),
        ),
        (
            {"geojson": {"coordinates": [None, 9.8]}, "location": "1,2"},
            (9.8, None),
            (9.8, None),
        ),
        (
            {"geojson": {"coordinates": [None, 9.8]}, "longitude": 5},
            (9.8, None),
            (9.8, 5),
        ),
        (
            {"geojson": {"coordinates": []}, "latitude": 4, "location": " 1 , 2"},
            (1, 2),
            (4, None),
        ),
        ({"location": "9.9abc,x"}, (9.9, None), (None, None)),
        ({"location": "1,2,"}, (None, None), (None, None)),
        ({"location": "1e999,NaN"}, (None, None), (None, None)),
    ]
    documents, wide, narrow = zip(*cases)
    for plan, expected in (
        (pages.normalize_wide, wide),
        (pages.normalize_narrow, narrow),
    ):
        actual = flatten(contest, plan, *documents)
        assert tuple((row["latitude"], row["longitude"]) for row in actual) == expected


def test_only_wide_mapping_treats_zero_and_empty_string_as_null(contest):
    document = {
        "user": {"id": 0, "login": ""},
        "taxon": {"id": 0},
        "created_at": "2025-11-09T10:00:00Z",
        "updated_at": "",
    }
    columns = ("user_id", "user_login", "taxon_id", "updated_at")
    [wide] = flatten(contest, pages.normalize_wide, document)
    [narrow] = flatten(contest, pages.normalize_narrow, document)
    assert [wide[name] for name in columns] == [
        None,
        None,
        None,
        at("2025-11-09 10:00"),
    ]
    assert [narrow[name] for name in columns] == [0, "", 0, None]


def test_observed_at_prefers_observer_local_date(contest):
    base_fields = {
        "observed_on": "2025-01-01",
        "time_observed_at": "2025-11-09T20:30:00-06:00",
    }
    details = [{"date": "2025-11-09"}, {"date": ""}, None]
    documents = [{**base_fields, "observed_on_details": detail} for detail in details]
    assert [
        row["observed_at"]
        for row in flatten(contest, pages.normalize_narrow, *documents)
    ] == [
        at("2025-11-09 00:00"),
        at("2025-11-10 02:30"),
        at("2025-11-10 02:30"),
    ]


def test_wide_mapping_extracts_taxonomy_media_and_payloads(contest):
    ancestors = [
        None,
        {"rank": "kingdom", "name": "A"},
        {"rank": "kingdom", "name": "B"},
    ]
    document = {
        "observed_on": "2025-11-09",
        "taxon": {
            "rank": "genus",
            "name": "G",
            "ancestors": [*ancestors, {"rank": "Order"}],
        },
        "photos": [{"url": "a/squares/square.b/square.c"}, None],
        "ofvs": [{"name": "Stage", "value": "egg", "extra": [1]}],
        "description": "long " * 6_000,
    }
    [row] = flatten(contest, pages.normalize_wide, document)
    assert (row["taxon_kingdom"], row["taxon_order"], row["taxon_genus"]) == (
        "A",
        None,
        None,
    )
    assert (row["photo_url"], row["photo_count"]) == ("a/squares/medium.b/square.c", 2)
    assert row["observed_on"] == date(2025, 11, 9)
    assert json.loads(row["ofvs"]) == document["ofvs"]
    assert json.loads(row["raw_json"]) == {"id": 1, **document}


def test_missing_fields_get_default_values(contest):
    [row] = flatten(contest, pages.normalize_wide, {})
    count_columns = ("votes", "faves", "ident_agreements", "ident_disagreements")
    assert {name: value for name, value in row.items() if value is not None} == {
        "page_id": 1,
        "inat_obs_id": 1,
        **dict.fromkeys(("pos", *count_columns, "photo_count", "sound_count"), 0),
        **dict.fromkeys(("is_research", "is_captive"), False),
        "ofvs": "[]",
        "raw_json": '{"id":1}',
    }


def test_select_fields_preserves_raw_values(contest):
    document = {
        "updated_at": "",
        "user": {"id": 0, "age": 9},
        "photos": [None, {}],
        "sounds": [],
    }
    [row] = flatten(contest, pages.select_fields, document)
    assert (row["updated_at"], row["observer"]) == ("", {"id": 0, "login": None})
    assert (row["photos"], row["sounds"], row["taxon"]) == (
        [None, {"url": None}],
        [],
        None,
    )
