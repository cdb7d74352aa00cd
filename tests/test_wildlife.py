"""Tests for the taxon and location reports, using hand-computed expected results."""

import json

from fieldtally.plans import wildlife
from fieldtally.schemas import OBSERVATIONS
from tests.support import at, rows, sighting


def test_taxon_checklist_uses_latest_taxon_name(contest):
    monday = at("2025-11-10")
    tuesday = at("2025-11-11")
    observations = [
        sighting(1, taxon_name="Tied", updated_at=monday, quality_grade="research"),
        sighting(2, "Ana", taxon_name="Current", updated_at=monday, observed_at=monday),
        sighting(3, None, taxon_name=None, updated_at=tuesday),
        sighting(4, taxon_name="Undated"),
        sighting(5, taxon=0),
        sighting(6, taxon=None, taxon_name="Unidentified"),
    ]
    contest.add(OBSERVATIONS, observations)
    assert rows(contest.run(wildlife.taxon_checklist)) == [
        (0, None, 1, 0, 1, None, None),
        (1, "Current", 4, 1, 2, monday, monday),
    ]


def test_taxonomy_rollup_separates_subtotals_from_null_names_and_counts_distinct_values(
    contest,
):
    taxonomy_records = [
        ("ana", 1, "A", "x"),
        ("ana", 1, "A", None),
        ("ana", 2, None, "x"),
        (None, None, "A", "x"),
    ]
    contest.add(
        OBSERVATIONS,
        [
            sighting(obs_id, login, taxon, taxon_kingdom=kingdom, taxon_phylum=phylum)
            for obs_id, (login, taxon, kingdom, phylum) in enumerate(taxonomy_records)
        ],
    )
    upper_levels_df = contest.run(wildlife.taxonomy_rollup).filter("depth <= 2")
    assert [(*row[:3], *row[-3:]) for row in rows(upper_levels_df)] == [
        (0, None, None, 4, 2, 1),
        (1, "A", None, 3, 1, 1),
        (1, None, None, 1, 1, 1),
        (2, "A", "x", 2, 1, 1),
        (2, "A", None, 1, 1, 1),
        (2, None, "x", 1, 1, 1),
    ]


def test_grid_richness_floors_cell_indices_and_breaks_ties_by_lowest_taxon_id(contest):
    points = [(-0.001, taxon) for taxon in (7, 3, None, None)] + [
        (0, None),
        (90.1, 1),
        (None, 1),
    ]
    contest.add(
        OBSERVATIONS,
        [
            sighting(obs_id, taxon=taxon, latitude=latitude, longitude=180)
            for obs_id, (latitude, taxon) in enumerate(points)
        ],
    )
    assert rows(contest.run(wildlife.grid_richness)) == [
        (-1, 23_040, 4, 2, 1, 3),
        (0, 23_040, 1, 0, 1, None),
    ]


def test_field_values_are_trimmed_and_lowercased_with_null_distinct_from_empty(contest):
    dupes = [{"name": " STAGE", "value": "Œuf "}, {"name": "stage", "value": "œuf"}]
    mixed = [
        {"name": "stage", "value": ""},
        {"name": "stage"},
        {"value": "nameless"},
        None,
        3,
    ]
    # The last two payloads are synthetic cases that are not valid JSON arrays.
    payloads = [
        json.dumps(dupes),
        json.dumps(mixed),
        json.dumps(dupes)[:-1],
        json.dumps(dupes[0]),
    ]
    contest.add(
        OBSERVATIONS,
        [sighting(obs_id, ofvs=ofvs) for obs_id, ofvs in enumerate(payloads)],
    )
    contest.add(OBSERVATIONS, [sighting(9, None, ofvs=json.dumps(dupes[:1]))])
    assert rows(contest.run(wildlife.observation_field_values)) == [
        ("stage", "", 1, 1, 1),
        ("stage", "œuf", 3, 2, 1),
        ("stage", None, 1, 1, 1),
    ]
