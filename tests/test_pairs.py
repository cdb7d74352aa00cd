"""Tests for the pair searches, checked against brute-force all-pairs comparison."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from fieldtally.operators import duplicates, joins
from fieldtally.operators.cooccurrence import find_frequent_pairs
from fieldtally.plans import audit, audit_sql, wildlife_sql
from fieldtally.schemas import OBSERVATIONS
from tests.support import assert_matches_sql, at, to_multiset, rows, run_sql, sighting

pytestmark = pytest.mark.usefixtures("as_if_large")

NOON = at("2025-11-10 12:00")


def make_located_sighting(
    obs_id, offset_seconds, latitude, longitude, login="ana", taxon=1
):
    timestamp = (
        None if offset_seconds is None else NOON + timedelta(seconds=offset_seconds)
    )
    return sighting(
        obs_id,
        login,
        taxon,
        time_observed_at=timestamp,
        latitude=latitude,
        longitude=longitude,
    )


def test_matching_is_inclusive_and_not_transitive(contest):
    chain = [
        make_located_sighting(1, 0, 9, 9),
        make_located_sighting(2, 600, 9, 9),
        make_located_sighting(3, 1_200, 9, 9),
    ]
    unmatched = [
        make_located_sighting(4, 1_800.001, 9, 9),
        make_located_sighting(5, 0, 9.00046, 9),
        make_located_sighting(6, 0, 9, 9, "Ana"),
    ]
    contest.add(OBSERVATIONS, chain + unmatched)
    duplicates_df = contest.run(audit.duplicate_sightings)
    assert rows(duplicates_df, "inat_obs_id", "duplicate_of", "matches") == [
        (2, 1, 1),
        (3, 2, 1),
    ]


@pytest.fixture(params=["default sizes", "tiny tiles and bursts"])
def either_size(request, monkeypatch):
    if request.param != "default sizes":
        monkeypatch.setattr(joins, "TILE_ROWS", 8)
        monkeypatch.setattr(duplicates, "MIN_BURST", 2)


@pytest.mark.usefixtures("either_size")
def test_finds_duplicates_in_dense_cluster(contest):
    rng = random.Random(8)
    points = [
        (
            rng.randrange(0, 1_500, 20),
            9 + rng.random() * 7e-4,
            -84 + rng.random() * 7e-4,
        )
        for _ in range(700)
    ]
    contest.add(
        OBSERVATIONS,
        [make_located_sighting(obs_id, *rng.choice(points)) for obs_id in range(1_500)],
    )
    duplicates_df = contest.run(audit.duplicate_sightings)
    assert_matches_sql(duplicates_df, contest.folder, audit_sql.DUPLICATE_SIGHTINGS)


@pytest.mark.usefixtures("either_size")
def test_finds_duplicates_at_coordinate_boundaries_with_interleaved_ids(contest):
    rng = random.Random(5)
    positions = [
        *((89.9997 + rng.random() * 3e-4, rng.uniform(-180, 180)) for _ in range(12)),
        *((0, rng.choice([-1, 1]) * (180 - rng.random() * 5e-4)) for _ in range(12)),
        *((rng.uniform(-4e-4, 4e-4), rng.uniform(-4e-4, 4e-4)) for _ in range(12)),
        (None, 0),
        (91, 0),
    ]
    time_offsets = [None, *range(0, 12_000, 500)]
    contest.add(
        OBSERVATIONS,
        [
            make_located_sighting(
                obs_id,
                rng.choice(time_offsets),
                *rng.choice(positions),
                taxon=rng.choice([1, 1, None]),
            )
            for obs_id in rng.sample(range(-9_000, 9_000), 3_000)
        ],
    )
    duplicates_df = contest.run(audit.duplicate_sightings)
    assert duplicates_df.count() > 1_000
    assert_matches_sql(duplicates_df, contest.folder, audit_sql.DUPLICATE_SIGHTINGS)


@pytest.mark.parametrize("jitter", [0, 1])
def test_large_duplicate_burst_avoids_pairwise_comparison(contest, jitter):
    def add_jitter(value, spread):
        return value + jitter * spread * rng.random()

    rng, burst_size = random.Random(9), 100_000
    burst = [
        make_located_sighting(
            obs_id, add_jitter(0, 500), add_jitter(9, 3e-4), add_jitter(9, 3e-4)
        )
        for obs_id in range(burst_size)
    ]
    contest.add(OBSERVATIONS, burst)
    duplicates_df = contest.run(audit.duplicate_sightings)
    assert (
        duplicates_df.filter("duplicate_of = 0 and matches = inat_obs_id").count()
        == burst_size - 1
    )


def test_comparisons_scale_subquadratically_in_dense_cluster(contest, monkeypatch):
    def join_and_count(*args):
        joined_df = joins.join_in_tiles(*args)
        comparison_counts[-1] += joined_df.count()
        return joined_df

    monkeypatch.setattr(duplicates, "join_in_tiles", join_and_count)
    rng, comparison_counts = random.Random(3), []
    for first_id in (0, 2_000):
        ids = range(first_id, first_id + 2_000)
        contest.add(
            OBSERVATIONS,
            [make_located_sighting(n, rng.uniform(0, 1_800), 9, 9) for n in ids],
        )
        comparison_counts.append(0)
        duplicates_df = contest.run(audit.duplicate_sightings)
    assert comparison_counts[1] < 2.5 * comparison_counts[0]
    assert_matches_sql(duplicates_df, contest.folder, audit_sql.DUPLICATE_SIGHTINGS)


@pytest.mark.parametrize(("min_lists", "times"), [(1, 1), (2, 2), (5, 2), (130, 30)])
def test_frequent_pairs_with_long_and_duplicate_lists(contest, min_lists, times):
    rng = random.Random(6)
    taxon_lists = [
        rng.sample(range(60), size)
        for size in [60, 60, 55, 50, 40, *range(1, 12)] * times
    ]
    taxon_lists += [[70, 71, 71]] * 5
    records = [(str(n), taxon) for n, taxa in enumerate(taxon_lists) for taxon in taxa]
    observations_df = contest.add(
        OBSERVATIONS,
        [sighting(n, *record, observed_at=NOON) for n, record in enumerate(records)],
    )
    expected_sql = (
        f"FROM ({wildlife_sql.TAXON_COOCCURRENCE}) WHERE shared_lists >= {min_lists}"
    )
    assert_matches_sql(
        find_frequent_pairs(observations_df, min_lists), contest.folder, expected_sql
    )


def assert_nearly_all_similar_pairs(spark, folder):
    actual = to_multiset(audit.similar_observers(spark, str(folder)).toArrow())
    expected = to_multiset(run_sql(folder, audit_sql.ALL_SIMILAR_OBSERVERS))
    assert expected
    assert actual <= expected
    assert actual.total() >= 0.95 * expected.total()


def test_similar_observers_at_threshold_and_with_identical_lists(spark, contest):
    taxon_lists = {f"copy{n}": range(-20, 0) for n in range(6)} | {
        "near copy": range(-19, 0)
    }
    taxon_lists |= {
        "short": range(-109, -100),
        "short too": range(-109, -100),
        None: range(-20, 0),
    }
    for start in range(0, 20_000, 100):
        taxon_lists[f"a{start}"] = range(start, start + 12)
        taxon_lists[f"just in{start}"] = range(start + 3, start + 15)
        taxon_lists[f"just out{start}"] = range(start + 7, start + 19)
    records = [
        (login, taxon)
        for login, taxa in taxon_lists.items()
        for taxon in [*taxa, taxa[0], None]
    ]
    contest.add(
        OBSERVATIONS, [sighting(n, *record) for n, record in enumerate(records)]
    )
    assert_nearly_all_similar_pairs(spark, contest.folder)


def test_pairs_of_identical_lists_are_spread_across_partitions(contest, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    contest.add(
        OBSERVATIONS, [sighting(n, f"copy{n // 10}", n % 10) for n in range(1_000)]
    )
    partition_counts_df = (
        contest.run(audit.similar_observers).groupBy(spark_partition_id()).count()
    )
    counts = [count for (count,) in rows(partition_counts_df, "count")]
    assert sum(counts) == 100 * 99 / 2 > 3 * max(counts)


def test_similar_observers_in_the_sample_data(spark, data_root):
    assert_nearly_all_similar_pairs(spark, data_root / "sf0.1")
