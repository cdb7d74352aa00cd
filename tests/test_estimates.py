"""Compare approximate aggregations with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from fieldtally.plans import boards_sql, estimates, estimates_sql
from fieldtally.schemas import OBSERVATIONS
from tests.support import rows, run_sql, sighting

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    if request.param == "odd":
        return request.getfixturevalue("odd_contest").folder
    return str(request.getfixturevalue("data_root") / "sf0.1")


def query_exact_values(folder: str, sql: str) -> dict:
    result_rows = (list(row.values()) for row in run_sql(folder, sql).to_pylist())
    return {key: values for key, *values in result_rows}


def test_distinct_taxa_per_observer(spark, folder):
    exact = query_exact_values(folder, boards_sql.ALL_TIME_BOARD)
    board_rows = rows(estimates.approx_taxa_board(spark, folder))
    assert [login for login, *_ in board_rows] == sorted(exact)
    for login, count, distinct_taxa in board_rows:
        assert count == exact[login][0]
        assert distinct_taxa == pytest.approx(exact[login][1], rel=0.05, abs=1)


def test_distinct_counts_per_trip(spark, folder):
    exact = query_exact_values(folder, estimates_sql.EXACT_TRIP_REACH)
    trip_rows = rows(estimates.approx_trip_reach(spark, folder))
    assert [trip for trip, *_ in trip_rows] == sorted(exact)
    for trip, count, *distinct_counts in trip_rows:
        assert count == exact[trip][0]
        assert distinct_counts == pytest.approx(exact[trip][1:], rel=0.05)


def test_upload_lag_quantiles(spark, folder):
    exact = query_exact_values(folder, estimates_sql.SORTED_UPLOAD_LAGS)
    daily_rows = rows(estimates.approx_upload_lag(spark, folder))
    assert [day for day, *_ in daily_rows] == sorted(exact)
    for day, count, *quantiles in daily_rows:
        [lags] = exact[day]
        assert count == len(lags)
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def assert_frequent_taxa(approx_counts: dict, exact: Counter) -> None:
    total = exact.total()
    assert {taxon for taxon, count in exact.items() if count >= 0.002 * total} <= set(
        approx_counts
    )
    for taxon, estimate in approx_counts.items():
        assert exact[taxon] >= 0.0015 * total
        assert abs(estimate - exact[taxon]) <= 0.0005 * total


def test_frequent_taxa(spark, folder):
    exact = query_exact_values(folder, estimates_sql.EXACT_TAXON_COUNTS)
    approx_counts = dict(rows(estimates.approx_frequent_taxa(spark, folder)))
    assert_frequent_taxa(
        approx_counts, Counter({taxon: count for taxon, [count] in exact.items()})
    )


def test_frequent_taxa_when_cardinality_exceeds_sketch_capacity(contest):
    taxa = [-taxon for taxon in range(250, 450, 2) for _ in range(taxon)]
    taxa += range(200_000 - len(taxa))
    random.Random(2).shuffle(taxa)
    contest.add(
        OBSERVATIONS, [sighting(n, taxon=taxon) for n, taxon in enumerate(taxa)]
    )
    assert_frequent_taxa(
        dict(rows(contest.run(estimates.approx_frequent_taxa))), Counter(taxa)
    )


def test_points_percentiles(spark, folder):
    exact = query_exact_values(folder, estimates_sql.EXACT_POINTS_PERCENTILES)
    person_rows = rows(estimates.approx_points_percentile(spark, folder))
    assert [person for person, *_ in person_rows] == sorted(exact)
    for person, total, percentile in person_rows:
        assert [total, percentile] == [
            exact[person][0],
            pytest.approx(exact[person][1], abs=1),
        ]
    totals, percentiles = zip(
        *sorted({(total, percentile) for _, total, percentile in person_rows})
    )
    assert len(totals) == len(set(totals))
    assert list(percentiles) == sorted(percentiles)
