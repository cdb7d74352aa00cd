"""Export and change feed pages cover every row exactly once with any pagination strategy."""

from datetime import timedelta

import pytest

from fieldtally.operators import paging
from fieldtally.schemas import OBSERVATIONS
from tests.support import at, collect_ordered, rows, sighting

pytestmark = pytest.mark.usefixtures("as_if_large")

START = at("2025-11-09")


@pytest.mark.parametrize("count", [20, 23])
def test_keyset_pages_match_index(contest, count):
    ids = [2**63 - 1, *range(count - 2, 0, -1), -(2**63)]
    stored_df = contest.add(OBSERVATIONS, map(sighting, ids))
    fetched_ids = []
    for _, id_below, first_id, last_id, size in rows(
        paging.build_keyset_index(stored_df, size=5)
    ):
        page = [
            row[0]
            for row in collect_ordered(
                paging.get_keyset_page(stored_df, id_below, size=5)
            )
        ]
        assert (page[0], page[-1], len(page)) == (first_id, last_id, size)
        fetched_ids += page
    assert fetched_ids == ids


@pytest.mark.parametrize("max_skipped", [0, paging.MAX_SKIPPED_ROWS])
def test_change_feed_pages_match_assigned_positions(contest, monkeypatch, max_skipped):
    monkeypatch.setattr(paging, "MAX_SKIPPED_ROWS", max_skipped)
    updated_rows = [
        sighting(n, updated_at=START + timedelta(hours=n % 3 - 1)) for n in range(15)
    ]
    stored_df = contest.add(OBSERVATIONS, [*updated_rows, sighting(99)])
    expected_pages = [[1, 4, 7, 10], [13, 2, 5, 8], [11, 14], []]
    assert rows(
        paging.build_change_feed(stored_df, START, size=4),
        "page_no",
        "slot",
        "inat_obs_id",
    ) == [
        (page_no, *entry)
        for page_no, page in enumerate(expected_pages, 1)
        for entry in enumerate(page, 1)
    ]
    for page_no, page in enumerate(expected_pages, 1):
        fetched_rows = collect_ordered(
            paging.get_change_feed_page(stored_df, START, page_no, size=4)
        )
        assert [row[0] for row in fetched_rows] == page
