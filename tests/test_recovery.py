"""Test that results stay exact when shuffle output is lost mid-job, as on executor failure."""

import pytest

from fieldtally.plans import audit, exports, ingest, people, standings, upkeep, wildlife
from tests.support import (
    assert_same_rows,
    run_with_shuffle_loss,
    run_sql,
    get_reference_sql,
)

# Plans that sample, number rows or iterate, so their results could differ when a stage is retried.
SENSITIVE_PLANS = [
    standings.day_scoreboard,
    exports.change_feed_pages,
    upkeep.observation_history,
    people.identity_clusters,
    wildlife.taxon_cooccurrence,
    audit.duplicate_sightings,
    ingest.ingest_project,
]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("plan", SENSITIVE_PLANS, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql_after_shuffle_loss(spark, odd_contest, plan):
    result = run_with_shuffle_loss(spark, lambda: odd_contest.run(plan), seconds=1.4)
    assert_same_rows(result, run_sql(odd_contest.folder, get_reference_sql(plan)))
