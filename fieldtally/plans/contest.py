"""Parameters for the current contest, used as defaults by the plans."""

from datetime import UTC, date, datetime

from fieldtally.functions.points import ScoringWeights
from fieldtally.operators.scope import Bounds

PROJECT_SLUG = "ridge-survey"
TRIP_KEY = "main"
TRIP = Bounds(
    first_day=date(2025, 11, 9),
    last_day=date(2025, 11, 16),
    south=9.70,
    west=-84.20,
    north=10.00,
    east=-83.50,
)
TRIP_START = datetime(2025, 11, 9, tzinfo=UTC)
LAST_TRIP_DAY_START = datetime(2025, 11, 16, tzinfo=UTC)

# The field station's shared login and the timestamp written by an account backfill.
STATION_LOGIN = "field_station"
BACKFILL_TIME = datetime(2025, 12, 5, tzinfo=UTC)

CURRENT_RULE = "standard"
RULES = {
    CURRENT_RULE: ScoringWeights(observation=1, research=1, first_of_taxon=1),
    "quality": ScoringWeights(observation=1, research=3, first_of_taxon=1),
    "variety": ScoringWeights(observation=0, research=1, first_of_taxon=4),
}

# Scoring weights for the two most recent runs, latest first.
RECENT_RUN_WEIGHTS = (RULES["quality"], RULES[CURRENT_RULE])
