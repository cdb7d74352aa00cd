"""Scoring weights and point calculations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

RESEARCH_GRADE = "research"


@dataclass(frozen=True)
class ScoringWeights:
    """Points per observation, plus bonuses for research grade and a taxon new to the observer."""

    observation: int = 1
    research: int = 1
    first_of_taxon: int = 1

    def total(
        self,
        observation_count: Column,
        research_count: Column,
        first_of_taxon_count: Column,
    ) -> Column:
        """Return the weighted sum of the observation, research-grade and first-of-taxon counts."""
        return (
            observation_count * self.observation
            + research_count * self.research
            + first_of_taxon_count * self.first_of_taxon
        )


DEFAULT_WEIGHTS = ScoringWeights()


def is_research(quality_grade: Column) -> Column:
    """Check whether the quality grade is exactly research grade. Never returns null."""
    return quality_grade.eqNullSafe(RESEARCH_GRADE)


def whole_points(points: Column) -> Column:
    """Round decimal points to an integer, half away from zero. A plain cast would truncate."""
    return F.round(points).cast("bigint")


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
