"""Machine learning plans for observations. Predictions use held-out data to allow evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldtally.functions.geo import Coordinates, on_globe
from fieldtally.models import plausibility, recommend, research_grade, sites
from fieldtally.plans import inputs
from fieldtally.schemas import TAXON_RECORDS
from fieldtally.sources.warehouse import Warehouse


def predict_research_grade(
    spark: SparkSession, folder: str, folds: int = 5
) -> DataFrame:
    """Predict research-grade probability for one held-out fold, training on the remaining folds."""
    labeled = research_grade.with_grade_label(inputs.observations(spark, folder))
    is_holdout = col("inat_obs_id") % folds == 0
    model = research_grade.fit(labeled.filter(~is_holdout))
    return model.predict(labeled.filter(is_holdout)).select(
        "inat_obs_id", "label", "probability"
    )


def cluster_survey_sites(
    spark: SparkSession, folder: str, max_sites: int = 12
) -> DataFrame:
    """Cluster observations in the contest area and assign each to the nearest survey site."""
    in_area = (
        on_globe(Coordinates.of_row())
        & inputs.read_bounds(spark, folder).holds_position()
    )
    positions = inputs.observations(spark, folder).filter(in_area)
    assignments = sites.assign_sites(positions, sites.fit_sites(positions, max_sites))
    return assignments.select(
        "inat_obs_id", "site_id", "site_latitude", "site_longitude"
    )


def recommend_taxa(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Recommend five new taxa per observer, training with one in `folds` of their taxa held out."""
    records = recommend.taxon_records(inputs.observations(spark, folder))
    return recommend.recommend_taxa(recommend.select_training_records(records, folds))


def flag_implausible_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag observations with an unlikely location or season for leader review before scoring."""
    archive = Warehouse(spark, folder).table(TAXON_RECORDS).read()
    return plausibility.flag_implausible(inputs.observations(spark, folder), archive)
