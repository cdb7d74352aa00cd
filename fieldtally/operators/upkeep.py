"""Maintenance of stored observations: backfill columns that a loader left null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from fieldtally.functions.json_text import parse_object
from fieldtally.functions.times import scoring_time
from fieldtally.operators.normalize import NARROW_COLUMNS, WIDE_FIELDS, wide_mapping


def repair(observations: DataFrame) -> DataFrame:
    """Backfill missing wide columns from `raw_json`, then derive any missing `observed_at`.

    Wide columns are missing from rows written only by the narrow loader. Adds three flags:
    `refilled` (wide columns backfilled), `dated` (`observed_at` derived) and `beyond_repair`
    (either is still missing).
    """
    lacks_wide_columns = col("is_research").isNull()
    doc = when(lacks_wide_columns, parse_object(col("raw_json"), WIDE_FIELDS))
    can_backfill = col("doc.id").isNotNull()
    backfilled_columns = {
        name: when(can_backfill, value).otherwise(col(name))
        for name, value in wide_mapping(col("doc")).items()
        if name not in NARROW_COLUMNS
    }
    lacks_observed_at = col("observed_at").isNull()
    derived_time = scoring_time(col("observed_on"), col("time_observed_at"))
    return (
        observations.withColumn("doc", doc)
        .withColumns({**backfilled_columns, "refilled": can_backfill})
        .withColumns(
            {
                "observed_at": coalesce("observed_at", derived_time),
                "dated": lacks_observed_at & derived_time.isNotNull(),
            }
        )
        .withColumn("beyond_repair", lacks_wide_columns | lacks_observed_at)
        .drop("doc")
    )
