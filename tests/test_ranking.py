"""Compare sliced ranks, row numbers and totals with plain windows, using many slices per group."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    dense_rank,
    desc,
    desc_nulls_first,
    lead,
    lit,
    row_number,
)

from fieldtally.functions.ordering import desc_nulls_first_keys, asc_nulls_last_keys
from fieldtally.operators import joins, ranking
from tests.support import rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, "hot", "hot", "hot", "cold"]),
        st.none() | st.integers(-2, 3),
        st.sampled_from([None, "", "Ana", "ana", "Éva", "Ａ", "\U0001f40d"]),
    ),
    max_size=80,
)


@pytest.fixture
def lines(spark):
    """Skewed rows: half are in one group and half tie on 0, so both span several slices."""
    rng = random.Random(1)
    values = [
        (
            row_id,
            rng.choice(["hot", rng.choice([None, *"abcdefghijklmnop"])]),
            rng.choice([0, rng.choice([None, *range(-20, 20)])]),
        )
        for row_id in rng.sample(range(-5_000, 5_000), 1_500)
    ]
    return spark.createDataFrame(values, "id bigint, team string, points bigint")


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(values=ROWS_STRATEGY, group=st.sampled_from([(), ("team",)]))
def test_dense_rank_by_points_and_name(spark, values, group):
    df = spark.createDataFrame(values, "team string, points bigint, name string")
    window = Window.partitionBy(*group).orderBy(
        desc_nulls_first("points"), asc_nulls_last("name")
    )
    ranked_df = ranking.dense_rank(
        df, [*desc_nulls_first_keys("points"), *asc_nulls_last_keys("name")], group
    )
    assert rows(ranked_df) == rows(df.withColumn("rank", dense_rank().over(window)))


@pytest.mark.parametrize("group", [(), ("team",)])
def test_ties_across_slices_share_rank(lines, group):
    window = Window.partitionBy(*group).orderBy(desc_nulls_first("points"))
    ranked_df = ranking.dense_rank(lines, desc_nulls_first_keys("points"), group)
    assert rows(ranked_df) == rows(lines.withColumn("rank", dense_rank().over(window)))


@pytest.mark.parametrize("max_bytes", [0, 1_000_000])
def test_rank_by_score_with_and_without_broadcast(lines, monkeypatch, max_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    window = Window.partitionBy("team").orderBy(desc_nulls_first("points"))
    ranked_df = ranking.rank_by_score(lines, "points", ["team"])
    assert rows(ranked_df) == rows(lines.withColumn("rank", dense_rank().over(window)))


def test_running_totals_continue_across_slices(lines):
    amount = coalesce("points", lit(1))
    totals_df = ranking.with_running_total(
        lines, amount, [col("id")], ["team"], "total"
    )
    window = Window.partitionBy("team").orderBy("id")
    assert rows(totals_df) == rows(
        lines.withColumn("total", F.sum(amount).over(window))
    )


def test_chain_matches_row_number_and_lead_across_slices(lines):
    chained_df = ranking.chain(lines, ["id", "points"], ["team"], "number")
    window = Window.partitionBy("team").orderBy("id")
    expected_df = lines.select(
        "id",
        row_number().over(window),
        lead("id").over(window),
        lead("points").over(window),
    )
    actual_df = chained_df.select(
        "id", "number", col("next.id").alias("next_id"), "next.points"
    )
    assert rows(actual_df) == rows(expected_df)


def test_rows_are_numbered_across_slices(lines):
    numbered_df = ranking.number_rows(lines, [desc("id")], "number")
    expected_df = lines.withColumn(
        "number", row_number().over(Window.orderBy(desc("id")))
    )
    assert rows(numbered_df) == rows(expected_df)
