"""Tests for the ML models, using held-out data and synthetic cases with known results."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import array, count

from fieldtally.models import recommend, research_grade
from fieldtally.plans import inputs, learning, learning_sql
from fieldtally.schemas import OBSERVATIONS, RANK_COLUMNS, TAXON_RECORDS
from tests.support import rows, run_sql, sighting


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


def test_grade_predictions_beat_the_base_rate(spark, sample):
    labels_pdf = run_sql(sample, learning_sql.GRADE_LABELS).to_pandas()
    is_held_out = labels_pdf.pop("held_out")
    ids, labels, probs = map(
        np.array, zip(*rows(learning.predict_research_grade(spark, sample)))
    )
    assert np.array_equal(np.column_stack([ids, labels]), labels_pdf[is_held_out])
    assert ((probs >= 0) & (probs <= 1)).all()
    baseline_mse = np.mean((labels_pdf.label[~is_held_out].mean() - labels) ** 2)
    assert np.mean((probs - labels) ** 2) <= 0.75 * baseline_mse


def test_grade_predictions_do_not_use_post_upload_columns(spark, contest):
    def make_sighting(obs_id):
        grade = "research" if obs_id % 2 else "casual"
        return sighting(obs_id, None, None, quality_grade=grade, photo_count=obs_id % 2)

    # Observing metrics makes the session unserialisable; the model must not need to serialise it.
    spark.range(1).observe(Observation(), count("*")).collect()
    train_df = research_grade.with_grade_label(
        contest.add(OBSERVATIONS, map(make_sighting, range(200)))
    )
    model = research_grade.fit(train_df)
    leakage_columns = (
        "label",
        "quality_grade",
        "is_research",
        "votes",
        "faves",
        "updated_at",
        "raw_json",
    )
    inference_df = train_df.drop(
        *leakage_columns, "ident_agreements", "ident_disagreements"
    )
    for photo_count, prob in rows(
        model.predict(inference_df), "photo_count", "probability"
    ):
        assert prob == pytest.approx(photo_count, abs=0.2)


@pytest.mark.parametrize("training_ids", [[], [1, 2]])
def test_predicts_grades_with_empty_or_single_class_training_data(
    contest, training_ids
):
    contest.add(
        OBSERVATIONS, [sighting(n, quality_grade="casual") for n in [*training_ids, 5]]
    )
    [(obs_id, label, prob)] = rows(contest.run(learning.predict_research_grade))
    assert (obs_id, label) == (5, 0)
    assert 0 < prob <= 0.5


def test_grade_model_has_fixed_feature_dimension_and_converges(contest):
    rng = random.Random(1)
    sightings = [
        sighting(
            n,
            str(n % 7),
            n % 5,
            quality_grade=rng.choice(["research"] * (n % 7) + ["x"]),
        )
        for n in range(400)
    ]
    train_df = research_grade.with_grade_label(contest.add(OBSERVATIONS, sightings))
    model = research_grade.fit(train_df, slots=512)
    assert len(model.weights) == 512
    labels, probs = np.array(rows(model.predict(train_df), "label", "probability")).T
    # The intercept is not regularised, so the residuals sum to zero at the optimum.
    assert probs.mean() == pytest.approx(labels.mean(), abs=1e-4)
    assert research_grade.choose_variance(train_df, [1e-6, 1.0]) == 1.0


def test_grade_model_converges_quickly_with_correlated_features(spark, contest):
    def make_sighting(obs_id):
        taxon = int(rng.paretovariate(0.4)) % 512
        lineage = {
            name: str(taxon >> 7 - depth) for depth, name in enumerate(RANK_COLUMNS)
        }
        grade = "research" if rng.random() < 0.1 + 0.1 * (taxon % 9) else "casual"
        return sighting(
            obs_id, str(rng.randrange(900)), taxon, quality_grade=grade, **lineage
        )

    rng, sc = random.Random(2), spark.sparkContext
    train_df = research_grade.with_grade_label(
        contest.add(OBSERVATIONS, map(make_sighting, range(20_000)))
    )
    sc.setLocalProperty("spark.jobGroup.id", "fit")
    try:
        model = research_grade.fit(train_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("fit")) < 100

    # At the optimum, each hash slot's residual sum equals its weight divided by the prior variance.
    slots = array(research_grade._hash_features(len(model.weights))).alias("slots")
    fitted_pdf = (
        model.predict(train_df).select("label", "probability", slots).toPandas()
    )
    residuals = np.repeat(
        fitted_pdf.label - fitted_pdf.probability, len(fitted_pdf.slots[0])
    )
    gradient = np.bincount(
        np.concatenate(fitted_pdf.slots), residuals, len(model.weights)
    )
    assert np.allclose(
        gradient * research_grade.WEIGHT_VARIANCE, model.weights, rtol=0, atol=0.01
    )


def check_clusters_and_get_residual_variance(spark, folder: str) -> float:
    """Check nearest-centroid assignment and cluster means; return the residual variance ratio."""
    assignments_df = learning.cluster_survey_sites(spark, folder)
    positions_df = inputs.observations(spark, folder).select(
        "inat_obs_id", "latitude", "longitude"
    )
    pdf = assignments_df.join(positions_df, "inat_obs_id").toPandas()
    points = pdf[["latitude", "longitude"]]
    assigned_centroids = pdf[["site_latitude", "site_longitude"]]
    centroids = assigned_centroids.drop_duplicates().to_numpy()
    sq_distances = ((points.to_numpy() - assigned_centroids.to_numpy()) ** 2).sum(
        axis=1
    )
    all_sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert pdf.site_id.between(0, 11).all()
    assert len(centroids) == pdf.site_id.nunique()
    assert np.allclose(sq_distances, all_sq_distances.min(axis=1), rtol=1e-9, atol=0)
    assert np.allclose(
        points.groupby(pdf.site_id).transform("mean"),
        assigned_centroids,
        rtol=0,
        atol=0.003,
    )
    return sq_distances.mean() / max(points.var(ddof=0).sum(), 1e-20)


def test_site_clusters_explain_sample_position_variance(spark, sample):
    assert check_clusters_and_get_residual_variance(spark, sample) <= 0.05


@pytest.mark.parametrize("scale", [0, 1e-6, 1, 20])
def test_clusters_sites_at_any_coordinate_scale(spark, contest, scale):
    rng = random.Random(4)
    positions = [
        (n % 3 + rng.gauss(0, 0.02), n % 4 + rng.gauss(0, 0.02)) for n in range(600)
    ]
    sightings = [
        sighting(n, latitude=latitude * scale, longitude=longitude * scale)
        for n, (latitude, longitude) in enumerate(positions)
    ]
    contest.add(
        OBSERVATIONS, [*sightings, sighting(-1), sighting(-2, latitude=95, longitude=0)]
    )
    assert contest.run(learning.cluster_survey_sites).count() == 600
    assert check_clusters_and_get_residual_variance(spark, contest.folder) <= 0.05


def test_recommendations_beat_the_popularity_baseline(spark, sample):
    pairs = run_sql(sample, learning_sql.OBSERVER_TAXA)
    train_taxa, held_out = defaultdict(set), set()
    for login, taxon, is_held_out in zip(*pairs.to_pydict().values()):
        if is_held_out:
            held_out.add((login, taxon))
        else:
            train_taxa[login].add(taxon)
    observer_counts = Counter(taxon for taxa in train_taxa.values() for taxon in taxa)
    popular_taxa = sorted(
        observer_counts, key=lambda taxon: (-observer_counts[taxon], taxon)
    )
    baseline = {
        (login, taxon)
        for login, seen in train_taxa.items()
        for taxon in islice(
            (candidate for candidate in popular_taxa if candidate not in seen), 5
        )
    }

    actual = rows(learning.recommend_taxa(spark, sample))

    recommended = {(login, taxon) for login, _, taxon in actual}
    assert [row[:2] for row in actual] == list(product(sorted(train_taxa), range(1, 6)))
    assert len(recommended) == len(actual)
    assert all(
        taxon in observer_counts and taxon not in train_taxa[login]
        for login, taxon in recommended
    )
    assert len(recommended & held_out) >= 1.3 * len(baseline & held_out)


def test_recommendations_rank_local_taxa_first_and_stop_when_exhausted(contest):
    records = [
        ("north", 1, 50),
        *((f"neighbour{n}", 2, 50) for n in range(3)),
        *((f"south{n}", 3, -50) for n in range(3)),
        ("south", 1, -50),
        *(("nowhere", taxon, None) for taxon in (1, 2, 3)),
    ]
    observations_df = contest.add(
        OBSERVATIONS,
        [
            sighting(n, login, taxon, latitude=latitude, longitude=0)
            for n, (login, taxon, latitude) in enumerate(records)
        ],
    )
    recommendations_df = recommend.recommend_taxa(
        recommend.taxon_records(observations_df)
    )
    actual_df = recommendations_df.where("user_login in ('north', 'south', 'nowhere')")
    assert rows(actual_df) == [
        ("north", 1, 2),
        ("north", 2, 3),
        ("south", 1, 3),
        ("south", 2, 2),
    ]


def test_selects_locality_config_from_training_pairs(contest):
    records = product(range(4), range(8), range(12))
    sightings = [
        sighting(
            n, f"{site}-{observer}", 100 * site + taxon, latitude=site / 4, longitude=0
        )
        for n, (site, observer, taxon) in enumerate(records)
    ]
    coarse = recommend.LocalityConfig(1, 1)
    fine = recommend.LocalityConfig(24, 1)
    assert (
        recommend.choose_locality(contest.add(OBSERVATIONS, sightings), [coarse, fine])
        == fine
    )


@pytest.mark.parametrize("sites", [1_900, 2_100])
def test_equally_surveyed_sites_are_not_flagged_regardless_of_site_count(
    contest, sites
):
    sightings = [
        sighting(
            n, f"observer{n % 5}", latitude=1 + n // 5 % 70, longitude=1 + n // 5 // 70
        )
        for n in range(5 * sites)
    ]
    contest.add(OBSERVATIONS, sightings)
    assert contest.run(learning.flag_implausible_sightings).isEmpty()


def test_flags_range_and_season_anomalies_using_historical_records(contest):
    taxon_profiles = {1: (9.5, 11), 2: (9.5, 5), 3: (40.5, 11)}
    archive = [
        (100 * taxon + n, taxon, date(2020, month, 1), latitude, -84.5)
        for taxon, (latitude, month) in taxon_profiles.items()
        for n in range(50)
    ]
    contest.add(TAXON_RECORDS, archive + [(999, 3, date(2020, 11, 1), 9.5, -84.5)] * 40)
    fields = {"latitude": 9.5, "longitude": -84.5, "observed_on": date(2025, 11, 9)}
    contest.add(
        OBSERVATIONS, [sighting(n, f"observer{n}", n, **fields) for n in (1, 2, 3, 4)]
    )
    flagged = rows(
        contest.run(learning.flag_implausible_sightings), "taxon_id", "reason"
    )
    assert flagged == [(2, "unusual_season"), (3, "outside_range")]


def test_flags_only_injected_anomalies(contest):
    coast = (9.0, -84.0)
    summit = (9.5, -83.5)
    june = date(2025, 6, 1)
    january = date(2025, 1, 1)
    normal_records = [
        (f"observer{n}", taxon, position, day)
        for n in range(1_500)
        for taxon, position, day in ((1, coast, june), (2, summit, january))
    ]
    valid_edge_cases = [
        ("x", 3, coast, june),
        ("x", 2, summit, date(2024, 12, 31)),
        ("x", 1, (9.03, -84.03), june),
        (None, None, (None, None), None),
    ]
    anomalies = {
        ("y", 1, summit, june): "unusual_place",
        ("y", 2, summit, june): "unusual_season",
        ("y", 1, (-84.0, 9.0), june): "far_from_fieldwork",
        ("y", None, (-80.0, -170.0), june): "far_from_fieldwork",
        ("y", 1, (0.0, 0.0), june): "impossible_position",
        ("y", None, (123.0, 0.0), june): "impossible_position",
    }
    # An anomaly must still be flagged when it is uploaded many times.
    records = [*anomalies] * 500 + valid_edge_cases + normal_records
    contest.add(
        OBSERVATIONS,
        [
            sighting(
                n,
                login,
                taxon,
                latitude=position[0],
                longitude=position[1],
                observed_on=day,
            )
            for n, (login, taxon, position, day) in enumerate(records)
        ],
    )
    flagged = rows(
        contest.run(learning.flag_implausible_sightings), "inat_obs_id", "reason"
    )
    assert flagged == list(enumerate([*anomalies.values()] * 500))
