"""Tests for ML models using held-out data and synthetic patterns."""

import random
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql.functions import expr

from rxweave.learning.classifier import classify, fit_classifier
from rxweave.learning.clusters import cluster_baskets
from rxweave.learning.completion import CompletionModel
from rxweave.learning.evaluation import hold_out_one_item, is_held_out
from rxweave.learning.properties import predict_qi
from rxweave.learning.themes import learn_themes, theme_shares
from rxweave.operators.groups import per_cogroup
from rxweave.plans import models
from rxweave.plans.dataset import Dataset
from rxweave.runtime import materialize, run_concurrently
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import make_baskets_df, create_df, random_baskets

BASKET_SCHEMA = "cohort STRING, tid BIGINT, items ARRAY<STRING>"


@pytest.fixture(scope="module")
def drugs_of(spark, medium_data):
    baskets = collect_sorted_rows(
        Dataset(spark, medium_data).baskets(), "cohort", "tid", "items"
    )
    return {(cohort, tid): tuple(items) for cohort, tid, items in baskets}


def compute_majority_class_ratio(labels: list) -> float:
    return Counter(labels).most_common(1)[0][1] / len(labels)


def test_classifier_beats_majority_baseline_and_can_be_reloaded(
    spark, medium_data, drugs_of, tmp_path
):
    predictions = models.cohort_classifier(spark, medium_data, str(tmp_path)).collect()
    assert sorted(row[:2] for row in predictions) == list(drugs_of)
    assert all(row.is_test == (row.prescription_id % 5 == 0) for row in predictions)
    distinct_predictions = {
        (drugs_of[row[:2]], row.predicted_cohort, row.probability)
        for row in predictions
    }
    assert len(distinct_predictions) == len(set(drugs_of.values()))

    test_rows = [row for row in predictions if row.is_test]
    n_correct = sum(row.cohort == row.predicted_cohort for row in test_rows)
    assert (
        n_correct / len(test_rows)
        > compute_majority_class_ratio([row.cohort for row in test_rows]) + 0.2
    )
    report = spark.read.parquet(f"{tmp_path}/report").collect()
    assert sum(row.n_tested * row.accuracy for row in report) == pytest.approx(
        n_correct
    )

    new_baskets = create_df(
        spark, [(drugs_of[predictions[0][:2]],), (["unseen"],)], "items ARRAY<STRING>"
    )
    classified_df = classify(spark.read.parquet(f"{tmp_path}/model"), new_baskets)
    seen, unseen = classified_df.orderBy(expr("items = array('unseen')")).collect()
    assert seen.probability == pytest.approx(predictions[0].probability)
    assert (
        unseen.predicted_cohort
        == Counter(row.cohort for row in predictions).most_common(1)[0][0]
    )


def test_classifier_matches_mllib_naive_bayes(spark):
    cohorts = {
        "x": random_baskets(1, 200),
        "y": random_baskets(2, 90, "jihgfedk"),
        "z": ["k"],
    }
    baskets = materialize(make_baskets_df(spark, **cohorts))
    labelled_df = baskets.selectExpr("*", "double(ascii(cohort) - ascii('x')) AS label")
    stages = [CountVectorizer(inputCol="items", outputCol="features"), NaiveBayes()]
    expected = [
        (row.cohort, row.tid, "xyz"[int(row.prediction)], float(max(row.probability)))
        for row in Pipeline(stages=stages)
        .fit(labelled_df)
        .transform(labelled_df)
        .collect()
    ]
    actual = classify(fit_classifier(baskets), baskets.union(baskets))
    actual = collect_sorted_rows(
        actual, "cohort", "tid", "predicted_cohort", "probability"
    )
    assert actual == [pytest.approx(row) for row in sorted(expected)]


def test_completion_beats_popularity_baseline(spark, medium_data, drugs_of, tmp_path):
    train_counts = defaultdict(Counter)
    for (cohort, tid), drugs in drugs_of.items():
        train_counts[cohort].update(drugs if tid % 5 else ())
    ranked_drugs = {
        cohort: counts.most_common() for cohort, counts in train_counts.items()
    }

    test_rows = collect_sorted_rows(
        models.basket_completion(spark, medium_data, str(tmp_path))
    )
    expected = [
        key for key, drugs in drugs_of.items() if key[1] % 5 == 0 and len(drugs) > 1
    ]
    assert [row[:2] for row in test_rows] == expected
    hits = baseline_hits = 0
    for cohort, tid, held_out_drug, suggestions, hit in test_rows:
        drugs = drugs_of[cohort, tid]
        remaining = set(drugs) - {held_out_drug}
        assert held_out_drug == drugs[abs(tid) // 5 % len(drugs)]
        assert len(set(suggestions) - remaining) == len(suggestions) == 5
        assert all(train_counts[cohort][drug] for drug in suggestions)
        assert hit == (held_out_drug in suggestions)
        hits += hit
        baseline_hits += (
            held_out_drug
            in [d for d, _ in ranked_drugs[cohort] if d not in remaining][:5]
        )
    assert hits / len(test_rows) > baseline_hits / len(test_rows) + 0.15
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.hit_rate == pytest.approx(hits / len(test_rows))
    assert report.baseline_rate == pytest.approx(
        baseline_hits / len(test_rows), abs=0.005
    )


def test_saved_completion_model_scores_new_prescriptions(spark, tmp_path):
    CompletionModel.fit(make_baskets_df(spark, x=["ab"] * 3 + ["c"] * 9)).save(
        str(tmp_path)
    )
    new_baskets = create_df(
        spark,
        [("x", 1, ["a"]), ("x", 2, ["unseen"]), ("unseen", 3, ["a"])],
        BASKET_SCHEMA,
    )
    completions = CompletionModel.load(spark, str(tmp_path)).complete(
        new_baskets, count=2
    )
    assert collect_sorted_rows(completions, "tid", "suggestions") == [
        (1, ["b", "c"]),
        (2, ["c", "a"]),
        (3, []),
    ]


def test_clusters_have_exact_distances_and_explain_variance(
    spark, medium_data, drugs_of, tmp_path
):
    def compute_squared_distances(baskets):
        counts = Counter(drug for basket in baskets for drug in basket)
        squared_norm = sum(n * n for n in counts.values()) / len(baskets) ** 2
        return [
            squared_norm + sum(1 - 2 * counts[d] / len(baskets) for d in basket)
            for basket in baskets
        ]

    clusters = defaultdict(list)
    cohorts = defaultdict(list)
    for row in models.prescription_clusters(
        spark, medium_data, str(tmp_path)
    ).collect():
        assert row.cluster_no in range(12)
        assert row.n_drugs == len(drugs_of[row[:2]])
        for members in (clusters[row.cohort, row.cluster_no], cohorts[row.cohort]):
            members.append((drugs_of[row[:2]], row.distance))
    assert sum(map(len, clusters.values())) == len(drugs_of)
    for members in clusters.values():
        baskets, distances = zip(*members, strict=True)
        assert distances == pytest.approx(compute_squared_distances(baskets))
    for members in cohorts.values():
        baskets, distances = zip(*members, strict=True)
        assert sum(distances) < 0.8 * sum(compute_squared_distances(baskets))
    n_distinct_baskets = sum(len(dict(members)) for members in cohorts.values())
    assert (
        sum(len(dict(members)) for members in clusters.values()) == n_distinct_baskets
    )
    sizes = set(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/model"), "cohort", "cluster_no", "size"
        )
    )
    assert sizes == {(*cluster, len(members)) for cluster, members in clusters.items()}


def test_cohorts_are_clustered_independently(spark):
    small_cohort = random_baskets(1, 300)
    other_cohort = [[f"{n}"] for n in range(5000)]
    combined_df, isolated_df = run_concurrently(
        spark,
        lambda: cluster_baskets(
            make_baskets_df(spark, x=small_cohort, y=other_cohort), ["cohort"], 5
        )[0],
        lambda: cluster_baskets(make_baskets_df(spark, x=small_cohort), ["cohort"], 5)[
            0
        ],
    )
    assert_rows(combined_df.filter("cohort = 'x'"), isolated_df.collect())


def test_clustering_fewer_baskets_than_clusters(spark):
    assignments, _ = cluster_baskets(
        make_baskets_df(spark, x=["ab", "ab", "c"], y=["a"]), ["cohort"], 12
    )
    assert collect_sorted_rows(assignments, "distance") == [(0,)] * 4


def test_themes_recover_overlapping_synthetic_patterns(spark):
    rng = random.Random(1)
    patterns = ["abcdS", "efghS"]
    samples = [rng.sample(pattern, 4) for pattern in patterns * 300] + ["abcefg"]
    baskets = make_baskets_df(spark, x=samples)
    weights = learn_themes(baskets, ["cohort"], k=2)
    shares = theme_shares(baskets, weights, ["cohort"])
    themes = defaultdict(set)
    for theme, drug in collect_sorted_rows(
        weights.filter("weight > 0.1"), "theme", "item"
    ):
        themes[theme].add(drug)
    assert sorted(map(sorted, themes.values())) == sorted(map(sorted, patterns))
    max_shares = [max(row[1]) for row in collect_sorted_rows(shares, "tid", "shares")]
    assert min(max_shares[:-1]) > 0.8
    assert max_shares[-1] < 0.6


def test_theme_iteration_receives_one_packed_row_per_chunk(spark, monkeypatch):
    row_counts = []

    def spy_per_cogroup(chunks, *args):
        row_counts.append(chunks.count())
        return per_cogroup(chunks, *args)

    monkeypatch.setattr("rxweave.learning.themes.per_cogroup", spy_per_cogroup)
    baskets = make_baskets_df(spark, x=["a", "ab", "abc", "bc"] * 3000)
    weights = dict(
        collect_sorted_rows(
            learn_themes(baskets, ["cohort"], k=1, steps=2), "item", "weight"
        )
    )
    assert weights == pytest.approx({"a": 3 / 8, "b": 3 / 8, "c": 2 / 8}, rel=1e-5)
    assert row_counts == [2, 2]


def test_training_uses_all_baskets_and_items(spark):
    n_baskets = 270_000
    baskets = spark.range(n_baskets).selectExpr(
        "'x' cohort", "id tid", "array('a', string(id)) items"
    )
    weight_counts = (
        learn_themes(baskets, ["cohort"], k=1, steps=1).groupBy("weight").count()
    )
    (rare_weight, n_rare), (common_weight, _) = collect_sorted_rows(weight_counts)
    assert n_rare == n_baskets and common_weight / rare_weight == pytest.approx(
        n_baskets / 1.01, rel=1e-4
    )
    assert fit_classifier(baskets).filter("item <> ''").count() == n_baskets + 1


def test_themes_are_partition_invariant_and_predict_held_out_drugs(spark, medium_data):
    baskets = materialize(Dataset(spark, medium_data).baskets())
    train_df = baskets.filter(~is_held_out("tid"))
    test_df = hold_out_one_item(baskets)
    weights, repartitioned_weights = run_concurrently(
        spark,
        *(
            partial(learn_themes, train_df.repartition(n), ["cohort"], 10)
            for n in (2, 3)
        ),
    )
    assert collect_sorted_rows(weights) == collect_sorted_rows(repartitioned_weights)

    def compute_mean_log_likelihood(model) -> float:
        shares = theme_shares(test_df, model, ["cohort"]).join(
            test_df, ["cohort", "tid"]
        )
        joined_df = shares.join(
            model.withColumnRenamed("item", "hidden"), ["cohort", "hidden"]
        )
        likelihoods = joined_df.groupBy("cohort", "tid").agg(
            expr("sum(shares[theme] * weight) AS p")
        )
        return likelihoods.selectExpr("avg(ln(p))").first()[0]

    unigram_baseline = learn_themes(train_df, ["cohort"], k=1, steps=1)
    assert (
        compute_mean_log_likelihood(weights)
        > compute_mean_log_likelihood(unigram_baseline) + 0.3
    )


def test_every_prescription_has_theme_shares(spark, odd_data, tmp_path):
    rows = models.prescription_themes(spark, odd_data, str(tmp_path)).collect()
    baskets = Dataset(spark, odd_data).baskets()
    assert sorted(row[:2] for row in rows) == collect_sorted_rows(
        baskets, "cohort", "tid"
    )
    for row in rows:
        assert sum(row.theme_shares) == pytest.approx(1)
        assert row.theme_shares[row.main_theme] == max(row.theme_shares)
        assert row.theme_weights == sorted(row.theme_weights, reverse=True)
    totals = (
        spark.read.parquet(f"{tmp_path}/model").groupBy("cohort", "theme").sum("weight")
    )
    assert all(total == pytest.approx(1) for _, _, total in collect_sorted_rows(totals))


def test_qi_imputation_beats_majority_baseline(spark, medium_data, drugs_of, tmp_path):
    drugs = models.impute_drug_qi(spark, medium_data, str(tmp_path)).collect()
    assert sorted(row.drug for row in drugs) == sorted(set().union(*drugs_of.values()))
    assert {row.predicted_qi for row in drugs} == {
        "hot",
        "warmth",
        "fair",
        "coolness",
        "cold",
    }
    test_rows = [row for row in drugs if row.is_test]
    accuracy = sum(row.known_qi == row.predicted_qi for row in test_rows) / len(
        test_rows
    )
    assert (
        accuracy
        > compute_majority_class_ratio([row.known_qi for row in test_rows]) + 0.1
    )
    assert spark.read.parquet(f"{tmp_path}/report").first().accuracy == pytest.approx(
        accuracy
    )


def test_predict_qi_does_not_leak_own_label(spark):
    labels = [("a", "hot"), ("b", "cold"), ("p", "fair"), ("q", "fair")]
    predictions = predict_qi(
        make_baskets_df(spark, x=["ab", "ac", "z"]),
        create_df(spark, labels, "item STRING, qi STRING"),
    )
    assert dict(collect_sorted_rows(predictions)) == {
        "a": "cold",
        "b": "hot",
        "c": "hot",
        "z": "fair",
    }
