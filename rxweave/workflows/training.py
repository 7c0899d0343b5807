"""Train models on cohort baskets. Each job saves its `model`, and a `report` if it is evaluated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from rxweave.learning.classifier import classify, fit_classifier
from rxweave.learning.clusters import cluster_baskets
from rxweave.learning.completion import CompletionModel
from rxweave.learning.evaluation import (
    hold_out_one_item,
    is_held_out,
    compute_success_rates,
)
from rxweave.learning.properties import known_qi, predict_qi
from rxweave.learning.themes import learn_themes, theme_shares
from rxweave.operators.groups import get_top_n_per_group
from rxweave.runtime import cached, materialize
from rxweave.sources.tables import write_report, write_table

NUM_TOP_DRUGS = 5


def train_classifier(baskets: DataFrame, output: str) -> DataFrame:
    """Fit the cohort classifier, report its test accuracy per cohort and score every basket."""
    with cached(baskets):
        model = write_table(
            fit_classifier(baskets.filter(~is_held_out("tid"))), f"{output}/model"
        )
        predictions = classify(model, baskets.withColumn("is_test", is_held_out("tid")))
        scored = materialize(predictions.drop("items"))
    test_results = scored.filter("is_test")
    report = compute_success_rates(
        test_results, ["cohort"], accuracy="predicted_cohort = cohort"
    )
    write_report(report, output)
    return scored


def train_completion(baskets: DataFrame, output: str) -> DataFrame:
    """Fit the completion model and compare it with a popularity baseline on held-out baskets."""
    with cached(baskets):
        model = CompletionModel.fit(baskets.filter(~is_held_out("tid"))).save(
            f"{output}/model"
        )
        predictions = model.complete(hold_out_one_item(baskets))
        test_results = materialize(
            predictions.selectExpr("*", "array_contains(suggestions, hidden) hit")
        )
    report = compute_success_rates(
        test_results, hit_rate="hit", baseline_rate="array_contains(baseline, hidden)"
    )
    write_report(report, output)
    return test_results


def train_clusters(baskets: DataFrame, output: str, k: int) -> DataFrame:
    """Cluster each cohort's baskets and save the cluster sizes and sparse centroids."""
    assignments, centroids = cluster_baskets(baskets, ["cohort"], k)
    write_table(centroids, f"{output}/model")
    return assignments


def train_themes(baskets: DataFrame, output: str, k: int) -> DataFrame:
    """Fit a topic model per cohort and save the drug weights of each topic (theme).

    Returns each basket's theme `shares`, dominant `theme` and that theme's top drugs (`leading`).
    """
    with cached(baskets):
        model = write_table(learn_themes(baskets, ["cohort"], k), f"{output}/model")
        shares = theme_shares(baskets, model, ["cohort"])
    theme_keys = ["cohort", "theme"]
    top_drugs = (
        get_top_n_per_group(model, theme_keys, [desc("weight"), "item"], NUM_TOP_DRUGS)
        .groupBy(*theme_keys)
        .agg(expr("sort_array(collect_list(struct(place, item, weight))) AS leading"))
    )
    dominant_theme = expr("int(array_position(shares, array_max(shares)) - 1)")
    return shares.withColumn("theme", dominant_theme).join(top_drugs, theme_keys)


def impute_qi(baskets: DataFrame, features: DataFrame, output: str) -> DataFrame:
    """Predict each prescribed drug's qi and report accuracy on a test set split by line number."""
    labels = known_qi(features).filter("qi IS NOT NULL")
    labelled = materialize(
        labels.select("item", "qi", is_held_out("line_no").alias("is_test"))
    )
    predictions = predict_qi(baskets, labelled.filter("NOT is_test"))
    drugs = materialize(
        predictions.join(labelled, "item", "left").fillna(False, ["is_test"])
    )
    report = compute_success_rates(
        drugs.filter("is_test"), accuracy="predicted_qi = qi"
    )
    write_report(report, output)
    return drugs
