"""Prescribing models, trained on the dataset and evaluated on held-out rows."""

from pyspark.sql import DataFrame, SparkSession

from rxweave.plans.dataset import Dataset
from rxweave.runtime import new_scratch_path
from rxweave.workflows import training

NUM_TREATMENT_CLUSTERS = 12
NUM_TREATMENT_TOPICS = 10


def cohort_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each prescription's disease cohort from its drugs to help flag atypical ones."""
    output = output or new_scratch_path(spark, "classifier")
    baskets = Dataset(spark, folder).baskets()
    return training.train_classifier(baskets, output).selectExpr(
        "cohort", "tid AS prescription_id", "is_test", "predicted_cohort", "probability"
    )


def basket_completion(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recommend five candidates for the masked drug in each held-out prescription and flag hits."""
    output = output or new_scratch_path(spark, "completion")
    baskets = Dataset(spark, folder).baskets()
    return training.train_completion(baskets, output).selectExpr(
        "cohort",
        "tid AS prescription_id",
        "hidden AS hidden_drug",
        "suggestions",
        "hit",
    )


def prescription_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each prescription's cluster within its cohort and its distance from the centroid."""
    output = output or new_scratch_path(spark, "clusters")
    baskets = Dataset(spark, folder).baskets()
    return training.train_clusters(baskets, output, NUM_TREATMENT_CLUSTERS).selectExpr(
        "cohort",
        "tid AS prescription_id",
        "n_items AS n_drugs",
        "cluster_no",
        "distance",
    )


def prescription_themes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each prescription's cohort topic distribution and its dominant topic's top drugs."""
    output = output or new_scratch_path(spark, "themes")
    baskets = Dataset(spark, folder).baskets()
    return training.train_themes(baskets, output, NUM_TREATMENT_TOPICS).selectExpr(
        "cohort",
        "tid AS prescription_id",
        "shares AS theme_shares",
        "theme AS main_theme",
        "leading.item AS theme_drugs",
        "leading.weight AS theme_weights",
    )


def impute_drug_qi(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each prescribed drug's known qi, if any, and its qi predicted from co-prescriptions."""
    output = output or new_scratch_path(spark, "qi")
    dataset = Dataset(spark, folder)
    predictions = training.impute_qi(dataset.baskets(), dataset.features(), output)
    return predictions.selectExpr(
        "item AS drug", "qi AS known_qi", "is_test", "predicted_qi"
    )
