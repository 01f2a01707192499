"""Clustering and dimensionality reduction jobs for visits."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.features.clusters import (
    PatientClusters,
    count_profiles,
    elbow_curves,
    with_profile_columns,
)
from visitcast.features.cohorts import group_statistics
from visitcast.features.table import horizon_features
from visitcast.features.visits import WEEK_AHEAD, labelled_visits, materialize_visits
from visitcast.models import exploration
from visitcast.operators.density import APPROXIMATE
from visitcast.sources.storage import join_path, resolve_output_folder, write_table
from visitcast.sources.tables import read_table


def patient_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign visits to ten clusters of similar patients and write the ``cluster_statistics`` table."""
    visits_df = _as_single_horizon(
        materialize_visits(read_table(spark, data_dir, "appointments"))
    )
    profiles_df = count_profiles(visits_df)
    clustered_df = with_profile_columns(
        visits_df, PatientClusters.fit(profiles_df).assign_with_distance(profiles_df)
    )
    stats_df = group_statistics(clustered_df, ["cluster_id"])
    write_table(
        stats_df,
        join_path(resolve_output_folder(spark, output_dir), "cluster_statistics"),
    )
    return clustered_df.select(
        "appointment_id", "patient_id", "cluster_id", "squared_distance"
    )


def cluster_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost for one to ten patient clusters, for choosing k by the elbow method."""
    visits_df = _as_single_horizon(
        labelled_visits(read_table(spark, data_dir, "appointments"))
    )
    return elbow_curves(count_profiles(visits_df)).drop("horizon")


def feature_pca_clusters(
    spark: SparkSession, data_dir: str, horizon: int = WEEK_AHEAD
) -> DataFrame:
    """Project visits onto two principal components and assign two clusters, to check whether no-shows are separable."""
    return exploration.principal_clusters(
        _load_standardized_points(spark, data_dir, horizon)
    )


def density_clusters(
    spark: SparkSession, data_dir: str, horizon: int = WEEK_AHEAD
) -> DataFrame:
    """Find visit clusters and outliers in the model's feature space using exact density-based clustering."""
    features_df = horizon_features(read_table(spark, data_dir, "appointments"), horizon)
    return exploration.dense_groups(exploration.standard_view(features_df))


def approx_density_clusters(
    spark: SparkSession, data_dir: str, horizon: int = WEEK_AHEAD
) -> DataFrame:
    """Approximate :func:`density_clusters` at lower cost. The search may miss neighbours but has no false positives."""
    return exploration.dense_groups(
        _load_standardized_points(spark, data_dir, horizon), APPROXIMATE
    )


def cluster_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = WEEK_AHEAD,
) -> DataFrame:
    """Use two unsupervised clusters as a baseline classifier and write its test-set ``classification_report``."""
    features_df = horizon_features(read_table(spark, data_dir, "appointments"), horizon)
    predictions_df = exploration.classify_by_clusters(features_df)
    report_df = exploration.holdout_report(predictions_df)
    write_table(
        report_df,
        join_path(resolve_output_folder(spark, output_dir), "classification_report"),
    )
    return predictions_df


def _as_single_horizon(visits_df: DataFrame) -> DataFrame:
    """Add a constant horizon so that all visits are clustered together, regardless of lead time."""
    return visits_df.selectExpr("*", "0 AS horizon")


def _load_standardized_points(
    spark: SparkSession, data_dir: str, horizon: int
) -> DataFrame:
    return exploration.standard_points(
        horizon_features(read_table(spark, data_dir, "appointments"), horizon)
    )
