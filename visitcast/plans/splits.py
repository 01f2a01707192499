"""Jobs that order, split, sample, weight and scale rows before training."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitcast.features import splits
from visitcast.features.table import FEATURES
from visitcast.features.visits import (
    get_latest_versions,
    horizon_rows,
    materialize_visits,
)
from visitcast.operators.sampling import sample_exactly, with_random_holdout
from visitcast.operators.scaling import SCALING_RECORD, Scaling, fit_scalings
from visitcast.operators.sizing import create_local_df
from visitcast.plans.features import feature_table_rule_cohorts
from visitcast.sources.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    write_table,
)
from visitcast.sources.tables import read_table

_KEYS = ("horizon", "appointment_id")


def appointment_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each appointment a sequence number within its timestamp and a unique chronological position."""
    latest_df = get_latest_versions(
        read_table(spark, data_dir, "appointments"), ["appointment_ts"]
    )
    timestamped_df = materialize(
        latest_df.filter("appointment_ts IS NOT NULL").drop("received_ts")
    )
    return splits.with_sequence_numbers(timestamped_df).select(
        "appointment_id", "appointment_ts", "appointment_daily_id", "time_position"
    )


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each horizon's visits chronologically into fit, validation and test sets."""
    df = splits.with_time_position(_load_base_horizon_rows(spark, data_dir))
    return df.select(*_KEYS, "appointment_ts", "label", "time_position", "split_role")


def expanding_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and summarise five expanding-window cross-validation folds per horizon. Writes ``fold_roles``."""
    blocks = splits.with_fold_block(_load_base_horizon_rows(spark, data_dir))
    roles = splits.fold_roles(blocks.select(*_KEYS, "block"))
    write_table(
        roles,
        join_path(resolve_output_folder(spark, output_dir), "fold_roles"),
        ["horizon"],
    )
    return splits.fold_summary(blocks)


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random 20% of visits for testing."""
    visits = materialize_visits(read_table(spark, data_dir, "appointments"), [])
    labelled_df = visits.select("appointment_id", "appointment_ts", "label")
    return with_random_holdout(labelled_df, "appointment_id")


def exploration_sample(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Return a reproducible uniform sample of appointments for pair plots."""
    latest_df = get_latest_versions(
        read_table(spark, data_dir, "appointments").drop("clinic_id")
    )
    return sample_exactly(latest_df.drop("received_ts"), "appointment_id", size)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance shows and no-shows in each horizon's training set."""
    df = splits.with_split_role(_load_base_horizon_rows(spark, data_dir))
    return splits.balancing_weights(df.filter("is_train"))


def train_fitted_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise features using training-set statistics only. Writes per-horizon parameters to ``scaling``."""
    folder = resolve_output_folder(spark, output_dir)
    split_df = splits.with_split_role(
        feature_table_rule_cohorts(spark, data_dir, folder)
    )
    df = split_df.select(*_KEYS, "is_train", *FEATURES)
    scaled_dfs = [Scaling.neutral(FEATURES).apply(df.limit(0))]
    records = []
    for (horizon,), scaling in fit_scalings(
        df.filter("is_train"), FEATURES, ["horizon"]
    ).items():
        scaled_dfs.append(scaling.apply(df.filter(F.col("horizon") == horizon)))
        records += [{"horizon": horizon, **record} for record in scaling.records()]
    scaling_stats = create_local_df(
        spark, records, {"horizon": "int", **SCALING_RECORD}
    )
    write_table(scaling_stats.coalesce(1), join_path(folder, "scaling"), ["horizon"])
    return reduce(DataFrame.unionByName, scaled_dfs)


def _load_base_horizon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_rows(read_table(spark, data_dir, "appointments"), columns=[])
