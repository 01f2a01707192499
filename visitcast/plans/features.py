"""Jobs that derive booking features, compute cohort statistics and build the feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visitcast.features import booking, cohorts
from visitcast.features.splits import with_split_role
from visitcast.features.store import FeatureStore
from visitcast.features.table import LEARNED_CLUSTERS, RULE_COHORTS, FeatureOptions
from visitcast.features.visits import (
    HORIZONS,
    explode_horizons,
    horizon_rows,
    labelled_visits,
)
from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.operators.quantiles import approximate_quantiles
from visitcast.operators.sizing import create_local_df
from visitcast.sources.storage import join_path, resolve_output_folder, write_table
from visitcast.sources.tables import read_table


def horizon_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead-time, calendar and reminder features for visits booked by each horizon's cutoff."""
    visits = labelled_visits(
        read_table(spark, data_dir, "appointments"), ["sms_received"]
    )
    return booking.with_timing_features(explode_horizons(visits)).select(
        "horizon",
        "appointment_id",
        "prediction_ts",
        "lead_time",
        "days_until_appointment",
        "lead_time_squared",
        "scheduled_hour",
        "scheduled_day_of_week",
        "appointment_hour",
        "appointment_day_of_week",
        "appointment_season",
        "is_weekend_appointment",
        "is_morning_appointment",
        "is_rush_hour_appointment",
        "late_sms",
        "sms_lead_time",
    )


def visit_health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age, health and accessibility features for each visit."""
    visits = labelled_visits(read_table(spark, data_dir, "appointments"))
    return booking.with_health_features(booking.with_timing_features(visits)).select(
        "appointment_id",
        "label",
        "age",
        "scholarship",
        "alcoholism",
        *booking.HEALTH_COLUMNS,
    )


def age_quintile_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin each horizon's visits into age quintiles.

    A horizon with duplicate bin edges gets no groups; it is logged and written to ``age_group_errors``.
    """
    df = horizon_rows(read_table(spark, data_dir, "appointments"), ["age"])
    edges = booking.age_edges(df)
    errors = edges.filter("coincide").selectExpr(
        "horizon", "edges", "'edges coincide' AS error"
    )
    write_table(
        errors, join_path(resolve_output_folder(spark, output_dir), "age_group_errors")
    )
    return booking.with_age_group(df, edges).select(
        "horizon", "appointment_id", "age", "age_group", "lower_edge", "upper_edge"
    )


def lead_time_tail_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bookings with a lead time below the 5th or above the 95th percentile of their horizon."""
    df = horizon_rows(read_table(spark, data_dir, "appointments"), [])
    return booking.with_tail_flags(df, booking.lead_time_tails(df)).select(
        "horizon",
        "appointment_id",
        "lead_time",
        "p05",
        "p95",
        "rush_appointment",
        "planned_appointment",
    )


def approx_feature_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quintile edges and lead-time tails per horizon in one pass, within 0.1% rank error."""
    df = explode_horizons(
        labelled_visits(read_table(spark, data_dir, "appointments"), ["age"])
    )
    return approximate_quantiles(
        df, {"age": [20, 40, 60, 80], "lead_time": [5, 95]}, ["horizon"]
    )


def cohort_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 summary statistics for each age-and-gender cohort and horizon."""
    df = cohorts.with_rule_cohort(
        horizon_rows(read_table(spark, data_dir, "appointments"))
    )
    return cohorts.group_statistics(df, ["horizon", "cohort"])


def cohort_rates_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training-only cohort no-show rates with rates affected by test label leakage."""
    df = with_split_role(
        horizon_rows(read_table(spark, data_dir, "appointments"), ["age", "gender"])
    )
    return cohorts.leakage_report(cohorts.with_rule_cohort(df), "cohort")


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: Sequence[int] = HORIZONS,
    overwrite: bool = True,
    options: FeatureOptions = LEARNED_CLUSTERS,
) -> DataFrame:
    """Build and store the 39 features and the label, imputing sparse history from learned clusters by default."""
    store = FeatureStore(spark, resolve_output_folder(spark, output_dir), options)
    store.build(read_table(spark, data_dir, "appointments"), horizons, overwrite)
    return store.read(horizons)


def feature_table_rule_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Build a fully deterministic feature table using age-and-gender cohorts."""
    return feature_table_build(
        spark, data_dir, output_dir, horizons, options=RULE_COHORTS
    )


def feature_table_no_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Build the feature table treating every patient as new, as a baseline for the history features."""
    options = FeatureOptions(learned_clusters=False, use_history=False)
    return feature_table_build(spark, data_dir, output_dir, horizons, options=options)


def feature_table_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: Sequence[int] = HORIZONS,
    overwrite: bool = False,
) -> DataFrame:
    """Resume an interrupted :func:`feature_table_rule_cohorts` run and summarise the stored table.

    Horizons already complete in ``output_dir`` are reused unless ``overwrite`` is set.
    """
    store = FeatureStore(spark, resolve_output_folder(spark, output_dir), RULE_COHORTS)
    origins = store.build(
        read_table(spark, data_dir, "appointments"), horizons, overwrite
    )
    count_exprs = {
        "row_count": "count(*)",
        "no_shows": "count_if(label = 1)",
        "cold_start_rows": "count_if(total_appointments = 0)",
    }
    mean_exprs = {
        f"mean_{name}": f"avg({name})" for name in ("lead_time", "patient_noshow_rate")
    }
    summary = (
        store.read(horizons)
        .groupBy("horizon")
        .agg(*aliased_columns({**count_exprs, **mean_exprs}))
    )
    records = [
        {"horizon": horizon, "origin": origin} for horizon, origin in origins.items()
    ]
    report_df = create_local_df(
        spark, records, {"horizon": "int", "origin": "string"}
    ).join(summary, "horizon", "left")
    return derive_columns(
        report_df, {name: f"coalesce({name}, 0)" for name in count_exprs}
    )
