"""The feature table: 39 features and the label for each horizon and visit."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from visitcast.features.booking import (
    lead_time_tails,
    with_health_features,
    with_tail_flags,
    with_timing_features,
)
from visitcast.features.clusters import (
    PatientClusters,
    count_profiles,
    with_profile_columns,
)
from visitcast.features.cohorts import (
    group_statistics,
    with_cohort_imputation,
    with_first_cohort,
    with_rule_cohort,
)
from visitcast.features.history import (
    HISTORY_FEATURES,
    with_history,
    with_default_history,
)
from visitcast.features.scores import with_interaction_scores, with_risk_flags
from visitcast.features.visits import horizon_rows
from visitcast.functions.formulas import break_codegen_stage
from visitcast.functions.times import timestamp_literal
from visitcast.operators.cleaning import fill_missing_with_zero
from visitcast.operators.sizing import materialize_summary
from visitcast.session import run_concurrently
from visitcast.sources.storage import materialize

KEY_COLUMNS = {
    "horizon": "int",
    "appointment_id": "bigint",
    "patient_id": "bigint",
    "appointment_ts": "timestamp_ntz",
    "label": "int",
}

# Model input columns and their storage types, in the order the model expects.
FEATURE_COLUMNS = {
    "days_until_appointment": "int",
    "lead_time": "double",
    "lead_time_squared": "double",
    "patient_noshow_rate": "double",
    "patient_noshow_rate_last_3": "double",
    "patient_noshow_rate_last_5": "double",
    "days_since_last_appointment": "int",
    "total_appointments": "bigint",
    "appointment_frequency": "double",
    "no_show_streak": "bigint",
    "show_streak": "bigint",
    "prev_appointment_was_noshow": "int",
    "noshow_rate_trend": "double",
    "high_risk_patient": "int",
    "recent_high_risk": "int",
    "is_child": "int",
    "is_teen": "int",
    "is_elderly": "int",
    "rush_appointment": "int",
    "planned_appointment": "int",
    "scholarship": "int",
    "age": "int",
    "alcoholism": "int",
    "multiple_conditions": "int",
    "health_score": "double",
    "sms_lead_time": "double",
    "late_sms": "int",
    "risk_score": "double",
    "accessibility_score": "int",
    "engagement_score": "double",
    "seasonal_risk": "double",
    "time_risk": "double",
    "is_weekend_appointment": "int",
    "is_morning_appointment": "int",
    "is_rush_hour_appointment": "int",
    "sms_response_rate": "double",
    "weekend_noshow_rate": "double",
    "morning_noshow_rate": "double",
    "seasonal_noshow_rate": "double",
}
FEATURES = tuple(FEATURE_COLUMNS)


@dataclass(frozen=True)
class FeatureOptions:
    """Options for building features.

    Attributes:
        learned_clusters: Impute sparse history from k-means clusters rather than age-and-gender cohorts.
        use_history: If False, treat every patient as new and impute their history features from
            the group of their first visit.
        fit_until: Fit clusters, group statistics and lead-time tails only on visits before this
            cutoff, to prevent label leakage from the test period. Defaults to using all visits.
    """

    learned_clusters: bool = True
    use_history: bool = True
    fit_until: date | None = None

    @property
    def group(self) -> str:
        """The name of the column that holds a row's cluster or cohort id."""
        return "cluster_id" if self.learned_clusters else "cohort"


LEARNED_CLUSTERS = FeatureOptions()
RULE_COHORTS = FeatureOptions(learned_clusters=False)


@dataclass(frozen=True)
class FittedFeatureParams:
    """Parameters fitted on each horizon's visits, which must be reused for scoring."""

    options: FeatureOptions
    tails: DataFrame
    statistics: DataFrame
    clusters: PatientClusters | None


def build_features(
    rows: DataFrame, options: FeatureOptions = LEARNED_CLUSTERS
) -> tuple[DataFrame, FittedFeatureParams]:
    """Return all features for labelled horizon rows, along with the fitted parameters.

    All horizons are computed in a single query plan.
    """
    train_rows = (
        rows.filter(f"appointment_ts < {timestamp_literal(options.fit_until)}")
        if options.fit_until
        else rows
    )

    def fit_groups() -> tuple[PatientClusters | None, DataFrame | None, DataFrame]:
        clusters = assignments = None
        if options.learned_clusters:
            profiles = count_profiles(rows)
            clusters = PatientClusters.fit(
                count_profiles(train_rows) if options.fit_until else profiles
            )
            assignments = clusters.assign(profiles)
        statistics = group_statistics(
            _with_cohort_or_cluster(train_rows, assignments), ["horizon", options.group]
        )
        return clusters, assignments, materialize_summary(statistics)

    history, tails, (clusters, assignments, statistics) = run_concurrently(
        rows.sparkSession,
        [
            partial(_with_patient_history, rows, rows, options),
            partial(lead_time_tails, train_rows),
            fit_groups,
        ],
    )
    params = FittedFeatureParams(options, tails, statistics, clusters)
    return (
        _finalize_features(_with_cohort_or_cluster(history, assignments), params),
        params,
    )


def transform_features(
    rows: DataFrame, past: DataFrame, params: FittedFeatureParams
) -> DataFrame:
    """Compute all features for new horizon rows, such as upcoming appointments, using ``past`` as history."""
    assignments = (
        params.clusters.assign(count_profiles(rows)) if params.clusters else None
    )
    return _finalize_features(
        _with_cohort_or_cluster(
            _with_patient_history(rows, past, params.options), assignments
        ),
        params,
    )


def model_table(rows: DataFrame, options: FeatureOptions) -> DataFrame:
    """Select the key columns, the group column and the 39 model features, filling missing features with 0."""
    return fill_missing_with_zero(
        break_codegen_stage(rows.select(*KEY_COLUMNS, options.group, *FEATURES)),
        FEATURES,
    )


def horizon_features(
    feed: DataFrame, horizon: int, options: FeatureOptions = RULE_COHORTS
) -> DataFrame:
    """Materialize one horizon's :func:`model_table` as a scratch table, for studies that don't persist features."""
    features_df, _ = build_features(horizon_rows(feed, horizons=[horizon]), options)
    return materialize(model_table(features_df, options))


def _with_patient_history(
    rows: DataFrame, past: DataFrame, options: FeatureOptions
) -> DataFrame:
    feature_names = [name for name in FEATURES if name in HISTORY_FEATURES]
    return (
        with_history(rows, feature_names, past)
        if options.use_history
        else with_default_history(rows, feature_names)
    )


def _with_cohort_or_cluster(
    rows: DataFrame, cluster_assignments: DataFrame | None
) -> DataFrame:
    return (
        with_rule_cohort(rows)
        if cluster_assignments is None
        else with_profile_columns(rows, cluster_assignments)
    )


def _finalize_features(rows: DataFrame, params: FittedFeatureParams) -> DataFrame:
    group_col = params.options.group
    if not params.options.use_history:
        rows = with_first_cohort(rows, group_col)
    rows = with_cohort_imputation(
        break_codegen_stage(rows), params.statistics, group_col
    )
    rows = with_health_features(
        with_timing_features(with_tail_flags(break_codegen_stage(rows), params.tails))
    )
    return with_interaction_scores(with_risk_flags(rows))
