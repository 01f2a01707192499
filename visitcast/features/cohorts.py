"""Cohort-level statistics, used to impute features for patients with little or no history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.features.booking import IS_MORNING, IS_WEEKEND
from visitcast.features.visits import TIME_ORDER
from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.functions.numbers import ratio
from visitcast.operators.lookup import join_summary, skew_safe_join

_RULE_COHORT_EXPR = (
    "int(2 * least(greatest(age, 0) div 20, 4) + if(gender = 'M', 1, 0))"
)
_MONTHLY_RATES = ", ".join(
    f"avg(if(appointment_month = {month}, label, NULL))" for month in range(1, 13)
)
_PROFILE_AGGS = {
    "cohort_size": "count(*)",
    "avg_noshow_rate": "avg(label)",
    "avg_age": "avg(age)",
}
_RATE_AGGS = {
    "scholarship_rate": "avg(scholarship)",
    "hypertension_rate": "avg(hypertension)",
    "diabetes_rate": "avg(diabetes)",
    "alcoholism_rate": "avg(alcoholism)",
    "avg_lead_time": "avg(lead_time)",
    "lead_time_std": "stddev_samp(lead_time)",
    "weekend_noshow_rate": f"coalesce(avg(if({IS_WEEKEND}, label, NULL)), 0D)",
    "morning_noshow_rate": f"coalesce(avg(if({IS_MORNING}, label, NULL)), 0D)",
    "afternoon_noshow_rate": f"coalesce(avg(if({IS_MORNING}, NULL, label)), 0D)",
    "seasonal_noshow_rate": f"array_compact(array({_MONTHLY_RATES}))",
    "sms_response_rate": "coalesce(avg(if(sms_received = 1, 1 - label, NULL)), 0.5D)",
}
_MEAN_MONTHLY_RATE = (
    "reduce(seasonal_noshow_rate, 0D, (a, b) -> a + b) / size(seasonal_noshow_rate)"
)

# History column -> the cohort statistic used to impute it.
IMPUTATION_SOURCES = {
    "patient_noshow_rate": "avg_noshow_rate",
    "patient_noshow_rate_last_3": "avg_noshow_rate",
    "patient_noshow_rate_last_5": "avg_noshow_rate",
    "avg_lead_time": "avg_lead_time",
    "weekend_noshow_rate": "weekend_noshow_rate",
    "morning_noshow_rate": "morning_noshow_rate",
    "afternoon_noshow_rate": "afternoon_noshow_rate",
    "peak_hour_noshow_rate": "morning_noshow_rate",
    "off_peak_noshow_rate": "afternoon_noshow_rate",
    "seasonal_noshow_rate": "seasonal_noshow_rate",
    "sms_response_rate": "sms_response_rate",
}
_NEVER_BLENDED = ("avg_lead_time", "peak_hour_noshow_rate", "off_peak_noshow_rate")


def with_rule_cohort(df: DataFrame) -> DataFrame:
    """Add ``cohort`` 0..9: twice the 20-year age band (0 if unknown), plus 1 for gender 'M'."""
    return derive_columns(df, {"cohort": _RULE_COHORT_EXPR})


def group_statistics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the 15 summary statistics for each group of visits.

    ``seasonal_noshow_rate`` is the unweighted mean over months with visits. Ties for
    ``common_gender`` resolve to the lowest value.
    """
    stats = df.groupBy(*group_cols).agg(
        *aliased_columns({**_PROFILE_AGGS, **_RATE_AGGS})
    )
    gender_modes = (
        df.filter("gender IS NOT NULL")
        .groupBy(*group_cols, "gender")
        .count()
        .groupBy(*group_cols)
        .agg(F.expr("min(struct(-count, gender)).gender AS common_gender"))
    )
    profiles = derive_columns(stats, {"seasonal_noshow_rate": _MEAN_MONTHLY_RATE})
    return profiles.join(gender_modes, list(group_cols), "left").select(
        *group_cols, *_PROFILE_AGGS, "common_gender", *_RATE_AGGS
    )


def with_cohort_imputation(
    df: DataFrame, cohort_stats: DataFrame, cohort_col: str
) -> DataFrame:
    """Impute history features from cohort statistics for rows with fewer than two prior visits.

    Rows with no prior visit take the cohort value. Rows with exactly one average the patient and cohort
    values, except for ``_NEVER_BLENDED`` columns. ``cohort_stats`` has one row per horizon and ``cohort_col`` value.
    """
    join_keys = ["horizon", cohort_col]
    stat_aliases = {f"_cohort_{name}": name for name in IMPUTATION_SOURCES.values()}
    imputation_exprs = {}
    for feature in filter(IMPUTATION_SOURCES.get, df.columns):
        stat_col = f"_cohort_{IMPUTATION_SOURCES[feature]}"
        single_visit_expr = (
            feature if feature in _NEVER_BLENDED else f"({feature} + {stat_col}) / 2"
        )
        imputation_exprs[feature] = (
            f"CASE total_appointments WHEN 0 THEN {stat_col} WHEN 1 THEN {single_visit_expr} ELSE {feature} END"
        )
    joined = join_summary(
        df, cohort_stats.select(*join_keys, *aliased_columns(stat_aliases)), join_keys
    )
    return derive_columns(joined, imputation_exprs).drop(*stat_aliases)


def with_first_cohort(df: DataFrame, cohort_col: str) -> DataFrame:
    """Overwrite ``cohort_col`` with its value from the earliest visit per horizon and patient."""
    join_keys = ["horizon", "patient_id"]
    first_cohorts = df.groupBy(*join_keys).agg(
        F.min_by(cohort_col, F.struct(*TIME_ORDER)).alias(cohort_col)
    )
    return skew_safe_join(
        df.drop(cohort_col), first_cohorts, join_keys, spread_by="appointment_id"
    )


def leakage_report(df: DataFrame, cohort_col: str) -> DataFrame:
    """Compute train, test and overall no-show rates per horizon and cohort, split on ``is_train``.

    ``fill_rate`` is the leakage-free imputation value: the cohort's training rate, falling back to the horizon's.
    """
    agg_exprs = {
        "train_rows": "count_if(is_train)",
        "test_rows": "count_if(NOT is_train)",
        "train_rate": "avg(if(is_train, label, NULL))",
        "test_rate": "avg(if(is_train, NULL, label))",
        "all_rate": "avg(label)",
        "train_no_shows": "count_if(is_train AND label = 1)",
    }
    horizon_rate = ratio(
        "sum(train_no_shows) OVER (PARTITION BY horizon)",
        "sum(train_rows) OVER (PARTITION BY horizon)",
    )
    rates = df.groupBy("horizon", cohort_col).agg(*aliased_columns(agg_exprs))
    return derive_columns(
        rates, {"fill_rate": f"coalesce(train_rate, {horizon_rate})"}
    ).drop("train_no_shows")
