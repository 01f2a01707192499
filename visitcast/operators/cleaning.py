"""Column name standardization and missing value imputation."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from visitcast.functions.formulas import derive_columns, aliased_columns, quoted
from visitcast.functions.numbers import double_literal, finite_or_null, is_finite
from visitcast.functions.text import SNAKE_CASE_STEPS, UNNAMED
from visitcast.operators.lookup import join_summary, skew_safe_join
from visitcast.operators.quantiles import exact_quantiles

# Imputation strategy -> statistics to try, in order, before falling back to the constant.
_FALLBACKS = {
    "constant": [],
    "mean": ["_mean"],
    "median": ["_median"],
    "group_mean": ["_group_mean", "_mean"],
}

# Scaling by a power of two preserves precision and keeps the sum of very large values from overflowing.
_MEAN = "avg(_finite / pow(2, 64)) * pow(2, 64)"


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case. Raise ``ValueError`` if this would produce duplicate names."""
    names = []
    for name in df.columns:
        for pattern, replacement in SNAKE_CASE_STEPS:
            name = re.sub(pattern, replacement, name)
        names.append(name.lower() or UNNAMED)
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named: {', '.join(duplicates)}")
    return df.toDF(*names)


def value_kind_sql(column: str) -> str:
    """Return a SQL expression that classifies a number as 'null', 'nan', 'infinite' or 'finite'."""
    value_expr = quoted(column)
    return (
        f"CASE WHEN {value_expr} IS NULL THEN 'null' WHEN isnan({value_expr}) THEN 'nan'"
        f" WHEN {is_finite(value_expr)} THEN 'finite' ELSE 'infinite' END"
    )


def fill_missing_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values with 0, preserving each column's type."""
    fill_exprs = {}
    for name in columns:
        is_fractional = isinstance(df.schema[name].dataType, FractionalType)
        fill_exprs[name] = (
            f"coalesce({finite_or_null(quoted(name)) if is_fractional else quoted(name)}, 0)"
        )
    return derive_columns(df, fill_exprs)


def impute(
    df: DataFrame,
    column: str,
    strategies: Mapping[str, str],
    row_id: str,
    group_cols: Sequence[str] = (),
    fill_value: float = 0.0,
) -> DataFrame:
    """Add a copy of ``column`` per ``{name: strategy}``, with null, NaN and infinite values imputed.

    Supports 'constant', 'mean', 'median' (exact) and 'group_mean', which uses the global mean for null
    group keys and groups with no finite values. All use ``fill_value`` if the column has no finite values.
    """
    unknown = set(strategies.values()) - set(_FALLBACKS)
    if unknown:
        raise ValueError(f"Unknown imputation strategies: {', '.join(sorted(unknown))}")
    required_stats = {
        statistic
        for strategy in strategies.values()
        for statistic in _FALLBACKS[strategy]
    }
    finite_df = with_stats_df = derive_columns(
        df, {"_finite": f"double({finite_or_null(quoted(column))})"}
    )
    if "_group_mean" in required_stats:
        group_means_df = finite_df.groupBy(*group_cols).agg(
            *aliased_columns({"_group_mean": _MEAN})
        )
        with_stats_df = skew_safe_join(
            with_stats_df, group_means_df, group_cols, spread_by=row_id
        )
    if "_mean" in required_stats:
        with_stats_df = join_summary(
            with_stats_df, finite_df.agg(*aliased_columns({"_mean": _MEAN}))
        )
    if "_median" in required_stats:
        with_stats_df = join_summary(
            with_stats_df,
            exact_quantiles(finite_df, "_finite", {"_median": 0.5}, row_id),
        )
    fill_exprs = {
        name: f"coalesce({', '.join(['_finite', *_FALLBACKS[strategy], double_literal(fill_value)])})"
        for name, strategy in strategies.items()
    }
    return derive_columns(with_stats_df, fill_exprs).drop("_finite", *required_stats)
