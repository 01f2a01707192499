"""Cost-based decision threshold selection over 100 candidate thresholds.

To avoid a cross join of scores and thresholds, each score is binned by the highest threshold it
meets. The confusion matrices are then cumulative sums over the 100 bin counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.formulas import (
    derive_columns,
    aliased_columns,
    partition_clause,
)
from visitcast.functions.numbers import double_literal, flag, ratio
from visitcast.operators.lookup import join_summary
from visitcast.operators.sizing import materialize_summary
from visitcast.operators.versions import first_per_key
from visitcast.sources.storage import materialize

LAST_STEP = 99
DEFAULT_THRESHOLD = 0.3
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


@dataclass(frozen=True)
class Strategy:
    """An intervention for predicted no-shows, with a cost for each confusion matrix cell."""

    name: str
    fn_cost: float
    fp_cost: float
    tp_cost: float
    tn_cost: float

    def cost(self, prefix: str = "") -> str:
        """Return a SQL expression for the total cost, summed as integers so equal costs tie exactly."""
        costs = {
            cell: Fraction(str(getattr(self, f"{cell}_cost")))
            for cell in CONFUSION_COLUMNS
        }
        scale = math.lcm(*(cost.denominator for cost in costs.values()))
        return f"({' + '.join(f'{prefix}{cell} * {cost * scale}' for cell, cost in costs.items())}) / {scale}"

    def baseline(self) -> str:
        """Return a SQL expression for the cost of no intervention, where every no-show is a false negative."""
        return f"(tp + fn) * {double_literal(self.fn_cost)}"

    def savings(self) -> str:
        """Return a SQL expression for the fraction of baseline cost saved, which is 0 if the baseline is 0."""
        return ratio(
            f"{self.baseline()} - ({self.cost()})", f"abs({self.baseline()})", 0
        )


# Costs are in units of one unused slot. An unnecessary double booking costs 2. A call costs 0.1 for
# a false positive and recovers 40% of a slot for a true positive.
DOUBLE_BOOKING = Strategy("double_booking", fn_cost=1, fp_cost=2, tp_cost=0, tn_cost=0)
CALL = Strategy("call", fn_cost=1, fp_cost=0.1, tp_cost=0.6, tn_cost=0)
STRATEGIES = (DOUBLE_BOOKING, CALL)


def with_prediction(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``predicted_no_show``: 1 if the probability is at least the threshold."""
    return derive_columns(
        df, {"predicted_no_show": flag(f"probability >= {double_literal(threshold)}")}
    )


def confusion_counts(threshold: float, weight: str = "1") -> dict[str, str]:
    """Return SQL aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn`` at the given threshold."""
    predicted = f"int(probability >= {double_literal(threshold)})"
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return {
        cell: f"coalesce(sum(if({predicted} = {prediction} AND label = {label}, {weight}, 0)), 0)"
        for cell, (prediction, label) in cells.items()
    }


def step_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and ``step``, the index of the highest threshold met."""
    # Floating-point rounding can put the estimate off by one, so correct it against the actual thresholds.
    approx_step = f"int(probability * {LAST_STEP})"
    step = (
        f"{approx_step} + int(({approx_step} + 1) / {LAST_STEP}D <= probability)"
        f" - int({approx_step} / {LAST_STEP}D > probability)"
    )
    count_aggs = {
        "positives": "count_if(label = 1)",
        "negatives": "count_if(label = 0)",
    }
    return scored_df.groupBy(*by, *aliased_columns({"step": step})).agg(
        *aliased_columns(count_aggs)
    )


def sweep_from_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's confusion matrix at every threshold from its :func:`step_counts`."""
    partition_by = partition_clause(by)
    cumulative_window = (
        f"OVER ({partition_by} ORDER BY step DESC ROWS UNBOUNDED PRECEDING)"
    )
    counts_by_step = F.expr(
        "map_from_entries(collect_list((step, (positives, negatives)))) AS occupied"
    )
    return derive_columns(
        counts_df.groupBy(*by).agg(counts_by_step),
        {"step": f"explode(sequence(0, {LAST_STEP}))"},
        {
            name: f"coalesce(occupied[step].{name}, 0)"
            for name in ("positives", "negatives")
        },
        {
            "tp": f"sum(positives) {cumulative_window}",
            "fp": f"sum(negatives) {cumulative_window}",
        },
        {
            "fn": f"sum(positives) OVER ({partition_by}) - tp",
            "tn": f"sum(negatives) OVER ({partition_by}) - fp",
            "threshold": f"step / {LAST_STEP}D",
        },
    ).select(*by, "step", "threshold", *CONFUSION_COLUMNS)


def sweep_thresholds(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's confusion matrix at every threshold ``step / 99``."""
    return sweep_from_counts(step_counts(scored_df, by), by)


def precision_recall_curve(sweep_df: DataFrame) -> DataFrame:
    """Add ``precision`` and ``recall`` to a threshold sweep, using 0 where they are undefined."""
    return derive_columns(
        sweep_df,
        {"precision": ratio("tp", "tp + fp", 0), "recall": ratio("tp", "tp + fn", 0)},
    )


def savings_curves(
    sweep_df: DataFrame, strategies: Sequence[Strategy] = STRATEGIES
) -> DataFrame:
    """Explode a threshold sweep by ``strategy``, adding ``model_cost``, ``baseline_cost`` and ``savings``."""
    cost_structs = (
        f"('{strategy.name}' AS strategy, {strategy.cost()} AS model_cost,"
        f" {strategy.baseline()} AS baseline_cost, {strategy.savings()} AS savings)"
        for strategy in strategies
    )
    return sweep_df.selectExpr("*", f"inline(array({', '.join(cost_structs)}))")


def best_thresholds(
    sweep_df: DataFrame, by: Sequence[str], strategies: Sequence[Strategy] = STRATEGIES
) -> DataFrame:
    """Return the minimum-cost step per group and strategy (the lowest on ties). Undefined rates are null."""
    best_df = first_per_key(
        savings_curves(sweep_df, strategies), [*by, "strategy"], ["model_cost", "step"]
    )
    rates = {
        "recall": ratio("tp", "tp + fn"),
        "specificity": ratio("tn", "tn + fp"),
        "precision": ratio("tp", "tp + fp"),
    }
    return best_df.select(
        *by,
        "strategy",
        "step",
        "threshold",
        "savings",
        *CONFUSION_COLUMNS,
        *aliased_columns(rates),
    )


def local_thresholds(
    scored_df: DataFrame, location_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each location's best step per group and strategy, and its savings at the network-wide best step."""
    keys = [location_col, *by]
    counts_df = materialize(step_counts(scored_df, keys))
    totals = {name: f"sum({name})" for name in ("positives", "negatives")}
    pooled_df = best_thresholds(
        sweep_from_counts(
            counts_df.groupBy(*by, "step").agg(*aliased_columns(totals)), by
        ),
        by,
    )
    network_df = materialize_summary(
        pooled_df.selectExpr(*by, "strategy", "step AS network_step")
    )
    curves_df = join_summary(
        savings_curves(sweep_from_counts(counts_df, keys)),
        network_df,
        [*by, "strategy"],
    )
    network_savings = F.expr("max(if(step = network_step, savings, NULL))")
    best_df = first_per_key(
        curves_df,
        [*keys, "strategy"],
        ["model_cost", "step"],
        network_savings=network_savings,
    )
    return _with_totals(best_df).select(
        *keys,
        "strategy",
        "score_count",
        "positives",
        "step",
        "threshold",
        "savings",
        "network_step",
        "network_savings",
    )


def backtest(scored_df: DataFrame, period_col: str, by: Sequence[str]) -> DataFrame:
    """Compute each period's savings at the threshold that minimised cost over all prior periods."""
    prior_window = (
        f"OVER (PARTITION BY {', '.join([*by, 'step'])} ORDER BY {period_col}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sweep_df = derive_columns(
        sweep_thresholds(scored_df, [*by, period_col]),
        {
            f"earlier_{cell}": f"sum({cell}) {prior_window}"
            for cell in CONFUSION_COLUMNS
        },
    ).filter("earlier_tp + earlier_fn > 0")
    cost_cases = " ".join(
        f"WHEN '{strategy.name}' THEN {strategy.cost('earlier_')}"
        for strategy in STRATEGIES
    )
    curves_df = derive_columns(
        savings_curves(sweep_df), {"earlier_cost": f"CASE strategy {cost_cases} END"}
    )
    best_df = first_per_key(
        curves_df, [*by, period_col, "strategy"], ["earlier_cost", "step"]
    )
    return _with_totals(best_df).select(
        *by,
        period_col,
        "strategy",
        "step",
        "threshold",
        "score_count",
        "positives",
        "tp",
        "fp",
        "savings",
    )


def with_decisions(
    open_scores: DataFrame, best_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the ``double_book`` and ``give_call`` flags using each group's :func:`best_thresholds`.

    Groups without an observed no-show have no thresholds, so both flags are false.
    """
    actions = {"double_book": DOUBLE_BOOKING.name, "give_call": CALL.name}
    pivot_aggs = {
        f"{name}_threshold": f"max(if(strategy = '{name}', threshold, NULL))"
        for name in actions.values()
    }
    thresholds_df = materialize_summary(
        best_df.filter("tp + fn > 0").groupBy(*by).agg(*aliased_columns(pivot_aggs))
    )
    decisions = {
        action: f"(probability >= {name}_threshold) IS TRUE"
        for action, name in actions.items()
    }
    return derive_columns(
        join_summary(with_prediction(open_scores), thresholds_df, by), decisions
    )


def _with_totals(df: DataFrame) -> DataFrame:
    return derive_columns(
        df, {"score_count": "tp + fp + fn + tn", "positives": "tp + fn"}
    )
