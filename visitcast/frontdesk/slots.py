"""Estimate no-show risk per slot and match high-risk slots to patients by acuity."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from visitcast.evaluation.thresholds import DEFAULT_THRESHOLD
from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.functions.numbers import double_literal, is_finite
from visitcast.operators.slices import Slices
from visitcast.session import run_concurrently
from visitcast.sources.storage import materialize

_IS_CANDIDATE = f"clinic_id IS NOT NULL AND {is_finite('acuity_score')}"


def slot_load(entries_df: DataFrame, risks_df: DataFrame) -> DataFrame:
    """Aggregate entry counts and expected no-shows by clinic, date, hour and category."""
    agg_exprs = {
        "entry_count": "count(*)",
        "scored_count": "count(probability)",
        "expected_noshows": "coalesce(sum(probability), 0)",
        "max_risk": "max(probability)",
    }
    scored_df = entries_df.withColumnRenamed("entry_date", "slot_date").join(
        risks_df, "appointment_id", "left"
    )
    return scored_df.groupBy("clinic_id", "slot_date", "slot_hour", "category").agg(
        *aliased_columns(agg_exprs)
    )


def top_patients_by_acuity(patients_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each clinic's top ``limit`` patients with their ``acuity_rank``, ranked by descending acuity, then ID.

    Spark applies the limit within each task before the shuffle, so a very large clinic does not cause skew.
    """
    rank_expr = "row_number() OVER (PARTITION BY clinic_id ORDER BY acuity_score DESC, patient_id)"
    return derive_columns(
        patients_df.filter(_IS_CANDIDATE), {"acuity_rank": rank_expr}
    ).filter(f"acuity_rank <= {limit}")


def assign_split_slots(
    entries_df: DataFrame,
    risks_df: DataFrame,
    patients_df: DataFrame,
    today: date,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Match each clinic's upcoming high-risk slots to its patients, in descending order of risk and acuity."""
    upcoming_df = entries_df.filter(f"entry_date >= DATE '{today}'").selectExpr(
        "appointment_id", "clinic_id", "entry_date AS slot_date"
    )
    high_risk_df = upcoming_df.join(
        risks_df.filter(f"probability >= {double_literal(threshold)}"), "appointment_id"
    )
    candidates_df = patients_df.filter(_IS_CANDIDATE).select(
        "clinic_id", "patient_id", "acuity_score"
    )
    ranked_slots_df, ranked_patients_df = run_concurrently(
        entries_df.sparkSession,
        [
            lambda: _rank_within_clinic(
                materialize(high_risk_df), "probability", "appointment_id"
            ),
            partial(_rank_within_clinic, candidates_df, "acuity_score", "patient_id"),
        ],
    )
    assignments_df = ranked_slots_df.join(
        ranked_patients_df, ["clinic_id", "slot_rank"], "left"
    )
    return assignments_df.select(*ranked_slots_df.columns, "patient_id", "acuity_score")


def _rank_within_clinic(rows: DataFrame, score: str, row_id: str) -> DataFrame:
    slices = Slices.cut(
        derive_columns(rows, {"falling": f"-{score}"}),
        ["clinic_id"],
        ["falling", row_id],
    )
    return derive_columns(
        slices.numbered("slot_rank", start=1), {"slot_rank": "int(slot_rank)"}
    ).drop("falling")
