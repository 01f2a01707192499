"""Helpers for deriving columns from SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 1 << 20


def derive_columns(df: DataFrame, *projections: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from ``{name: expression}`` mappings; each may reference columns from earlier ones."""
    for projection in projections:
        df = df.withColumns({name: F.expr(expr) for name, expr in projection.items()})
    return df


def aliased_columns(exprs: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def partition_clause(columns: Sequence[str]) -> str:
    """Build a window's ``PARTITION BY`` clause, or an empty string if there are no partition columns."""
    return f"PARTITION BY {', '.join(map(quoted, columns))}" if columns else ""


def derive_without_pushdown(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add expensive columns in order, blocking predicate pushdown so that later filters do not re-evaluate them.

    Spark pushes a filter below a projection by inlining the projected expression once per reference.
    It cannot do so through a generator, so each expression is wrapped in one.
    """
    return derive_columns(
        df, *({name: f"explode(array({expr}))"} for name, expr in exprs.items())
    )


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or partitions.

    Spark fuses a chain of projections and broadcast joins into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes. A no-op coalesce breaks the chain but still allows predicate pushdown and column pruning.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def split_codegen_methods(df: DataFrame, flag_col: str) -> DataFrame:
    """Make Spark compile subsequent expressions into many small methods, preserving the rows and their order.

    Use this between windows, where :func:`break_codegen_stage` would add a shuffle. Whole-stage codegen skips any
    projection containing a lambda, so the boolean ``flag_col``, which must be used downstream, is passed through one.
    """
    return derive_columns(
        df, {flag_col: f"exists(array({quoted(flag_col)}), value -> value)"}
    )


def first_matching_label(conditions: Mapping[str, str], default: str = "NULL") -> str:
    """Build an expression for the first label in ``{label: condition}`` whose condition is true."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {default} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array expression of all labels in ``{label: condition}`` whose condition is true."""
    label_exprs = (
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(label_exprs)}))"
