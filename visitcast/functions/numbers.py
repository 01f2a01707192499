"""Numeric helpers that are safe under ANSI mode. Functions take and return SQL expressions."""


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def ratio(numerator: str, denominator: str, default: str | float | None = None) -> str:
    """Return ``numerator / denominator`` as a double, falling back to ``default`` or null when undefined."""
    quotient = f"try_divide(double({numerator}), double({denominator}))"
    return quotient if default is None else f"coalesce({quotient}, double({default}))"


def is_finite(value: str) -> str:
    """Return true for a finite number, false for NaN or an infinity, and null for null."""
    return f"(abs(double({value})) < double('infinity'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def double_literal(value: float) -> str:
    """Format a Python float as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"
