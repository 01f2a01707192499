"""Parse JSON with mixed-type fields using Spark's ``variant`` type.

Unlike a fixed schema, a variant distinguishes a missing field from a null one and the number 5 from the
string "5". Except for :func:`with_json_object`, functions take and return SQL expressions.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions.formulas import derive_without_pushdown

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_json_object(df: DataFrame, output_col: str, json_expr: str) -> DataFrame:
    """Parse ``json_expr`` into a variant column that is null unless the input is exactly one complete JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is also
    wrapped in an array, followed by its own hash: the second element equals the hash only if there is no
    trailing content. For duplicate keys, the last value is kept.
    """
    sentinel = f"string(xxhash64({json_expr}))"
    is_single_value = f"get_json_object(concat('[', {json_expr}, ',', {sentinel}, ']'), '$[1]') = {sentinel}"
    parse_expr = rf"if({json_expr} RLIKE r'\A\s*\{{' AND {is_single_value}, try_parse_json({json_expr}), NULL)"
    # Duplicate keys can only be allowed by a session config read at planning time, so plan in an isolated session.
    planning_session = df.sparkSession.newSession()
    planning_session.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return _rebind_to_session(
        df.sparkSession,
        derive_without_pushdown(
            _rebind_to_session(planning_session, df), {output_col: parse_expr}
        ),
    )


def get_field(variant: str, path: str) -> str:
    """Extract the variant at ``path``, returning SQL null if it is missing and a variant null for a JSON null."""
    return f"try_variant_get({variant}, '{path}')"


def get_array_fields(variant: str, path: str, *field_names: str) -> str:
    """Extract the array at ``path`` as structs of the given variant fields, or null if it is not an array."""
    fields_ddl = ", ".join(f"{name}: variant" for name in field_names)
    return f"try_variant_get({variant}, '{path}', 'array<struct<{fields_ddl}>>')"


def is_object(variant: str) -> str:
    """Check whether the variant is a JSON object."""
    return f"(try_cast({variant} AS struct<any_member: variant>) IS NOT NULL)"


def number(variant: str, default: str = "NULL") -> str:
    """Cast a JSON number to double, returning ``default`` if it is missing and null for any other type."""
    is_numeric = f"left(schema_of_variant({variant}), 3) IN ('BIG', 'DEC', 'DOU')"
    return f"CASE WHEN {variant} IS NULL THEN {default} WHEN {is_numeric} THEN double({variant}) END"


def as_bigint(variant: str) -> str:
    """Cast a JSON integer to bigint, returning null for anything else."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', bigint({variant}), NULL)"


def string(variant: str, default: str = "NULL") -> str:
    """Extract a JSON string, returning ``default`` if it is missing and null for any other type."""
    is_string = f"schema_of_variant({variant}) = 'STRING'"
    return f"CASE WHEN {variant} IS NULL THEN {default} WHEN {is_string} THEN string({variant}) END"


def _rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame's plan to another session of the same Spark application."""
    view_name = f"visitcast_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
