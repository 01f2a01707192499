"""Column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_id() -> Column:
    """Cast ``doc_id`` to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Cast ``text`` to string, which also handles a ``NullType`` column."""
    return F.col("text").cast("string").alias("text")


def document_key() -> Column:
    """Build the composite document ``key``, a struct of ``doc_id`` and ``text_hash``.

    Rows with a duplicate or null ID remain distinct documents if their texts differ. Struct fields are
    compared null-safely, so joins on this key do not drop rows.
    """
    return F.struct(
        document_id(), F.xxhash64(document_text()).alias("text_hash")
    ).alias("key")


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is non-null and contains no null, NaN or infinite values."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)
