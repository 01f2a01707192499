"""Pipeline from raw documents to packed training sequences, materializing each stage before the next one starts."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.llm import stages
from visitcast.sources.storage import materialize
from visitcast.sources.tables import get_table_path

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.drop_repeated_lines),
    ("jaccard_join", stages.drop_near_copies),
    ("source_mixing", stages.balance_sources),
    ("sequence_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, by way of Parquet tables in the shared folder."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
