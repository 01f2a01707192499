import pytest

from tests.comparing import assert_same_rows
from visitcast.llm import queries

QUERIES = [
    queries.top_k_search,
    queries.language_id,
    queries.line_dedup,
    queries.sequence_packing,
    queries.embedding_dedup,
    queries.warc_round_trip,
    queries.substring_dedup,
    queries.jaccard_join,
    queries.lm_scoring,
    queries.source_mixing,
]


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    env = spark.sparkContext._jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_result_is_recomputed_after_executor_loss(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert len(expected)
    assert_same_rows(result_df.toArrow(), expected)
