import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.made_up import (
    DOCUMENT_COLUMNS,
    EMBEDDING_COLUMNS,
    PAGE_COLUMNS,
    sort_rows,
    generate_text,
    write,
)
from tests.llm.test_jaccard_join import brute_force as jaccard_by_brute_force
from visitcast.llm import queries, queries_sql

QUERIES_WITH_SQL = [
    (queries.top_k_search, queries_sql.TOP_K_SEARCH),
    (queries.line_dedup, queries_sql.LINE_DEDUP),
    (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
    (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
]


@pytest.fixture(scope="module", params=["given", "odd"])
def data_dir(request, tmp_path_factory):
    if request.param == "given":
        return request.getfixturevalue("small_dir")
    input_dir = tmp_path_factory.mktemp("odd")
    texts = [
        None,
        "",
        "\n",
        *(
            f" Menu\r\n{generate_text(i % 7, 20, 'bb').title()}\n\n{generate_text(i, 5)}\n"
            for i in range(30)
        ),
    ]
    vectors = [
        None,
        [1.0, None],
        [np.nan, 1.0],
        *np.random.default_rng(1).integers(-2, 3, (60, 2)).tolist(),
    ]
    write(input_dir, "documents", DOCUMENT_COLUMNS, list(enumerate(texts, -3)))
    write(
        input_dir,
        "embeddings",
        EMBEDDING_COLUMNS,
        [(25 * i, vector) for i, vector in enumerate(vectors)],
    )
    return write(
        input_dir,
        "pages",
        PAGE_COLUMNS,
        [(i, None, [None, "", "é" * 500, "a" * 999][i % 4]) for i in range(12)],
    )


def read_documents(input_dir):
    return (
        pq.read_table(f"{input_dir}/documents.parquet").to_pandas().set_index("doc_id")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_duckdb_query(data_dir, statement)
    )


def test_lm_scoring_baseline_matches_sql_and_model_beats_it_on_holdout(
    spark, small_dir
):
    scores = queries.lm_scoring(spark, small_dir).toArrow()
    assert_same_rows(
        scores.drop_columns("score"),
        run_duckdb_query(small_dir, queries_sql.ADD_ONE_TOKEN_SCORES),
    )
    held_out = scores.filter(scores["held_out"])
    assert np.sum(held_out["base_score"]) < np.sum(held_out["score"]) < 0


def test_language_id_predicts_holdout_without_label_leakage(spark, small_dir, tmp_path):
    documents = read_documents(small_dir)
    predictions = queries.language_id(spark, small_dir).toArrow()
    labelled = predictions.to_pandas().join(documents, "doc_id")
    assert list(labelled.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labelled.doc_id
    ]
    assert (labelled.lang == labelled.lang_pred)[
        labelled.held_out
    ].mean() > 0.97 and labelled.score.between(0, 1).all()

    mislabelled = labelled.assign(lang=labelled.lang.mask(labelled.held_out, "xx"))
    input_dir = write(
        tmp_path,
        "documents",
        DOCUMENT_COLUMNS,
        mislabelled[list(DOCUMENT_COLUMNS)].values.tolist(),
    )
    assert_same_rows(queries.language_id(spark, input_dir).toArrow(), predictions)


def test_packed_chunk_checksums_match_reference_tokenizer(
    spark, small_dir, tokenizer_dir
):
    rows = queries.sequence_packing(spark, small_dir).collect()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_NAME))
    expected = []
    for doc_id, text in read_documents(small_dir).text.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = {
            start: token_ids[start : start + 4096]
            for start in range(0, len(token_ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks.items()
        ]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    assert sum(row.length for row in rows) > 0.98 * 4096 * len(
        {row.sequence_id for row in rows}
    )


def test_jaccard_join_matches_brute_force(spark, tiny_dir):
    actual = (
        queries.jaccard_join(spark, tiny_dir)
        .select("doc_id", "n_links", "class_id")
        .collect()
    )
    assert sort_rows(actual) == jaccard_by_brute_force(
        list(read_documents(tiny_dir).text.items())
    )


def test_embedding_dedup_link_counts_match_brute_force(spark, small_dir):
    embeddings = (
        pq.read_table(f"{small_dir}/embeddings.parquet")
        .to_pandas()
        .sort_values("vec_id")
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    labels = embeddings.label.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = queries.embedding_dedup(spark, small_dir).orderBy("vec_id").toArrow()
    assert actual.column_names == ["vec_id", "n_links", "component_id", "kept"]
    np.testing.assert_equal(
        actual["n_links"],
        ((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)).sum(1) - 1,
    )


def test_source_mixing_covers_all_documents_without_python_udfs(
    spark, small_dir, capsys
):
    mixture_df = queries.source_mixing(spark, small_dir)
    mixture_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    doc_lengths = mixture_df.toArrow().to_pandas().groupby("doc_id").length.sum()
    assert (
        doc_lengths.to_dict()
        == (read_documents(small_dir).text.str.len() + 1).to_dict()
    )
