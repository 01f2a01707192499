import base64
import random
import string
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_COLUMNS,
    SYLLABLES,
    create_test_df,
    sort_rows,
    generate_text,
)
from visitcast.llm import stages
from visitcast.sources.storage import materialize


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    return results


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_stage_transforms_previous_stage_output(spark):
    valid = [
        (
            i,
            f"Shared footer\n{generate_text(i, 400)}",
            "aa",
            "web" if i < 60 else f"site {i % 4}",
        )
        for i in range(80)
    ]
    invalid = [(100, None, "aa"), (101, ""), (102, "12 34", "aa"), (103, "文字 文字")]
    duplicates = [(200 + i, generate_text(200, 50), "aa", "site 1") for i in range(12)]
    near_duplicates = [
        (300, generate_text(300, 200), "aa", "site 2"),
        (301, generate_text(300, 200) + " more", "aa", "site 3"),
    ]
    edge_cases = [
        (None, generate_text(400, 30), None, None),
        (401, generate_text(401, 3000), "aa", "site 0"),
        valid[70],
    ]
    docs = create_test_df(
        spark,
        DOCUMENT_COLUMNS,
        valid + invalid + duplicates + near_duplicates + edge_cases,
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    results = run_stages(spark, docs)
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["language_id"] == Counter(
        row[0] for row in valid + duplicates + near_duplicates + edge_cases
    )
    assert set(id_counts["language_id"] - id_counts["line_dedup"]) == set(
        range(201, 212)
    )
    assert [row.doc_id for row in results["line_dedup"] if "footer" in row.text] == [0]
    assert id_counts["line_dedup"] - id_counts["jaccard_join"] == {70: 1, 301: 1}
    assert {
        doc_id < 60 for doc_id in id_counts["jaccard_join"] - id_counts["source_mixing"]
    } == {True}
    assert (
        set(id_counts["sequence_packing"]) == set(id_counts["source_mixing"])
        and id_counts["sequence_packing"][401] > 1
    )
    for row in (row for rows in list(results.values())[:-1] for row in rows):
        assert list(row.asDict()) == docs.columns and (row.lang, row.n_chars) == (
            "aa",
            len(row.text),
        )
        assert all(row[name] == f"extra {name}" for name in CONFLICTING_COLUMN_NAMES)


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_input_returns_no_rows(spark):
    assert not any(
        run_stages(spark, create_test_df(spark, DOCUMENT_COLUMNS, [])).values()
    )


@pytest.mark.parametrize(
    "stage",
    [stages.drop_repeated_lines, stages.drop_near_copies, stages.balance_sources],
)
def test_downstream_stages_preserve_null_and_empty_texts(spark, stage):
    docs = create_test_df(
        spark,
        DOCUMENT_COLUMNS,
        [(None, None), (None, None), (1, None), (2, ""), (3, " ")],
    )
    assert sort_rows(stage(spark, docs, "unused").collect()) == sort_rows(
        docs.collect()
    )


def test_drops_gibberish_and_unknown_latin_script_languages_but_keeps_short_texts(
    spark,
):
    rng = random.Random(1)
    # Synthetic samples: random letters, base64-encoded random bytes, and one sentence each in Finnish and Polish.
    unknown_texts = [
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(200)
        ),
        base64.b64encode(rng.randbytes(900)).decode(),
        "Tänään on kaunis aamu ja menen ostamaan torilta tuoreita mansikoita ennen sadetta.",
        "Ten stary dom na wzgórzu ma zielone okna i czerwony dach, a przed nim rosną drzewa.",
    ]
    labelled_rows = [
        (generate_text(i, 200, lang), lang) for lang in SYLLABLES for i in range(20)
    ]
    short_rows = [
        (generate_text(100 + n_words, n_words, lang), None)
        for lang in SYLLABLES
        for n_words in (1, 2, 3, 5)
    ]
    rows = [
        (i, *row)
        for i, row in enumerate(
            labelled_rows + short_rows + [(text, None) for text in unknown_texts]
        )
    ]
    filtered_df = stages.keep_known_languages(
        spark, create_test_df(spark, DOCUMENT_COLUMNS, rows), "unused"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(labelled_rows + short_rows))
    )


def test_keeps_all_texts_with_letters_when_corpus_is_unlabelled(spark):
    filtered_df = stages.keep_known_languages(
        spark,
        create_test_df(spark, DOCUMENT_COLUMNS, [(1, "word"), (2, "12"), (3, None)]),
        "unused",
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_deduplicates_and_packs_sample_documents(spark, tiny_dir):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, tiny_dir).collect()}
    documents = pq.read_table(f"{tiny_dir}/documents.parquet").to_pandas()
    packed_docs = documents[documents.doc_id.isin(packed_ids)]
    assert packed_docs.text.is_unique and len(packed_docs) > 0.75 * len(documents)
