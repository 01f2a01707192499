import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import DOCUMENT_COLUMNS, create_test_df, sort_rows, generate_text
from visitcast.llm import substring_dedup
from visitcast.llm.substring_dedup import (
    find_difference_cover,
    remove_repeated_passages,
)
from visitcast.llm.words import split_words


def brute_force(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    result = []
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        removed = {
            pos + i
            for pos in starts
            if first_doc_ids[tuple(words[pos : pos + window])] < doc_id
            for i in range(window)
        }
        spans = list(
            zip(
                sorted(removed - {i + 1 for i in removed}),
                sorted({i + 1 for i in removed} - removed),
                strict=True,
            )
        )
        kept_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ).decode()
        result.append((doc_id, len(words), len(removed), spans, kept_text))
    return sort_rows(result)


def run_substring_dedup(spark, rows, window=13):
    result = remove_repeated_passages(
        create_test_df(spark, DOCUMENT_COLUMNS, rows), window
    ).collect()
    return sort_rows(
        (*row[:3], list(map(tuple, row.removed_spans)), row.kept_text) for row in result
    )


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 16, 31])
def test_difference_cover_is_small_and_covers_all_offsets(period):
    cover = set(find_difference_cover(period).remainders)
    assert len(cover) <= 1.5 * period**0.5
    assert all(
        any({pos, (pos + offset) % period} <= cover for pos in range(period))
        for offset in range(period)
    )


def test_removes_window_length_duplicates_at_any_alignment_and_keeps_shorter_ones(
    spark,
):
    rows = []
    for case, (extra_words, left_offset, right_offset) in enumerate(
        np.ndindex(2, 7, 7)
    ):
        passage = [f"p{case}.{i}" for i in range(12 + extra_words)]
        rows += [
            (case, " ".join(["a"] * left_offset + passage)),
            (1000 + case, " ".join(["b"] * right_offset + passage)),
        ]
    actual = run_substring_dedup(spark, rows)
    assert actual == brute_force(rows, 13)
    assert Counter(row[2] for row in actual) == {0: 147, 13: 49}


@pytest.mark.parametrize("window", [1, 4, 13])
def test_substring_dedup_matches_brute_force(spark, any_part_size, window):
    rng = random.Random(window)
    passages = [generate_text(seed, rng.randint(3, 30), "bb") for seed in range(60)] + [
        "x " * 40,
        "É é",
        "A a",
    ]
    separators = [" ", "\n", " \t\v\f\r"]
    texts = [
        rng.choice(separators).join(rng.choices(passages, k=rng.randint(1, 6)))
        for _ in range(90)
    ]
    rows = list(
        zip(
            rng.sample(range(-100, 200), 123),
            [*texts, *[texts[0]] * 30, None, "", " \n"],
            strict=True,
        )
    )
    rows += [
        rows[5],
        (rows[6][0], texts[7]),
        (None, texts[8]),
        (-200, "y " * 40),
        (-200, "y " * 41),
    ]
    assert run_substring_dedup(spark, rows, window) == brute_force(rows, window)


def test_removes_duplicate_at_end_of_long_document(spark):
    text = " ".join(map(str, range(400_000)))
    actual = run_substring_dedup(spark, [(1, text[-7 * 60 :]), (2, text)])
    assert [row[1:4] for row in actual] == [
        (60, 0, []),
        (400_000, 60, [(399_940, 400_000)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []


def test_hot_ngram_does_not_skew_buckets():
    bucket_sizes = Counter()
    matcher = substring_dedup._NgramMatcher(
        substring_dedup._WINDOW, 50, lambda current, first, last: first < current
    )
    for ids in np.arange(4000).reshape(200, 20):
        key = pa.record_batch(
            {
                "doc_id": ids,
                "text_hash": np.random.default_rng(ids[0]).integers(1 << 60, size=20),
            }
        )
        batch = pa.record_batch({"key": key.to_struct_array(), "text": ["a b"] * 20})
        words = split_words(batch["text"])
        for bucketed_batch in matcher.deal(batch, words, words.offsets[:-1], 2):
            bucket_sizes.update(
                {
                    row["bucket"]: len(row["low_halves"])
                    for row in bucketed_batch.to_pylist()
                }
            )
    assert max(bucket_sizes.values()) < 0.15 * bucket_sizes.total()
