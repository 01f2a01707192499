import random
import re
from collections import defaultdict

import pytest

from tests.llm.made_up import DOCUMENT_COLUMNS, create_test_df, sort_rows, generate_text
from visitcast.llm import line_dedup
from visitcast.llm.line_dedup import apply_bitmaps, keep_bitmaps


def brute_force(rows, min_documents, keep_first):
    def normalize_lines(text):
        return [line.encode().strip().lower() for line in (text or "").split("\n")]

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        for position, key in enumerate(normalize_lines(row[1])):
            docs_by_line[key].add(row)
            first_occurrence.setdefault(key, (row, position))
    result = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept_lines = [
            lines[position]
            for position, key in enumerate(normalize_lines(row[1]))
            if not key
            or len(docs_by_line[key]) < min_documents
            or (keep_first and first_occurrence[key] == (row, position))
        ]
        result.append(
            (row[0], len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return sort_rows(result)


def run_line_dedup(spark, rows, *dedup_args):
    documents = create_test_df(spark, DOCUMENT_COLUMNS, rows)
    deduped_df = apply_bitmaps(documents, keep_bitmaps(documents, *dedup_args))
    return sort_rows(
        deduped_df.select(
            "document.doc_id", "n_lines", "n_dropped", "kept_text"
        ).collect()
    )


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "sampled"),
    [(10, False, 100), (3, True, 20), (1, True, 1)],
)
def test_matches_brute_force_regardless_of_hot_key_sampling(
    spark, monkeypatch, min_documents, keep_first, sampled
):
    monkeypatch.setattr(line_dedup, "LINES_PER_SAMPLED_LINE", sampled)
    rng = random.Random(1)
    common_lines = [
        "Menu",
        " menu\r",
        "\tMENU\f",
        " menu",
        "École",
        "école",
        "éCOLE",
        "",
        " \v",
    ]
    line_pool = common_lines * 20 + [generate_text(seed, 3) for seed in range(400)]
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.choice([1, 5, 63, 64, 65, 200]))))
        for i in range(60)
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, "\n\n"),
        rows[3],
        (4, "another text\nmenu"),
        (None, "menu\nno id"),
    ]
    assert run_line_dedup(spark, rows, min_documents, keep_first) == brute_force(
        rows, min_documents, keep_first
    )


def test_threshold_counts_distinct_documents(spark):
    rows = [(1, "a\na\na\nb"), (1, "a\na\na\nb"), (2, "a\nb"), (3, "b")]
    assert run_line_dedup(spark, rows, 3, False) == [(1, 4, 1, "a\na\na")] * 2 + [
        (2, 2, 1, "a"),
        (3, 1, 1, ""),
    ]


def test_long_document_has_sparse_bitmap(spark):
    lines = [f"line {i}" for i in range(200_000)]
    rows = [(1, "line 1\nline 199999"), (2, "\n".join(lines))]
    (row,) = keep_bitmaps(
        create_test_df(spark, DOCUMENT_COLUMNS, rows), 2, True
    ).collect()
    assert (row.key.doc_id, row.keep_bitmap) == (
        2,
        [(0, ~2), (199_999 // 64, 2**63 - 1)],
    )
    assert run_line_dedup(spark, rows, 2, True)[1] == (
        2,
        200_000,
        2,
        "\n".join(lines[:1] + lines[2:-1]),
    )


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_plan_uses_range_partitioned_window_and_no_python_udfs(spark, capsys):
    keep_bitmaps(create_test_df(spark, DOCUMENT_COLUMNS, [(1, "a")])).explain()
    plan = capsys.readouterr().out
    assert (
        re.search(r"Window.*?Exchange (\w+)", plan, re.DOTALL)[1] == "rangepartitioning"
    )
    assert not re.search("Python|Arrow|Pandas", plan)
