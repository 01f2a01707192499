import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_COLUMNS,
    brute_force_components,
    create_test_df,
    sort_rows,
    generate_text,
)
from visitcast.llm import jaccard_join
from visitcast.llm.jaccard_join import (
    LSHForest,
    cluster_by_jaccard,
    deduplicate_by_cluster,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    return brute_force_components([doc_id for doc_id, _ in rows], is_linked)


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}.{edit}"
    return " ".join(words)


def numbered(prefix, start, end):
    return " ".join(f"{prefix}.{i}" for i in range(start, end))


def test_links_and_clusters_match_brute_force(spark, any_part_size):
    texts = [generate_text(seed, 150) for seed in range(30)]
    texts += [
        apply_random_edits(texts[0], seed, 1 + seed % 3) for seed in range(50)
    ] + [texts[1]] * 20
    texts += [
        texts[2].upper(),
        texts[2].replace(" ", "\n "),
        apply_random_edits(texts[1], 0, 1),
    ]
    texts += [
        f"{texts[8]} {numbered(seed, 0, 1 if seed % 4 else seed + 9)}"
        for seed in range(30)
    ] * 2
    texts += [numbered("chain", 8 * i, 8 * i + 100) for i in range(10)]
    texts += [
        f"{texts[3]} {generate_text(100 + seed, 20 + 5 * seed)}" for seed in range(15)
    ]
    texts += [numbered("edge", 0, end) for end in (104, 84, 83)]
    texts += [None, "", " ", "two words", "two words more"] * 2 + [
        long_text := generate_text(7, 60_000),
        apply_random_edits(long_text, 1, 300),
    ]
    rows = list(
        zip(random.Random(1).sample(range(-50, 500), len(texts)), texts, strict=True)
    )
    rows += [
        rows[4],
        (rows[5][0], texts[6]),
        (None, texts[7]),
        (None, generate_text(999, 30)),
    ]

    clusters_df = cluster_by_jaccard(
        create_test_df(spark, DOCUMENT_COLUMNS, rows)
    ).select("doc_id", "n_links", "class_id")
    assert sort_rows(clusters_df.collect()) == brute_force(rows)


def test_finds_pairs_at_exact_threshold(spark):
    rows = [
        (2 * pair + side, numbered(pair, 0, (54, 44)[side]))
        for pair in range(1000)
        for side in (0, 1)
    ]
    actual = cluster_by_jaccard(create_test_df(spark, DOCUMENT_COLUMNS, rows)).collect()
    assert all(
        (row.class_id, row.n_links, row.kept)
        == (row.doc_id & ~1, 1, row.doc_id % 2 == 0)
        for row in actual
    )


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (7, "own text"),
        (8, None),
    ]
    documents = create_test_df(spark, DOCUMENT_COLUMNS, rows)
    deduped_df = deduplicate_by_cluster(documents, cluster_by_jaccard(documents))
    assert deduped_df.columns == documents.columns
    extra_values = tuple(f"extra {name}" for name in CONFLICTING_COLUMN_NAMES)
    assert sort_rows(deduped_df.collect()) == sort_rows(
        (*rows[i], None, None, *extra_values) for i in (1, 3, 5, 6)
    )


def test_handles_empty_input_and_rejects_unreachable_recall(spark):
    documents = create_test_df(spark, DOCUMENT_COLUMNS, [])
    assert cluster_by_jaccard(documents).collect() == []
    with pytest.raises(ValueError, match="cannot reach"):
        cluster_by_jaccard(documents, forest=LSHForest(trees=2))


def test_prefixes_shorten_to_target_recall_and_further_only_in_sparse_nodes():
    def get_candidate_buckets(recall):
        paths = [[0] * 8, [1] * 4 + [1] * 4, [1] * 4 + [2] * 4]
        paths += [[2] * 5 + [i, j, 0] for i in range(3) for j in range(5)] + [[3] * 8]
        encoded = [np.array(path, "<u2").tobytes() for path in paths]
        batch = pa.record_batch(
            {
                "root": [path[0] for path in paths],
                "path": encoded,
                "item": range(len(paths)),
            }
        )
        buckets_pdf = jaccard_join._shorten_prefixes(
            batch, 0.8, LSHForest(recall=recall)
        ).to_pandas()
        return sorted(
            items
            for items in buckets_pdf.groupby("bucket")["item"].agg(list)
            if len(items) > 1
        )

    assert get_candidate_buckets(0.99) == [[1, 2]]
    assert get_candidate_buckets(0.9999) == [
        [1, 2],
        *(list(range(start, start + 5)) for start in (3, 8, 13)),
    ]
    assert get_candidate_buckets(0.99999) == [[1, 2], list(range(3, 18))]
