import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.made_up import DOCUMENT_COLUMNS, create_test_df, sort_rows
from visitcast.llm import mixing, queries, stages
from visitcast.llm.mixing import (
    compute_damped_weights,
    mix_sources,
    get_effective_weights,
)


def generate_corpus(doc_counts: dict) -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (i, "é" * rng.randint(0, 120), None, source) for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "shares", [[1], [1, 1, 1], [7, 2, 1], [20, *[1] * 12], [53, 31, 17, 5, 3]]
)
def test_each_stream_stays_within_one_block_of_target_share(spark, shares):
    schedule = (
        mixing._build_schedule(spark, shares, sum(shares))
        .orderBy("period_slot")
        .collect()
    )
    assert [row.period_slot for row in schedule] == list(range(sum(shares)))
    block_counts = Counter()
    for n_slots, row in enumerate(schedule, 1):
        assert row.turn == block_counts[row.stream]
        block_counts[row.stream] += 1
        assert all(
            abs(block_counts[i] - Fraction(share * n_slots, sum(shares))) < 1
            for i, share in enumerate(shares)
        )


def reference_schedule(shares: list[int], n_slots: int) -> list[tuple]:
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts = Counter()
    schedule = []
    for slot in range(n_slots):
        eligible_streams = (
            i for i, weight in enumerate(weights) if block_counts[i] // weight <= slot
        )
        next_stream = min(
            eligible_streams,
            key=lambda i: math.ceil((block_counts[i] + 1) / weights[i]),
        )
        schedule.append((next_stream, block_counts[next_stream], slot))
        block_counts[next_stream] += 1
    return schedule


@pytest.mark.parametrize(
    "shares",
    [
        [900, 7, 5, 3],
        [200, *[3] * 30],
        *(
            random.Random(seed).choices(range(1, 10**digits), k=9)
            for seed, digits in enumerate([2, 3, 14])
        ),
    ],
)
def test_chunked_schedule_matches_sequential_reference(spark, monkeypatch, shares):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 11)
    assert sort_rows(
        mixing._build_schedule(spark, shares, 1500).collect()
    ) == sort_rows(reference_schedule(shares, 1500))


def test_long_mixture_stays_within_one_block_of_irrational_weights(spark):
    weights = {"a": math.pi, "b": math.e, "c": math.sqrt(2) / 100}
    documents = create_test_df(
        spark,
        DOCUMENT_COLUMNS,
        [(1, "x" * round(20_000 * weights[name]), None, name) for name in weights],
    )
    blocks = (
        mix_sources(documents, weights, 100_000, block_size=1)
        .where("selected")
        .toArrow()
        .to_pandas()
    )
    assert sorted(blocks.slot) == list(range(100_000))
    target_share = blocks.source.map(weights) / sum(weights.values())
    assert (target_share * blocks.slot - blocks.block).max() < 1
    assert (blocks.block + 1 - target_share * (blocks.slot + 1)).max() < 1


def test_tiny_weight_is_clamped_to_minimum_without_dropping_blocks(spark):
    weights = {"a": 20_011, "b": 9_973, "tiny": 1}
    documents = create_test_df(
        spark,
        DOCUMENT_COLUMNS,
        [(1, "x" * (n_blocks - 1), None, name) for name, n_blocks in weights.items()],
    )
    effective_weights = get_effective_weights(weights | {"muted": 0})
    assert effective_weights == weights | {"tiny": Fraction(29_985, 10_000)}
    pieces = mix_sources(
        documents, weights, math.ceil(sum(effective_weights.values())), block_size=1
    )
    assert dict(pieces.where("selected").groupBy("source").count().collect()) == weights


def test_every_mixture_prefix_is_within_one_block_of_target_weights(spark, as_if_huge):
    rows = generate_corpus({"web": 600, "books": 60, "code": 30, "mail": 20, None: 20})
    weights = {"web": 0.6, "books": 0.25, "code": 0.1, None: 0.05}
    pieces = mix_sources(
        create_test_df(spark, DOCUMENT_COLUMNS, rows),
        weights,
        n_blocks=330,
        block_size=100,
        max_epochs=9,
    ).collect()

    pieces_by_slot = defaultdict(list)
    for piece in pieces:
        assert piece.release <= piece.slot < piece.deadline and piece.selected == (
            piece.slot < 330
        )
        pieces_by_slot[piece.slot].append(piece)
    block_counts = Counter()
    for slot in range(330):
        offsets = [
            offset
            for piece in pieces_by_slot[slot]
            for offset in range(piece.block_offset, piece.block_offset + piece.length)
        ]
        (source,) = {
            piece.source if piece.source in weights else None
            for piece in pieces_by_slot[slot]
        }
        assert sorted(offsets) == list(range(100))
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )

    first_epoch_lengths = Counter()
    for piece in pieces:
        first_epoch_lengths[piece.key.doc_id] += piece.length * (piece.epoch == 0)
    assert first_epoch_lengths == {row[0]: len(row[1]) + 1 for row in rows}
    assert {piece.source for piece in pieces if piece.epoch} == {"books", "code"}


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    documents = create_test_df(
        spark, DOCUMENT_COLUMNS, generate_corpus({"a": 50, "b": 50})
    )
    baseline, repartitioned, reseeded = (
        sort_rows(
            mix_sources(df, {"a": 1, "b": 2}, 20, block_size=100, seed=seed).collect()
        )
        for df, seed in [(documents, 1), (documents.repartition(7), 1), (documents, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        (2, "", None, "a"),
        (None, "xy", None, "a"),
    ]
    rows += [
        (3, "z" * 2_999_999, None, "b"),
        (4, "text", None, "unnamed"),
        (5, "text", None, "muted"),
        (6, "text"),
    ]
    weights = {"a": 1, "b": 1, "muted": 0, "absent": 1}
    pieces = mix_sources(
        create_test_df(spark, DOCUMENT_COLUMNS, rows), weights, 6, block_size=1_000_000
    ).collect()
    assert sort_rows(
        (piece.key.doc_id, piece.start, piece.length, piece.slot, piece.selected)
        for piece in pieces
    ) == [
        (1, 0, 1, 0, True),
        (2, 0, 1, 0, True),
        *(
            (3, block * 1_000_000, 1_000_000, 3 * block + 2, block < 2)
            for block in range(3)
        ),
        *((doc_id, 0, 5, None, False) for doc_id in (4, 5, 6)),
        (None, 0, 3, 0, True),
    ]


def test_zero_weight_source_is_excluded_from_default_pool(spark):
    documents = create_test_df(
        spark,
        DOCUMENT_COLUMNS,
        [(1, "text", None, "muted"), (2, "text", None, "unnamed")],
    )
    pieces = mix_sources(documents, {"muted": 0, None: 1}, 5)
    assert sort_rows(pieces.select("key.doc_id", "selected").collect()) == [
        (1, False),
        (2, True),
    ]


def test_downweights_large_sources_and_pools_smallest(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    sizes = {"huge": 4000, "a": 400, "b": 300, "c": 200, "d": 60, None: 40}
    documents = create_test_df(
        spark,
        DOCUMENT_COLUMNS,
        [(1, "x" * (size - 1), None, source) for source, size in sizes.items()],
    )
    assert compute_damped_weights(documents, block_size=10) == {
        "huge": 183,
        "a": 40,
        "b": 30,
        "c": 20,
        None: 10,
    }


def test_keeps_all_documents_with_many_equal_sized_sources(spark):
    documents = create_test_df(
        spark,
        DOCUMENT_COLUMNS,
        [(i, "x" * 999, None, f"site {i % 2000}") for i in range(4000)],
    )
    actual = (
        stages.balance_sources(spark, documents, "unused").select("doc_id").collect()
    )
    assert len(actual) == 4000 and {row.doc_id for row in actual} == set(range(4000))


@pytest.mark.parametrize(
    ("max_sources", "min_weight"), [(1, mixing.MIN_WEIGHT), (3, Fraction(1, 3))]
)
def test_enforces_per_source_quota_with_pooled_or_clamped_weights(
    spark, monkeypatch, as_if_huge, max_sources, min_weight
):
    monkeypatch.setattr(mixing, "MAX_SOURCES", max_sources)
    monkeypatch.setattr(mixing, "MIN_WEIGHT", min_weight)
    doc_counts = {
        "a": 200,
        "b": 120,
        None: 90,
        "c": 70,
        "d": 60,
        **{f"site {i}": 1 + i % 9 for i in range(30)},
    }
    rows = [
        (i, text * 40, lang, source)
        for i, text, lang, source in generate_corpus(doc_counts)
    ]
    pieces = queries.damped_mixture(
        create_test_df(spark, DOCUMENT_COLUMNS, rows)
    ).collect()

    doc_lengths = Counter()
    source_sizes = Counter()
    selected_sizes = Counter()
    slot_ends = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == doc_lengths[piece.key.doc_id]
            and piece.release <= piece.slot < piece.deadline
        )
        doc_lengths[piece.key.doc_id] += piece.length
        source_sizes[piece.source] += piece.length
        selected_sizes[piece.source] += piece.length * piece.selected
    assert doc_lengths == {row[0]: len(row[1]) + 1 for row in rows}
    for piece in sorted(pieces, key=lambda piece: piece.block_offset):
        assert piece.block_offset == slot_ends[piece.slot]
        slot_ends[piece.slot] += piece.length

    mean_size = source_sizes.total() / len(doc_counts)
    block_size = mixing.BLOCK_SIZE
    assert selected_sizes == {
        name: min(
            size, math.ceil(math.sqrt(mean_size * size) / block_size) * block_size
        )
        for name, size in source_sizes.items()
    }


def test_empty_input_returns_no_rows(spark):
    documents = create_test_df(spark, DOCUMENT_COLUMNS, [])
    assert compute_damped_weights(documents) == {}
    assert (
        mix_sources(documents, {}, 0).collect()
        == mix_sources(documents, {"a": 1}, 5).collect()
        == []
    )
