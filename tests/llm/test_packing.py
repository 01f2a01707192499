import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.made_up import DOCUMENT_COLUMNS, create_test_df, sort_rows, generate_text
from visitcast.llm import cutting_stock, tokenizing
from visitcast.llm.cutting_stock import plan_cuts
from visitcast.llm.packing import assemble_sequences, pack_pieces
from visitcast.llm.tokenizing import tokenize_into_pieces

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "it's  ΟΔΟΣ é ́a b\x1cc 12",
    "a<|endoftext|> b",
    "x" * 3000,
    "🙂\0",
]


def test_column_generation_outperforms_greedy_packing():
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    plan = plan_cuts(demand, 100)
    assert (
        cutting_stock._greedy_basis(plan.sizes, plan.copies @ plan.patterns, 100)[
            2
        ].sum()
        == 11_000
    )
    assert plan.copies.sum() == plan.lower_bound == 9_000


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 50) | st.integers(1, 10**11), max_size=25
    )
)
def test_plan_meets_demand_exactly_and_is_near_lower_bound(demand):
    plan = plan_cuts(demand, 60)
    assert dict(zip(plan.sizes, plan.copies @ plan.patterns, strict=True)) == demand
    assert (plan.patterns @ plan.sizes <= 60).all()
    assert (
        plan.lower_bound * (1 - 1e-9)
        <= plan.copies.sum()
        <= plan.lower_bound * 1.0005 + len(demand) + 1
    )


def test_pricing_knapsack_finds_optimal_patterns():
    sizes = np.array([3, 4, 7, 9])
    prices = np.array([0.1, 0.22, -0.1, 0.5])
    feasible_patterns = [
        pattern for pattern in product(range(8), repeat=4) if sizes @ pattern <= 21
    ]
    optimal_values = [
        max(prices @ pattern for pattern in feasible_patterns if pattern[i])
        for i in range(4)
    ]
    np.testing.assert_allclose(
        cutting_stock._solve_pricing_knapsack(sizes, prices, 21) @ prices,
        optimal_values,
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(tokenizer_dir, monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 150)
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing._CachingEncoder(tokenizer_json)
    assert encoder.by_word == by_word
    for texts in (
        EDGE_CASE_TEXTS,
        *(
            [generate_text(seed, 90, "bb").title(), generate_text(0, 9)]
            for seed in range(4)
        ),
        EDGE_CASE_TEXTS,
        [None],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("change", [None, "added word", "merged letters"])
def test_word_fast_path_is_used_only_when_exact(tokenizer_dir, change):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    if change == "added word":
        tokenizer.add_tokens(["abs"])
    if change == "merged letters":
        tokenizer.normalizer = normalizers.Replace("ss", "ß")
    encoder = tokenizing._CachingEncoder(tokenizer.to_str())
    rng = random.Random(1)
    assert (encoder.ids_of == encoder._text_ids) == bool(change)
    for alphabet in ("abs.", tokenizing._LETTERS + ".,;:!?'1Σ"):
        text = " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(3000)
        )
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_dir, any_part_size
):
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(seed, seed % 40) for seed in range(150)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20]), (21, "another text")]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_test_df(spark, DOCUMENT_COLUMNS, rows), tokenizer_path, 2, 64
        ),
        64,
    )

    actual = []
    for sequence in assemble_sequences(packed_df, 64, pad_id=7).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        *offsets, end = accumulate(
            (piece.length for piece in sequence.pieces), initial=0
        )
        assert [piece.offset for piece in sequence.pieces] == offsets and ids[end:] == [
            7
        ] * (64 - end)
        actual += [
            (piece.doc_id, piece.start, ids[piece.offset :][: piece.length])
            for piece in sequence.pieces
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (i, start, ids[start : start + 64])
        for i, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


def test_padding_is_low_and_layout_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    lengths = [min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(4000)] + [
        700
    ] * 2000
    pieces = spark.createDataFrame(
        pa.table({"doc_id": range(6000), "start": [0] * 6000, "length": lengths})
    )
    pieces = pieces.selectExpr(
        "*", "'kept' AS size", "'kept' AS before", "'replaced' AS offset"
    )
    packed = pack_pieces(pieces, 4096).collect()
    sequence_lengths = defaultdict(int)
    for piece in packed:
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 4096
    )
    assert sum(lengths) / (4096 * len(sequence_lengths)) > 0.99
    assert Counter((piece.size, piece.before) for piece in packed) == {
        ("kept", "kept"): 6000
    }
    assert sort_rows(pack_pieces(pieces.repartition(5), 4096).collect()) == sort_rows(
        packed
    )


def test_pieces_with_same_doc_id_are_spread_across_output(spark, any_part_size):
    ids = [None] * 300 + [7] * 300 + list(range(100, 400))
    pieces = spark.createDataFrame(
        pa.table(
            {"doc_id": ids, "start": [0] * 900, "length": [64] * 900, "n": range(900)}
        )
    )
    packed = pack_pieces(pieces, 64).collect()
    assert (
        sorted(piece.n for piece in packed)
        == sorted(piece.sequence_id for piece in packed)
        == list(range(900))
    )
    for doc_id in (None, 7):
        assert {
            piece.sequence_id // 100 for piece in packed if piece.doc_id == doc_id
        } == set(range(9))


def test_handles_empty_input_and_rejects_oversized_pieces(spark, tokenizer_dir):
    pieces = tokenize_into_pieces(
        create_test_df(spark, DOCUMENT_COLUMNS, []),
        str(tokenizer_dir / "word_bpe_49k.json"),
        2,
        64,
    )
    assert pack_pieces(pieces, 64).collect() == []
    with pytest.raises(ValueError, match="1 to 64"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 65 AS length"), 64)
