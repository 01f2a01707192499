"""Score texts with a log-bilinear language model trained on the corpus itself.

Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. The network predicts
symbols (token classes): each of the most frequent tokens has its own, and the rest are bucketed by prefix and
suffix. Within a symbol, token probabilities use add-one smoothing, with one count reserved for unseen tokens.
This keeps the network a fixed size, while the counts cover the full vocabulary and stay in a Spark table.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.llm.batches import (
    list_column,
    lengths_to_offsets,
    cache_per_worker,
    ranges,
    splitmix64,
    slice_text_batches,
)
from visitcast.llm.columns import document_id, document_text
from visitcast.llm.log_bilinear import LogBilinear, Scorer
from visitcast.llm.words import Words, split_words, hash_words
from visitcast.operators.lookup import skew_safe_join
from visitcast.session import SEED
from visitcast.sources.storage import materialize

MAX_BROADCAST_TOKENS = 500_000

_TOKEN_KEY = ["high", "low"]
_PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_symbols double, "
    "unlisted array<struct<high: bigint, low: bigint>>"
)


class ModelSettings(NamedTuple):
    """The network size and the number of ``stages`` that the single training epoch is split into.

    In each stage, every task trains a model replica on its partition, and the replicas are then averaged.
    """

    word_symbols: int = 1_024
    spelling_symbols: int = 1_024
    context: int = 2
    dimension: int = 16
    stages: int = 3
    seed: int = SEED


class Lexicon(NamedTuple):
    """The most frequent tokens, sorted by 128-bit hash, with their counts and dedicated symbols (-1 if none)."""

    high: np.ndarray
    low: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    spelling_symbols: int

    def look_up(
        self, vocabulary: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's symbol, count (0 if not in the lexicon) and hash (as high and low rows)."""
        hashes = hash_words(vocabulary).view(np.int64)
        symbols = _spelling_classes(vocabulary, self.spelling_symbols)
        counts = np.zeros(len(vocabulary), np.int64)
        if len(self.high):
            indices = np.minimum(
                np.searchsorted(self.high, hashes[0]), len(self.high) - 1
            )
            in_lexicon = (self.high[indices] == hashes[0]) & (
                self.low[indices] == hashes[1]
            )
            counts = np.where(in_lexicon, self.counts[indices], 0)
            symbols = np.where(
                in_lexicon & (self.symbols[indices] >= 0),
                self.symbols[indices],
                symbols,
            )
        return symbols, counts, hashes


class LanguageModel(NamedTuple):
    """A fitted language model. ``shares`` holds the total smoothed token count of each symbol."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    shares: np.ndarray
    network: LogBilinear


def fit_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train the network on them for one epoch.

    A null or empty text yields only the end token, and duplicate rows are counted each time. With empty input, all
    symbols are equally likely. The counts are exact; the trained weights also depend on the input partitioning.
    """
    texts = documents.select(document_text())
    token_counts = materialize(_token_counts(texts, settings.spelling_symbols))
    symbol_totals = np.ones(settings.spelling_symbols, np.int64)
    n_tokens = n_distinct = 0
    for spelling, total, distinct in (
        token_counts.groupBy("spelling").agg(F.sum("n"), F.count("*")).collect()
    ):
        symbol_totals[spelling] += total + distinct
        n_tokens = n_tokens + total
        n_distinct = n_distinct + distinct

    frequent_tokens = _most_frequent_tokens(token_counts)
    high, low, spellings, counts = (
        frequent_tokens[name].to_numpy() for name in (*_TOKEN_KEY, "spelling", "n")
    )
    top_indices = np.argsort(-counts, kind="stable")[: settings.word_symbols]
    symbols = np.full(len(counts), -1)
    symbols[top_indices] = settings.spelling_symbols + np.arange(len(top_indices))
    np.subtract.at(symbol_totals, spellings[top_indices], counts[top_indices] + 1)
    symbol_totals = np.concatenate([symbol_totals, counts[top_indices] + 1])
    lexicon = Lexicon(high, low, counts, symbols, settings.spelling_symbols)

    network = LogBilinear.untrained(
        symbol_totals / symbol_totals.sum(),
        settings.context,
        settings.dimension,
        settings.seed,
    )
    return LanguageModel(
        token_counts,
        n_tokens,
        n_distinct,
        lexicon,
        symbol_totals,
        _train_network(network, texts, lexicon, settings),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under an
    add-one smoothed unigram model. A null or empty text yields only the end token. Rows with null or duplicate ids
    are scored normally, other columns are ignored, and empty input returns no rows.

    Texts are not shuffled. Only tokens too rare for the broadcast lexicon are joined with the counts table.
    """
    lexicon = model.lexicon
    network = model.network
    log_symbol_totals = np.log10(model.shares)
    get_scoring_state = cache_per_worker(
        documents.sparkSession, lambda: (lexicon, Scorer(network), log_symbol_totals)
    )
    partial_scores = documents.select(document_id(), document_text()).mapInArrow(
        lambda batches: (
            _score_batch(batch, *get_scoring_state())
            for batch in slice_text_batches(batches)
        ),
        _PARTIAL_SCORE_SCHEMA,
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_counts = skew_safe_join(
        partial_scores.select("row", F.inline("unlisted")),
        model.counts.drop("spelling"),
        _TOKEN_KEY,
        "row",
        "inner",
    )
    rare_counts = rare_counts.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))
    return (
        partial_scores.drop("unlisted")
        .join(rare_counts, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (
                log_counts
                - F.col("n_tokens")
                * F.log10(F.lit(model.n_tokens + model.n_distinct + 1))
            ).alias("base_score"),
            (log_counts + F.col("log_symbols")).alias("score"),
        )
    )


def _token_counts(texts: DataFrame, spelling_symbols: int) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens = _tokenize(batch["text"])
            hashes = hash_words(tokens.vocabulary)
            spellings = _spelling_classes(tokens.vocabulary, spelling_symbols)
            columns = [*hashes.view(np.int64), spellings, np.bincount(tokens.codes)]
            yield pa.record_batch(columns, [*_TOKEN_KEY, "spelling", "n"])

    partial_counts = texts.mapInArrow(
        count_tokens, "high bigint, low bigint, spelling bigint, n bigint"
    )
    return partial_counts.groupBy(*_TOKEN_KEY, "spelling").agg(F.sum("n").alias("n"))


def _most_frequent_tokens(token_counts: DataFrame) -> pa.Table:
    """Collect up to ``MAX_BROADCAST_TOKENS`` top tokens, using a log-count histogram of a few hundred bins."""
    count_bin = F.floor(4 * F.log2("n"))
    min_bin, running_total = float("inf"), 0
    for bin_id, bin_size in sorted(
        token_counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + bin_size) > MAX_BROADCAST_TOKENS:
            break
        min_bin = bin_id
    return token_counts.filter(count_bin >= min_bin).toArrow().sort_by("high")


def _train_network(
    network: LogBilinear, texts: DataFrame, lexicon: Lexicon, settings: ModelSettings
) -> LogBilinear:
    get_lexicon = cache_per_worker(texts.sparkSession, lambda: lexicon)

    def train_stage(initial_network: LogBilinear, stage: int) -> LogBilinear:
        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            replica = initial_network._replace(
                weights=initial_network.weights.copy(),
                effort=initial_network.effort.copy(),
            )
            rng = np.random.default_rng(
                [settings.seed, stage, TaskContext.get().partitionId()]
            )
            n_tokens = 0
            for batch in slice_text_batches(batches):
                tokens = _tokenize(batch["text"])
                replica.train(
                    *_build_examples(
                        tokens,
                        get_lexicon().look_up(tokens.vocabulary)[0],
                        replica.context,
                    ),
                    rng,
                )
                n_tokens += len(tokens.codes)
            if n_tokens:
                weighted_params = (
                    np.column_stack(
                        [replica.weights, replica.effort, np.ones(len(replica.effort))]
                    )
                    * n_tokens
                )
                values = list_column(
                    weighted_params.ravel(),
                    np.arange(len(weighted_params) + 1) * weighted_params.shape[1],
                )
                yield pa.record_batch(
                    {"row": np.arange(len(weighted_params)), "values": values}
                )

        stage_texts = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(settings.stages)) == stage
        )
        replica_params = stage_texts.mapInArrow(
            train_partition, "row bigint, values array<double>"
        )
        sums = replica_params.groupBy("row").agg(
            *(F.sum(F.col("values")[i]) for i in range(settings.dimension + 2))
        )
        *weights, optimizer_state, n_tokens = (
            column.to_numpy() for column in sums.toArrow().sort_by("row").columns[1:]
        )
        if not len(n_tokens):
            return initial_network
        return initial_network._replace(
            weights=np.float32(np.column_stack(weights) / n_tokens[:, None]),
            effort=np.float32(optimizer_state / n_tokens),
        )

    for stage in range(settings.stages):
        network = train_stage(network, stage)
    return network


def _score_batch(
    batch: pa.RecordBatch,
    lexicon: Lexicon,
    scorer: Scorer,
    log_symbol_totals: np.ndarray,
) -> pa.RecordBatch:
    tokens = _tokenize(batch["text"])
    symbols, counts, hashes = lexicon.look_up(tokens.vocabulary)
    contexts, targets = _build_examples(tokens, symbols, scorer.model.context)
    log_symbols = (
        scorer.log_probabilities(contexts, targets) / np.log(10)
        - log_symbol_totals[targets]
    )
    is_rare = (counts == 0)[tokens.codes]
    rare_hashes = pa.StructArray.from_arrays(
        list(hashes.take(tokens.codes[is_rare], axis=1)), _TOKEN_KEY
    )
    rare_offsets = lengths_to_offsets(is_rare)[tokens.offsets]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.lengths,
            "n_known": tokens.lengths - np.diff(rare_offsets),
            "log_counts": np.add.reduceat(
                np.log10(counts + 1)[tokens.codes], tokens.offsets[:-1]
            ),
            "log_symbols": np.add.reduceat(log_symbols, tokens.offsets[:-1]),
            "unlisted": list_column(rare_hashes, rare_offsets),
        }
    )


def _tokenize(texts: pa.Array) -> Words:
    """Tokenize texts and append the end token: an empty word, which no text can contain, last in the vocabulary."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([b""])])
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))


def _spelling_classes(vocabulary: pa.BinaryArray, n_classes: int) -> np.ndarray:
    """Hash each token to a class by its first byte and last two bytes, which hint at language and punctuation."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    data = np.frombuffer(
        b"\0\0".join([b"", *vocabulary.to_numpy(zero_copy_only=False), b""]), np.uint8
    )
    ends = np.cumsum(lengths + 2)
    first, second_last, last = (
        data[indices].astype(np.uint64)
        for indices in (ends - lengths, ends - 2, ends - 1)
    )
    return (splitmix64(first << 16 | second_last << 8 | last) % n_classes).astype(
        np.int64
    )


def _build_examples(
    tokens: Words, symbols: np.ndarray, context: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context symbols and target symbol for each token, left-padding each text with end tokens."""
    targets = symbols[tokens.codes]
    positions = ranges(np.zeros_like(tokens.lengths), tokens.lengths)
    contexts = [
        np.where(positions >= lag, np.roll(targets, lag), symbols[-1])
        for lag in range(1, context + 1)
    ]
    return np.stack(contexts, axis=1), targets
