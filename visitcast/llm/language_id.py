"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists character n-grams by descending frequency. The out-of-place distance between a
document and a language is the sum of the differences between each n-gram's rank in the document and
in the language's profile. Missing n-grams incur a penalty equal to the profile size.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitcast.llm.batches import cache_per_worker, run_starts, slice_text_batches
from visitcast.llm.columns import document_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_GRAM = 4

_CHARACTERS_AT_ONCE = 1 << 19
MAX_NGRAM_LENGTH = 1 << 21
_MAX_BUFFERED_NGRAMS = 64
_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageProfiles(NamedTuple):
    """``ranks[i, j]`` is the rank of ``grams[i]`` in ``languages[j]``, or -1. ``grams`` holds sorted n-gram hashes."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    profile_size: int


class _NgramCounts(NamedTuple):
    grams: np.ndarray
    counts: np.ndarray


def fit_profiles(documents: DataFrame, profile_size: int = 3000) -> LanguageProfiles:
    """Build a ranked n-gram profile for each ``lang`` from the full ``text`` of all rows.

    Rows with a null in either column or with no letters are ignored; duplicate rows are counted each time.
    Collects at most ``profile_size`` n-grams per language and rejects more than ``MAX_LANGUAGES`` languages.
    """
    labelled = documents.select(F.col("lang").cast("string"), document_text()).dropna()
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram bigint, n bigint"
    )
    ranked = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Take the top n-grams per hash bucket first, so that no task sorts all n-grams of a language.
    for partition_cols in (["lang", F.col("gram") % _MAX_BUFFERED_NGRAMS], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("n"), "gram")
        )
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= profile_size)

    top_ngrams = ranked.limit(MAX_LANGUAGES * profile_size + 1).toArrow()
    languages, language_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy().astype(np.uint32), return_inverse=True
    )
    ranks = np.full(
        (len(ngrams), len(languages)), -1, np.min_scalar_type(-profile_size)
    )
    ranks[ngram_indices, language_indices] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, profile_size)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, max_document_ngrams: int = 300
) -> DataFrame:
    """Return each input row as a ``document`` struct with its predicted language ``lang_pred`` and ``score``.

    Compares the ``max_document_ngrams`` most frequent n-grams of the full text. The score is 1 minus the
    distance normalized by its maximum. Ties are broken alphabetically. The result is ``und`` with score 0 if
    the text is null or has no letters, or if ``profiles`` has no languages. No shuffle is needed, and all input
    columns stay nested in ``document``, so their names cannot collide. Duplicate rows get the same result, and
    empty input returns no rows.
    """
    get_lookup_tables = cache_per_worker(
        documents.sparkSession, lambda: (profiles, _letter_table())
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            _nearest_language(
                text.as_py() or "", *get_lookup_tables(), max_document_ngrams
            )
            for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    # Mark the UDF nondeterministic so that a downstream filter on the prediction does not evaluate it twice.
    prediction = predict_language.asNondeterministic()(
        F.make_valid_utf8(document_text())
    )
    return documents.select(
        F.struct("*").alias("document"), prediction.alias("verdict")
    ).select("document", "verdict.*")


def _nearest_language(
    text: str, profiles: LanguageProfiles, letter_table: np.ndarray, size: int
) -> tuple[str, float]:
    ngram_counts = _count_ngrams(text, letter_table)
    if not len(ngram_counts.grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    top_ngrams = np.sort((-ngram_counts.counts << 32) | ngram_counts.grams)[
        :size
    ].astype(np.uint32)
    indices = np.minimum(
        np.searchsorted(profiles.grams, top_ngrams), len(profiles.grams) - 1
    )
    ranks = profiles.ranks[indices]
    in_profile = (profiles.grams[indices] == top_ngrams)[:, None] & (ranks >= 0)
    rank_diffs = np.minimum(
        np.abs(ranks - np.arange(len(top_ngrams))[:, None]), profiles.profile_size
    )
    distances = np.where(in_profile, rank_diffs, profiles.profile_size).sum(axis=0)
    best = distances.argmin()
    return profiles.languages[best], 1 - distances[best] / (
        len(top_ngrams) * profiles.profile_size
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    counts_by_lang: dict[str, _NgramCounts] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            language, (ngrams, counts) = counts_by_lang.popitem()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": np.int64(ngrams),
                    "n": counts,
                }
            )

    for batch in slice_text_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], language))
                .cast(pa.binary())
            )
            ngram_counts = _count_ngrams(
                b" ".join(texts.to_pylist()).decode(errors="replace"), letter_table
            )
            counts_by_lang[language] = (
                _merge_counts([counts_by_lang[language], ngram_counts])
                if language in counts_by_lang
                else ngram_counts
            )
        if (
            sum(len(ngram_counts.grams) for ngram_counts in counts_by_lang.values())
            > MAX_NGRAM_LENGTH
        ):
            yield from flush()
    yield from flush()


def _letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(points.view("U1")), points, _SPACE_CODE_POINT)


def _count_ngrams(text: str, letter_table: np.ndarray) -> _NgramCounts:
    """Count the n-grams within lowercased runs of letters, each padded with a space on both sides."""
    text = f" {text.lower()}{' ' * LONGEST_GRAM}"
    total_counts = None
    for start in range(0, len(text) - LONGEST_GRAM, _CHARACTERS_AT_ONCE):
        chunk = text[start : start + _CHARACTERS_AT_ONCE + LONGEST_GRAM - 1]
        ngrams = np.sort(
            _ngram_hashes(
                letter_table.take(np.frombuffer(chunk.encode("utf-32-le"), "<u4"))
            )
        )
        group_starts = run_starts(ngrams)
        chunk_counts = _NgramCounts(
            ngrams[group_starts], np.diff(group_starts, append=len(ngrams))
        )
        total_counts = (
            chunk_counts
            if total_counts is None
            else _merge_counts([total_counts, chunk_counts])
        )
    return total_counts


def _ngram_hashes(points: np.ndarray) -> np.ndarray:
    """Hash each n-gram, encoding its length in the high bits so that shorter n-grams rank first on ties."""
    count = len(points) - LONGEST_GRAM + 1
    is_letter = points != _SPACE_CODE_POINT
    rolling_hash = np.zeros(count, np.uint32)
    inner_letters = np.ones(count, bool)
    hashes = []
    for offset in range(LONGEST_GRAM):
        rolling_hash = (
            rolling_hash + points[offset : offset + count]
        ) * _HASH_MULTIPLIER
        if offset < 2:
            within_word = is_letter[:count] | is_letter[offset : offset + count]
        else:
            within_word = inner_letters = (
                inner_letters & is_letter[offset - 1 : offset - 1 + count]
            )
        hashes.append(rolling_hash.compress(within_word) >> 3 | np.uint32(offset << 29))
    return np.concatenate(hashes)


def _merge_counts(partial_counts: Sequence[_NgramCounts]) -> _NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(ngrams, kind="stable")
    group_starts = run_starts(ngrams[order])
    return _NgramCounts(
        ngrams[order[group_starts]], np.add.reduceat(counts[order], group_starts)
    )
