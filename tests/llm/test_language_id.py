import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import (
    DOCUMENT_COLUMNS,
    SYLLABLES,
    create_test_df,
    sort_rows,
    generate_text,
)
from visitcast.llm import language_id
from visitcast.llm.language_id import fit_profiles, identify_languages


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [
        (50, None, "aa"),
        (51, "12 34", "digits"),
        (52, generate_text(0, 50), None),
        rows[0],
    ]
    return fit_profiles(create_test_df(spark, DOCUMENT_COLUMNS, rows))


def collect_predictions(spark, profiles, rows):
    predictions_df = identify_languages(
        create_test_df(spark, DOCUMENT_COLUMNS, rows), profiles
    )
    return sort_rows(
        predictions_df.select(
            "document.doc_id", "lang_pred", "score", "document.score"
        ).collect()
    )


def test_identifies_language_of_unseen_texts(spark, profiles):
    languages = [*SYLLABLES] * 30
    actual = collect_predictions(
        spark,
        profiles,
        [
            (i, generate_text(100 + i, 6, lang).title())
            for i, lang in enumerate(languages)
        ],
    )
    assert profiles.languages == ["aa", "bb", "cc"]
    assert all(
        lang == languages[i] and 0.5 < score <= 1 and extra == "extra score"
        for i, lang, score, extra in actual
    )


def test_long_text_is_not_truncated(spark, profiles):
    text = f"{generate_text(1, 40_000, 'aa')} {generate_text(2, 260_000, 'cc')}"
    assert collect_predictions(spark, profiles, [(1, text)])[0][1] == "cc"


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark, profiles
):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 _ ½ 🙂\n"),
        (3, " 12 _ ½ 🙂\n"),
        (None, "文字"),
    ]
    assert [row[:3] for row in collect_predictions(spark, profiles, rows)] == [
        *((doc_id, "und", 0) for doc_id in (1, 2, 3, 3)),
        (None, "aa", 0),
    ]


def test_handles_empty_training_and_prediction_input(spark, profiles):
    assert collect_predictions(
        spark, fit_profiles(create_test_df(spark, DOCUMENT_COLUMNS, [])), [(1, "word")]
    )[0][:3] == (1, "und", 0)
    assert collect_predictions(spark, profiles, []) == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_profiles(
            create_test_df(
                spark, DOCUMENT_COLUMNS, [(1, "word", lang) for lang in "abc"]
            )
        )


def test_chunked_ngram_counts_match_reference(monkeypatch):
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 17)
    text = generate_text(3, 80, "bb").replace(" e", ", 4E")
    padded = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    expected = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3, 4)
        for i in range(len(word) - n + 1)
    )
    del expected[" "]
    assert sorted(
        language_id._count_ngrams(text, language_id._letter_table()).counts
    ) == sorted(expected.values())


def test_distance_sums_rank_differences_and_penalties():
    letters = language_id._letter_table()
    ngrams = language_id._count_ngrams("a", letters).grams
    profiles = language_id.LanguageProfiles(
        ["x", "y"], ngrams, np.array([[3, 0], [2, -1], [1, -1], [9, 3]]), 10
    )
    assert language_id._nearest_language("a", profiles, letters, 300) == (
        "x",
        1 - (3 + 1 + 1 + 6) / 40,
    )
