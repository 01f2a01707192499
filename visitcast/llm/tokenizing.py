"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from visitcast.llm.batches import (
    binary_column,
    list_column,
    lengths_to_offsets,
    cache_per_worker,
    ranges,
    slice_text_batches,
)
from visitcast.llm.columns import document_id, document_text
from visitcast.llm.words import split_words

MAX_REMEMBERED_WORDS = 1_000_000
_TEXT_BATCH_SIZE = 1_000
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)

# Latin-1 letters and the most common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into pieces of at most ``max_length`` tokens.

    Each piece has its ``doc_id``, ``start`` and ``length``, the document's ``doc_tokens``, and ``token_ids`` as
    little-endian uint32 values. Null or empty text yields only ``eos_id``. Every input row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored, and empty input returns
    no rows.

    ``tokenizer_file`` uses the JSON format of the ``tokenizers`` package. It is read on the driver, so
    executors do not need a copy.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: _CachingEncoder(tokenizer_json)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // max_length)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            start = ranges(np.zeros_like(n_pieces), n_pieces) * max_length
            length = np.minimum(doc_tokens[doc_idx] - start, max_length)
            columns = [
                batch["doc_id"].take(doc_idx),
                start,
                length,
                doc_tokens[doc_idx],
            ]
            token_ids = binary_column(
                ids.astype("<u4", copy=False), lengths_to_offsets(length)
            )
            yield pa.record_batch(
                [*columns, token_ids],
                ["doc_id", "start", "length", "doc_tokens", "token_ids"],
            )

    return documents.select(document_id(), document_text()).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
        ]
        self.by_word = self._drops_white_space(added_tokens)
        self.ids_of = (
            self._word_encoder(added_tokens) if self.by_word else self._text_ids
        )
        self.words = pa.array([], pa.binary())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            encoded = self._encode_each(texts.fill_null("").cast(pa.binary()))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        words = split_words(texts)
        encoded = self._encode_words(words.vocabulary)
        starts = encoded.offsets.to_numpy()
        lengths = np.diff(starts)[words.codes]
        return (
            encoded.values.to_numpy()[ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _parts(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the strings passed to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [
            part
            for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _drops_white_space(self, added_tokens: list[str]) -> bool:
        """Return whether the tokenizer splits on and discards every kind of ASCII whitespace."""
        if self.tokenizer.pre_tokenizer is None or any(
            token.split() != [token] for token in added_tokens
        ):
            return False
        probe = " a b\tc\nd\ve\ff\rg  1 2 . , é "
        return self._parts(probe) == [
            part for word in probe.split() for part in self._parts(word)
        ]

    def _word_encoder(self, added_tokens: list[str]) -> Callable[[str], list[int]]:
        """Return an encoder that normalizes plain words by table lookup, if that preserves ids for all letter pairs.

        Normalizing and pre-tokenizing a word takes the tokenizer twice as long as running its model.
        """
        translation_table = {
            ord(letter): "".join(self._parts(letter)) for letter in _LETTERS
        }
        suffix_ids = {suffix: self._text_ids(suffix) for suffix in ["", *_PUNCTUATION]}
        tokenize = self.tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if match := _PLAIN_WORD.fullmatch(word):
                return [
                    token.id
                    for token in tokenize(match[1].translate(translation_table))
                ] + suffix_ids[match[2]]
            return self._text_ids(word)

        probes = (
            letter.join(["", *_LETTERS, suffix])
            for letter, suffix in zip(_LETTERS, cycle(suffix_ids))
        )
        may_contain_added_token = any(
            set(token) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        )
        is_exact = not may_contain_added_token and all(
            encode_word(probe) == self._text_ids(probe) for probe in probes
        )
        return encode_word if is_exact else self._text_ids

    def _encode_words(self, vocabulary: pa.BinaryArray) -> pa.ListArray:
        vocab_idx = pc.index_in(self.words, vocabulary)
        cache_hits = vocab_idx.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(vocabulary)), cache_hits)
        new_words = vocabulary.take(cache_misses)
        new_ids = self._encode_each(new_words)
        encoded = pa.concat_arrays(
            [self.word_ids.filter(vocab_idx.is_valid()), new_ids]
        )
        if len(self.words) < MAX_REMEMBERED_WORDS:
            self.words = pa.concat_arrays([self.words, new_words])
            self.word_ids = pa.concat_arrays([self.word_ids, new_ids])
        return encoded.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _encode_each(self, texts: pa.BinaryArray) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts.slice(start, _TEXT_BATCH_SIZE).to_numpy(zero_copy_only=False)
            encoded = [self.ids_of(text.decode(errors="replace")) for text in batch]
            ids += chain.from_iterable(encoded)
            lengths += map(len, encoded)
        return list_column(
            np.array(ids, np.uint32), lengths_to_offsets(np.array(lengths, np.int64))
        )
