"""Split batches of text into words and hash word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from visitcast.llm.batches import lengths_to_offsets, splitmix64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words, stored as bytes. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace. Null text yields no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().cast(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def hash_words(vocabulary: pa.BinaryArray) -> np.ndarray:
    """Return the two halves of each word's 128-bit hash as a ``(2, n)`` uint64 array."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, vocabulary.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def hash_windows(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-word window at each start position."""
    window_hashes = word_hashes[starts]
    for offset in range(1, width):
        window_hashes *= _ODD_MULTIPLIER
        window_hashes += word_hashes[offset:][starts]
    return splitmix64(window_hashes)
