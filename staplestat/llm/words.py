"""Vectorized word tokenization and hashing for executor-side code. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process text in batches of this size to bound memory usage and improve CPU cache locality.
TEXT_BATCH_BYTES = 1 << 20


class Words(NamedTuple):
    """Flattened words of several texts, encoded as `codes` into `vocabulary`. Text i starts at `bounds[i]`."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    bounds = prefix_sums(is_word)[token_lists.offsets.to_numpy()]
    return Words(
        encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, bounds
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about `TEXT_BATCH_BYTES` each, without splitting any text."""
    byte_offsets = prefix_sums(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(byte_offsets // TEXT_BATCH_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their `text` column, using `iter_text_slices`."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `values`, with a leading zero."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a Boolean mask of size `length` marking the positions covered by at least one half-open span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram of `length` words at each index in `starts`."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        combined = splitmix64(combined + hashes[starts + offset])
    return combined
