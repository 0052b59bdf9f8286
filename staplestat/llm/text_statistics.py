"""Per-text statistics used by the quality rules, computed in batches within a task."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa

from staplestat.llm.words import Words, span_coverage_mask, prefix_sums

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)

# These classes are listed explicitly rather than derived from Unicode categories.
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


def _classify_character(character: str) -> str:
    if character in SPACES:
        return "space"
    if character in SYMBOLS:
        return "symbol"
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return "capital"
    return {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}.get(
        category[0], "other"
    )


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of the `CHARACTER_CLASSES`, returning one row per text."""
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    code_point_counts = np.bincount(code_points)
    class_lookup = np.zeros(len(code_point_counts), np.int32)
    for code_point in np.flatnonzero(code_point_counts):
        class_lookup[code_point] = CHARACTER_CLASSES.index(
            _classify_character(chr(code_point))
        )
    n_classes = len(CHARACTER_CLASSES)
    row_starts = np.repeat(
        np.arange(len(strings), dtype=np.int32) * n_classes,
        [len(text) for text in strings],
    )
    return np.bincount(
        row_starts + class_lookup[code_points], minlength=len(strings) * n_classes
    ).reshape(-1, n_classes)


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines_by_text = (
        [*filter(bytes.strip, text.split(b"\n"))]
        for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    )
    return np.array([len(lines) - len(set(lines)) for lines in lines_by_text], np.int64)


def count_repeated_ngram_words(words: Words, width: int) -> np.ndarray:
    """Count the words in each text covered by a `width`-word n-gram that occurs more than once in that text."""
    doc_indices = words.owners()
    starts = np.flatnonzero(
        np.arange(len(doc_indices)) + width <= words.bounds[1:][doc_indices]
    )
    ngram_ids = doc_indices[starts]
    # An n-gram can only repeat if its prefix does, so prune unique prefixes at each step.
    for offset in range(width):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return np.diff(
        prefix_sums(span_coverage_mask(starts, starts + width, len(doc_indices)))[
            words.bounds
        ]
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) of each row of `counts` from its reference; NaN if either is empty."""
    with np.errstate(divide="ignore", invalid="ignore"):
        distributions = [
            histogram / histogram.sum(axis=-1, keepdims=True)
            for histogram in (counts, reference)
        ]
        mixture = (distributions[0] + distributions[1]) / 2
        divergence = (
            sum(
                np.where(p == 0, 0, p * np.log2(p / mixture)).sum(axis=-1)
                for p in distributions
            )
            / 2
        )
    return np.sqrt(np.clip(divergence, 0, 1))
