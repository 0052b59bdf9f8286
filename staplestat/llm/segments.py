"""Maximal-scoring segments of a sequence, and extreme-value statistics for testing their significance."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as half-open (start, end, score), in linear time (Ruzzo and Tompa, 1999)."""
    # Entries hold start, end, the prefix sums before and after, and the index of the nearest earlier entry
    # with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    prefix_sum = 0.0
    for position, score in enumerate(scores):
        start, start_sum = position, prefix_sum
        prefix_sum += score
        if score <= 0:
            continue
        while True:
            prev_index = len(stack) - 1
            while prev_index >= 0 and stack[prev_index][2] >= start_sum:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= prefix_sum:
                break
            start, _, start_sum, _, _ = stack[prev_index]
            del stack[prev_index:]
        stack.append((start, position + 1, start_sum, prefix_sum, prev_index))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


@dataclass(frozen=True)
class GumbelLaw:
    """Null model in which a clean n-token text averages `rate` * n * exp(-`decay` * s) segments scoring at least s.

    For scores that are true log-odds, `decay` is 1 (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, max_scores: np.ndarray, n_texts: np.ndarray, n_tokens: np.ndarray
    ) -> "GumbelLaw":
        """Return the MAP estimate from a histogram of clean texts' maximum scores, with text and token counts per bin.

        A maximum score of 0 means the text had no segment. A pseudocount of one segment and a prior centred on the
        theoretical decay regularize the fit when clean texts have very few segments.
        """
        decays = np.exp(np.linspace(-3, 2, 501))
        n_positive = n_texts[max_scores > 0].sum()
        rates = (n_positive + 1) / (
            np.exp(-np.outer(decays, max_scores)) @ n_tokens + 1
        )
        log_likelihood = (
            (n_positive + 1) * np.log(rates)
            + n_positive * np.log(decays)
            - decays * (n_texts @ max_scores)
        )
        best_index = np.argmax(log_likelihood - 2 * np.log(decays) ** 2)
        return cls(float(rates[best_index]), float(decays[best_index]))
