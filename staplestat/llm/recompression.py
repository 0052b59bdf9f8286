"""Recompression (Jeż, 2015) of a word sequence, used to compute anchors and signatures for fixed-width windows.

Rounds alternate between compressing runs of one symbol and compressing pairs of a left and a right symbol. Each
symbol is identified by a hash of its children, and the left/right assignment is also hash-based, so all tasks build
the same grammar without a shared dictionary. Each symbol tracks its context: the words inspected to form it. If the
context lies within a window, the symbol is *interior* to it, and every identical window has the same symbol at the
same offset.
"""

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from staplestat.llm.words import splitmix64

_POSITION_SENTINEL = 1 << 29


class Level(NamedTuple):
    """The symbol sequence after a compression round. Symbol i covers the word range [`starts[i]`, `starts[i + 1]`).

    Its context is [`seen_from[i]`, `seen_to[i]`). `formed` holds the indices of the symbols created in this round.
    """

    names: np.ndarray
    starts: np.ndarray
    seen_from: np.ndarray
    seen_to: np.ndarray
    formed: np.ndarray


def _merge_symbols(
    level: Level,
    merges_next: np.ndarray,
    checks_left: np.ndarray,
    checks_right: np.ndarray,
) -> Level:
    """Hash each merged group into one symbol. A symbol's context includes any neighbour it could have merged with."""
    boundaries = np.flatnonzero(np.concatenate([[True], ~merges_next, [True]]))
    heads, tails = boundaries[:-1], boundaries[1:] - 1
    merged = np.flatnonzero(heads != tails)
    hashes = level.names[heads]
    repeats = (tails[merged] - heads[merged]).astype(np.uint64)
    hashes[merged] = splitmix64(
        splitmix64(hashes[merged] + repeats) + level.names[tails[merged]]
    )
    context_starts = np.append(level.seen_from, np.int32(-_POSITION_SENTINEL))[
        heads - checks_left[heads]
    ]
    context_ends = np.append(level.seen_to, np.int32(2 * _POSITION_SENTINEL))[
        tails + checks_right[tails]
    ]
    return Level(hashes, level.starts[boundaries], context_starts, context_ends, merged)


def _compress_runs(level: Level) -> Level:
    all_true = np.ones(len(level.names), bool)
    return _merge_symbols(
        level, level.names[1:] == level.names[:-1], all_true, all_true
    )


def _compress_pairs(level: Level, round_number: int) -> Level:
    is_left = splitmix64(level.names + round_number) < 1 << 63
    return _merge_symbols(level, is_left[:-1] & ~is_left[1:], ~is_left, is_left)


def recompress(word_hashes: np.ndarray, width: int) -> list[Level]:
    """Return all levels, from the word hashes up to the first with no symbol interior to a `width`-word window."""
    positions = np.arange(len(word_hashes) + 1, dtype=np.int32)
    levels = [
        Level(word_hashes, positions, positions[:-1], positions[1:], positions[:0])
    ]
    for round_number in count():
        current = levels[-1]
        if not (current.seen_to - current.seen_from <= width).any():
            return levels
        levels.append(
            _compress_pairs(current, round_number)
            if round_number % 2
            else _compress_runs(current)
        )


def _range_maxima(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, length: int
) -> np.ndarray:
    """Return the maximum value among the closed ranges covering each position, or 0 if none covers it."""
    exponents = np.frexp(ends - starts + 1)[1] - 1
    maxima = np.zeros(length, np.uint64)
    # Cover each range with two power-of-two blocks; each pass propagates a block's maximum to its two halves.
    for exponent in range(exponents.max(initial=0), -1, -1):
        block_size = 1 << exponent
        selected = np.flatnonzero(exponents == exponent)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, starts[selected], values[selected])
        np.maximum.at(maxima, ends[selected] + 1 - block_size, values[selected])
    return maxima


def find_anchors(levels: list[Level], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's occurrence id and hash for the window starting at each word.

    The anchor is the longest interior symbol whose context spans at most half a window, so many neighbouring
    windows share it. Its hash includes the context words, which keeps it selective even for a short symbol. Both
    values are 0 where no such symbol exists, such as inside a long run of one word.
    """
    n_words = len(levels[0].names)
    prefix_sums = np.append(np.uint64(0), np.cumsum(levels[0].names))
    candidates = []
    for level in levels:
        eligible = level.formed[
            2
            * (
                level.seen_to[level.formed]
                - level.seen_from[level.formed].astype(np.int64)
            )
            <= width
        ]
        context_starts = level.seen_from[eligible]
        context_ends = level.seen_to[eligible]
        context_hashes = (
            level.names[eligible]
            + prefix_sums[context_ends]
            - prefix_sums[context_starts]
        )
        candidates.append(
            (
                context_hashes,
                level.starts[eligible + 1] - level.starts[eligible],
                np.maximum(context_ends - width, 0),
                context_starts,
            )
        )
    hashes, lengths, first_windows, last_windows = map(np.concatenate, zip(*candidates))
    # Break ties by hash, then level and position. This ordering is independent of the window's location.
    occurrence_ids = np.arange(1, len(hashes) + 1, dtype=np.uint64)
    priorities = (
        np.minimum(lengths, 255).astype(np.uint64) << 56
        | hashes >> 40 << 32
        | occurrence_ids
    )
    anchor_ids = (
        _range_maxima(first_windows, last_windows, priorities, n_words) & 0xFFFFFFFF
    ).astype(np.int64)
    return anchor_ids, np.append(np.uint64(0), hashes)[anchor_ids]


def window_signatures(
    levels: list[Level], window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute each window's signature from the interior symbols that cover it. `window_starts` must be ascending.

    Each level trims at most one run from either end of the interior, and these runs cover the window without overlap.
    Two windows therefore contain the same words if and only if the same runs are trimmed at the same offsets.
    """
    signatures = np.zeros(len(window_starts), np.uint64)
    active = np.arange(len(window_starts))
    window_starts = window_starts.astype(np.int32)
    left, right = low, high = window_starts, window_starts + width
    for level, next_level in pairwise(levels):
        next_low = np.searchsorted(next_level.seen_from, window_starts)
        next_high = np.searchsorted(
            next_level.seen_to, window_starts + width, side="right"
        )
        next_left = np.clip(next_level.starts[next_low], left, right)
        next_right = np.clip(next_level.starts[next_high], next_left, right)
        for symbol, start, end in (
            (low, left, next_left),
            (high - 1, next_right, right),
        ):
            trimmed = np.flatnonzero(start < end)
            signatures[active[trimmed]] += splitmix64(
                level.names[symbol[trimmed]]
                - (end[trimmed] - window_starts[trimmed]).astype(np.uint64)
            )
        remaining = np.flatnonzero(next_left < next_right)
        active, window_starts, low, high, left, right = (
            array[remaining]
            for array in (
                active,
                window_starts,
                next_low,
                next_high,
                next_left,
                next_right,
            )
        )
    return signatures
