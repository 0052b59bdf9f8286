"""Deterministic sampling that depends only on the data and the seed, never on row order or partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def seeded_sample(
    df: DataFrame,
    size: int,
    key_cols: Sequence[str],
    seed: int = SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly min(size, N) of the N rows uniformly without replacement. `key_cols` must form a unique key.

    Selects the rows with the lowest seeded key hashes. Hashes above a threshold are filtered out during the
    scan, so the final top-k processes about `size` rows in total rather than `size` per task.
    The threshold depends on N, which is counted unless it is passed as `n_rows`.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= size:
        return df
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 1)
    # Oversample so that the probability of fewer than `size` rows passing the filter is below 1e-30.
    fraction = (size + 12 * math.sqrt(size) + 150) / n_rows
    candidates = df.filter(key_hash < int(fraction * 2**63)) if fraction < 1 else df
    return candidates.orderBy(key_hash, *key_cols).limit(size)
