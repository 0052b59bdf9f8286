"""Check sparse elimination against NumPy's dense linear algebra."""

import numpy as np
import pyarrow as pa
import pytest

from staplestat.operators import sparse
from staplestat.operators.elimination import factorize, with_inverse_values
from staplestat.session import MAX_BROADCAST_BYTES, MAX_DENSE_LEVELS
from tests.helpers import settings


def _stored(spark, gram):
    entries = pa.table([*np.nonzero(gram), gram[gram != 0]], ["row", "column", "value"])
    return sparse.SparseMatrix.summing(spark.createDataFrame(entries), len(gram))


def _pairwise_gram_matrix(size, pairs):
    """Return X'X for pairwise contrasts between levels, with one null-space dimension per connected component."""
    design = np.zeros((len(pairs), size))
    for row, pair, weight in zip(
        design, pairs, np.random.default_rng(0).uniform(1, 30, len(pairs))
    ):
        row[list(pair)] = weight, -weight
    return design.T @ design


def test_factorize_bounds_steps_and_tiles_for_chain_with_hub(spark):
    size, hub = 120, 60
    chain = [level for level in range(size) if level != hub]
    gram = _pairwise_gram_matrix(
        size, [*zip(chain, chain[1:]), *[(hub, level) for level in chain]]
    ) + np.eye(size)
    with settings(spark, {MAX_DENSE_LEVELS: 19}):
        inverse, rank = factorize(_stored(spark, gram), gram.diagonal())
    expected = np.linalg.inv(gram)
    rhs = np.arange(2.0 * size).reshape(size, 2)
    n_blocks = inverse.blocks.count
    assert rank == size and 1 < len(inverse.steps) <= np.log2(n_blocks)
    assert inverse @ rhs == pytest.approx(expected @ rhs)
    assert (
        inverse.tiles_at(np.eye(n_blocks, dtype=bool)).tiles.count()
        <= 7 * n_blocks
        < n_blocks**2 / 4
    )

    indices = [(0, 119), (119, 0), (5, 5), (5, 5), (hub, 17), (40, 90)]
    entries = with_inverse_values(
        spark.createDataFrame(indices, "row bigint, column bigint"), inverse
    ).collect()
    assert sorted((row, column) for column, row, _ in entries) == sorted(indices)
    assert [entry.value for entry in entries] == pytest.approx(
        [expected[entry.row, entry.column] for entry in entries]
    )


@pytest.mark.parametrize("n_left_out", [0, 5, 20])
def test_disconnected_components_and_excluded_levels_reduce_rank(spark, n_left_out):
    gram = _pairwise_gram_matrix(
        20, [(level, level + 1) for level in range(18) if level % 6 != 5]
    )
    counts = np.where(np.arange(20) < n_left_out, 0, gram.diagonal() + 1)
    with settings(spark, {MAX_DENSE_LEVELS: 12}):
        inverse, rank = factorize(_stored(spark, gram), counts)
    masked_gram = gram * np.outer(counts > 0, counts > 0)
    dense_inverse = inverse @ np.eye(20)
    assert rank == np.linalg.matrix_rank(masked_gram)
    assert masked_gram @ dense_inverse @ masked_gram == pytest.approx(
        masked_gram, abs=1e-8
    )
    assert inverse.diagonal() == pytest.approx(dense_inverse.diagonal())


def test_operand_exceeding_broadcast_limit_is_multiplied_in_batches(spark, monkeypatch):
    gram = _pairwise_gram_matrix(6, [(0, 1), (1, 2), (2, 5)])
    rhs = np.arange(30.0).reshape(6, 5)
    sizes = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(sparse, "_SLAB", 4)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: sizes.append(value.nbytes) or broadcast(value),
    )
    with settings(spark, {MAX_BROADCAST_BYTES: 100}):
        assert _stored(spark, gram) @ rhs == pytest.approx(gram @ rhs)
    assert sizes == [96, 96, 48]
