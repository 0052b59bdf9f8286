"""Dictionary encoding that replaces wide, low-cardinality columns with a single integer to reduce shuffle size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.operators.joins import null_safe_join, estimate_table_bytes
from staplestat.session import MAX_SYNOPSIS_BYTES, get_size_limit
from staplestat.sources.scratch import materialize_with_metrics

_CODE = "_code"


@dataclass(frozen=True)
class Dictionary:
    """Maps each distinct combination of `columns` to a code. If `entries` is None, the columns stay unencoded."""

    columns: Sequence[str]
    entries: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Dictionary":
        """Build a dictionary that can encode `df` or any subset of its rows.

        Encoding is disabled if the dictionary is too large to broadcast, since joining it would add shuffles.
        """
        lookup = (
            df.select(*columns)
            .distinct()
            .withColumn(_CODE, F.monotonically_increasing_id())
        )
        entries, metrics = materialize_with_metrics(
            lookup, n_bytes=estimate_table_bytes(lookup)
        )
        can_broadcast = metrics["n_bytes"] <= get_size_limit(
            df.sparkSession, MAX_SYNOPSIS_BYTES
        )
        return cls(columns, entries if can_broadcast else None)

    @property
    def carried(self) -> Sequence[str]:
        """The column names that replace `columns` after encoding."""
        return self.columns if self.entries is None else [_CODE]

    def encode(
        self, df: DataFrame, derive: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Replace `columns` with their code. `derive` can first add derived columns, per entry rather than per row."""
        if self.entries is None:
            return derive(df)
        return null_safe_join(df, F.broadcast(derive(self.entries)), self.columns).drop(
            *self.columns
        )

    def decode(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.entries is None
            else df.join(F.broadcast(self.entries), _CODE).drop(_CODE)
        )
