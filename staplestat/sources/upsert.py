"""Upserts and deletes for partitioned Parquet tables, rewriting only the affected partitions.

Partition overwrites are not atomic, so new rows are first written to a hidden staging directory and tracked in
a journal until they are committed. The next writer completes any interrupted overwrite from the staged copy,
which makes every operation safe to retry. Assumes a single writer at a time.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.sources import files, tables

BUCKET = "bucket"


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by `partition`, a low-cardinality column of `schema` with path-safe values such as months.

    `bucket_by` splits each partition into hash buckets on those columns, so updating one key avoids rewriting
    most others. The bucket count is persisted in a sidecar file because it determines each key's bucket.
    Every write keeps the files sorted by `sort_by`.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str | None
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` (as returned by `partitions_of`), pruning the rest."""
        df = (
            self._stored()
            if partitions is None
            else self._stored().filter(self._folder.isin(list(partitions)))
        )
        return df.select(*tables.column_names(self.schema))

    def overwrite(self, df: DataFrame, num_buckets: int = 1) -> None:
        """Overwrite the entire table and reset its bucket count to `num_buckets`."""
        files.write_text(self.spark, self._bucket_count, str(num_buckets))
        tables.overwrite(
            self._placed(df), self.path, self._levels, sort_by=self.sort_by
        )

    def start_with(self, num_buckets: int) -> None:
        """Initialize the bucket count unless the table already has one."""
        if not files.read_text(self.spark, self._bucket_count):
            files.write_text(self.spark, self._bucket_count, str(num_buckets))

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        keep: Column | None = None,
    ) -> None:
        """Upsert `updates_df` on `key_columns`. Updates that fail the `keep` condition are treated as deletes.

        `updates_df` is read several times and should be materialized. A key must always map to the same partition.
        """
        updates_df = updates_df.select(*tables.column_names(self.schema))
        upserts_df = updates_df if keep is None else updates_df.filter(keep)
        if not files.exists(self.spark, self.path):
            tables.overwrite(
                self._placed(upserts_df), self.path, self._levels, sort_by=self.sort_by
            )
            return
        partitions = self.partitions_of(updates_df)
        unchanged_df = self.current_rows(partitions).join(
            updates_df, list(key_columns), "left_anti"
        )
        self.replace_partitions(partitions, unchanged_df.unionByName(upserts_df))

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows that match a row of `keys_df` on all of its columns."""
        self.recover()
        partitions = self.partitions_of(
            self.read().join(keys_df, keys_df.columns, "left_semi")
        )
        self.replace_partitions(
            partitions,
            self.current_rows(partitions).join(keys_df, keys_df.columns, "left_anti"),
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition paths for the rows of `df`, relative to the table root."""
        return sorted(
            path
            for (path,) in self._placed(df).select(self._folder).distinct().collect()
        )

    def current_rows(self, partitions: Sequence[str]) -> DataFrame:
        """Recover any interrupted write, then read `partitions`. Writers must see this recovered state."""
        self.recover()
        return self.read(partitions)

    def replace_partitions(self, partitions: Sequence[str], df: DataFrame) -> None:
        """Overwrite `partitions` with `df`, which may be derived from `current_rows`."""
        if not partitions:
            return
        if not all(
            re.fullmatch("/".join(rf"{name}=[\w+-]+" for name in self._levels), path)
            for path in partitions
        ):
            raise ValueError(
                f"The values of {self.partition} must be plain enough to serve as folder names."
            )
        tables.overwrite(df, self._staging)
        files.write_text(self.spark, self._journal, json.dumps(list(partitions)))
        self.recover()

    def recover(self) -> None:
        """Commit staged rows if the journal lists pending partitions. A truncated journal is ignored."""
        journal = files.read_text(self.spark, self._journal)
        if not journal.endswith("]"):
            return
        staged_df = tables.read(self.spark, self._staging, self.schema)
        rebalanced_df = self._placed(staged_df).hint("rebalance", *self._levels)
        writer = tables.parquet_writer(rebalanced_df, self._levels, self.sort_by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )
        for empty_partition in set(json.loads(journal)) - set(
            self.partitions_of(staged_df)
        ):
            tables.overwrite(
                staged_df.limit(0).drop(*self._levels),
                files.join(self.path, empty_partition),
            )
        files.write_text(self.spark, self._journal, "")

    def _stored(self) -> DataFrame:
        return tables.read_or_empty(
            self.spark,
            self.path,
            self.schema + f", {BUCKET} int" * bool(self.bucket_by),
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return df
        num_buckets = int(files.read_text(self.spark, self._bucket_count))
        return df.withColumn(
            BUCKET, F.pmod(F.hash(*self.bucket_by), F.lit(num_buckets))
        )

    @property
    def _levels(self) -> list[str]:
        return [
            name
            for name in (self.partition, BUCKET if self.bucket_by else None)
            if name
        ]

    @property
    def _folder(self) -> Column:
        return F.concat_ws(
            "/",
            *[
                F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
                for name in self._levels
            ],
        )

    @property
    def _bucket_count(self) -> str:
        return f"{self.path}.buckets"

    @property
    def _staging(self) -> str:
        return files.join(self.path, "_pending", "rows")

    @property
    def _journal(self) -> str:
        return files.join(self.path, "_pending", "partitions.json")
