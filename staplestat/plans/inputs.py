"""Input loaders and helpers shared across queries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.operators.joins import union_all
from staplestat.operators.panel import margins
from staplestat.session import run_concurrently
from staplestat.sources import tables


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "price_panel")


def load_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins(load_panel(spark, data_dir))


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "source_registry")


def load_raw_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.spread(
        tables.load(spark, data_dir, "raw_prices"), "row_id"
    ), load_registry(spark, data_dir)


def apply_by_state_and_commodity(
    operator: Callable[[DataFrame, str], DataFrame], df: DataFrame
) -> DataFrame:
    """Apply `operator` by state and by commodity and union the results; `group_col` identifies the grouping."""

    def apply_by_group(group_col: str) -> DataFrame:
        result_df = operator(df, group_col).withColumnRenamed(group_col, "group_name")
        return result_df.select(F.lit(group_col).alias("group_col"), "*")

    return union_all(
        run_concurrently(
            df.sparkSession,
            *[partial(apply_by_group, group_col) for group_col in tables.SERIES_KEY]
        )
    )
