"""Operators for the live price feed, which has at-least-once delivery, out-of-order reports and corrections."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staplestat.functions.prices import nan_to_null, per_unit_price
from staplestat.operators.contracts import (
    schema_problems,
    usable_report_contract,
    wide_contract,
)
from staplestat.operators.panel import PRICE_COLUMNS, with_margin
from staplestat.sources.tables import PANEL_KEY, PRICE_FEED, PRICE_PANEL, WIDE_PRICES

# Schema of the report struct from `deduplicate_reports`. Structs compare field by field, so reports sort by arrival.
REPORT_DDL = "struct<received_at: timestamp, report_id: bigint, price: double>"
REPORT_COLUMNS = {market: f"{market.lower()}_report" for market in PRICE_COLUMNS}


def usable_reports(feed: DataFrame) -> DataFrame:
    """Filter to reports that are valid for the panel and add the per-unit `price_normalized`. Supports streaming."""
    return (
        usable_report_contract()
        .accepted(feed)
        .withColumn("price_normalized", per_unit_price(nan_to_null("price")))
    )


def deduplicate_reports(
    feed: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Keep one usable report per market for each state, commodity and date, even if its price is null.

    `agg_func` is `min` to keep the earliest report or `max` to keep the latest. Neither is affected by
    duplicates or batch boundaries, so this also supports streaming.
    """
    report = F.struct(
        "received_at", "report_id", F.col("price_normalized").alias("price")
    )
    market_aggs = [
        agg_func(F.when(F.col("market") == market, report)).alias(name)
        for market, name in REPORT_COLUMNS.items()
    ]
    return usable_reports(feed).groupBy(*PANEL_KEY).agg(*market_aggs)


def append_unchecked(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the wide table with the feed appended without validation, using the first report per key and market."""
    market_aggs = [
        F.min_by(
            per_unit_price(), F.when(F.col("market") == market, F.col("report_id"))
        ).alias(name)
        for market, name in PRICE_COLUMNS.items()
    ]
    daily_prices = feed.groupBy(*PANEL_KEY).agg(*market_aggs)
    return with_margin(panel.drop("margin_pct").unionByName(daily_prices))


def validate_append(
    panel: DataFrame, feed: DataFrame, strict: bool = False
) -> DataFrame:
    """Validate `append_unchecked` against the wide contract, reporting whether to append or merge the feed.

    Both schemas are checked before the union, which would coerce their types. Missing or mistyped columns are
    reported and excluded from the row-level rules. If `strict` is set, any failures are raised as a single error.
    """
    problems, conformed_dfs = [], []
    for df, schema in (
        (panel, WIDE_PRICES if "margin_pct" in panel.columns else PRICE_PANEL),
        (feed, PRICE_FEED),
    ):
        table_problems = schema_problems(df, schema)
        problems += table_problems
        conformed_dfs.append(
            df.drop(*[column for column, _, _ in table_problems]).to(
                StructType.fromDDL(schema)
            )
        )
    report = wide_contract().report(append_unchecked(*conformed_dfs), problems)
    if strict:
        wide_contract().raise_if_broken(report)
    return report
