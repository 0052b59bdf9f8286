"""Validate, deduplicate and pivot a raw table in one scan, one shuffle and one write.

The pivot already shuffles by state, commodity and day, which also co-locates all duplicates. A single aggregation
therefore selects each day's first retail and first wholesale row. Invalid rows pass through as separate groups, and
the output is partitioned by validity. The long and wide tables are both views of the staged daily rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import MARKETS, per_unit_price
from staplestat.operators import cleaning
from staplestat.operators.contracts import VIOLATIONS_COLUMN
from staplestat.operators.dictionary import Dictionary
from staplestat.operators.outliers import flag_outliers
from staplestat.operators.panel import PRICE_COLUMNS, has_any_price, with_margin
from staplestat.sources import tables
from staplestat.sources.scratch import stage_partitioned


@dataclass(frozen=True)
class RoutedRows:
    """The result of validating, deduplicating and pivoting a raw table.

    `days` has one column per market with the price and encoded `details` of that market's first valid row of the day.
    `rejected` holds the invalid rows with their rejection reasons. `dropped_rows` counts invalid and duplicate rows,
    and `rule_failures` counts the rows that violate each rule.
    """

    days: DataFrame
    details: Dictionary
    rejected: DataFrame
    dropped_rows: dict[str, int]
    rule_failures: dict[str, int]

    def long(self) -> DataFrame:
        """Return the long table, equivalent to the output of `clean_long`."""
        unpivoted = self.days.unpivot(
            list(tables.PANEL_KEY), list(MARKETS), "market", "first"
        )
        reported = unpivoted.filter(F.col("first.is_there")).select(
            *tables.LONG_KEY, "first.*"
        )
        long = self.details.decode(
            cleaning.with_derived_price_columns(flag_outliers(reported))
        )
        return long.select(*tables.column_names(tables.LONG_PRICES))

    def wide(self) -> DataFrame:
        """Return the wide table, equivalent to applying `pivot_wide` to the long table."""
        prices = [
            per_unit_price(f"{market}.price", F.lit(market)).alias(name)
            for market, name in PRICE_COLUMNS.items()
        ]
        return with_margin(
            self.days.select(*tables.PANEL_KEY, *prices).filter(has_any_price())
        )


def _first_row_for_market(market: str, details: Dictionary) -> Column:
    is_market = F.col("market") == market
    fields = [
        F.min_by(name, F.when(is_market, F.col("position"))).alias(name)
        for name in ("price", *details.carried)
    ]
    return F.struct(F.bool_or(is_market).alias("is_there"), *fields).alias(market)


def route_raw_rows(raw: DataFrame, registry: DataFrame, staging_dir: str) -> RoutedRows:
    """Validate each raw row once, and write the daily rows and invalid rows to the new directory `staging_dir`.

    Counts are collected after the shuffle, in the write stage, where task retries are not double-counted.
    """
    contract = cleaning.cleaning_contract(raw, registry)
    details = Dictionary.of(raw, cleaning.DETAILS)
    is_valid = F.col(VIOLATIONS_COLUMN) == ""
    helper_cols = {
        "raw_row": F.struct(*raw.columns),
        "position": cleaning.load_position(raw),
    }
    parsed = cleaning.validate_and_parse(
        raw.withColumns(helper_cols), contract, details
    )
    grouped = parsed.groupBy(
        *tables.PANEL_KEY,
        VIOLATIONS_COLUMN,
        F.when(~is_valid, F.col("raw_row")).alias("invalid_row"),
    ).agg(
        F.count("*").alias("n_rows"),
        *[_first_row_for_market(market, details) for market in MARKETS],
    )

    n_retained = sum(F.col(f"{market}.is_there").cast("long") for market in MARKETS)
    drop_metrics = {
        "invalid": F.sum(F.when(~is_valid, F.col("n_rows"))),
        "duplicates": F.sum(F.when(is_valid, F.col("n_rows") - n_retained)),
    }
    rule_metrics = contract.failure_counts("n_rows")
    staged, counts = stage_partitioned(
        grouped.withColumn("is_valid", is_valid),
        staging_dir,
        "is_valid",
        **drop_metrics,
        **rule_metrics,
    )
    invalid = staged.filter("not is_valid").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return RoutedRows(
        staged.filter("is_valid").select(*tables.PANEL_KEY, *MARKETS),
        details,
        contract.explained(invalid.select("invalid_row.*", VIOLATIONS_COLUMN)),
        {name: counts[name] or 0 for name in drop_metrics},
        {name: counts[name] for name in rule_metrics},
    )
