"""The star schema of the wide panel: three dimensions and a fact table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import year_month
from staplestat.operators.joins import union_all
from staplestat.operators.ranking import with_row_number
from staplestat.sources.tables import PANEL_KEY, SERIES_KEY

MEASURES = ("retail_price", "wholesale_price", "margin_pct")
_CALENDAR_COLUMNS = ("year", "month", "year_month")


def build_name_dimension(df: DataFrame, name_col: str, last_id: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys after `last_id` to the distinct values of `name_col`, in code point order."""
    numbered = with_row_number(df.select(name_col).distinct(), [name_col], "number")
    return numbered.select(
        (F.col("number") + last_id).alias(f"{name_col}_id"), name_col
    )


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct dates with their calendar attributes."""
    calendar = {
        "year": F.year("date").cast("long"),
        "month": F.month("date").cast("long"),
        "year_month": year_month(),
    }
    return df.select("date").distinct().withColumns(calendar)


def build_fact_table(
    wide: DataFrame, dim_state: DataFrame, dim_commodity: DataFrame
) -> DataFrame:
    """Replace the wide table's names with surrogate keys and add the `year_month` partition column."""
    joined = wide.join(dim_state, "state").join(dim_commodity, "commodity")
    return joined.select(
        "date", "state_id", "commodity_id", *MEASURES, year_month().alias("year_month")
    )


@dataclass(frozen=True)
class StarSchema:
    """The dimension and fact tables. `facts` includes its `year_month` partition column."""

    dim_state: DataFrame
    dim_commodity: DataFrame
    dim_date: DataFrame
    facts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        dimensions = {
            "dim_state": self.dim_state,
            "dim_commodity": self.dim_commodity,
            "dim_date": self.dim_date,
        }
        return {**dimensions, "fact_price": self.facts.drop("year_month")}

    def joined(self) -> DataFrame:
        """Join the fact table to all dimensions, keeping the surrogate keys.

        The join key includes `year_month` so that a filter on any calendar column prunes fact table partitions.
        """
        with_dates = self.facts.join(self.dim_date, ["date", "year_month"])
        denormalized = with_dates.join(self.dim_state, "state_id").join(
            self.dim_commodity, "commodity_id"
        )
        return denormalized.select(
            *PANEL_KEY, "state_id", "commodity_id", *_CALENDAR_COLUMNS, *MEASURES
        )

    def view(self) -> DataFrame:
        """Return the denormalized facts with names and calendar columns."""
        return self.joined().select("date", *_CALENDAR_COLUMNS, *SERIES_KEY, *MEASURES)

    def register(self) -> None:
        """Register the four tables and `fact_price_view` as temporary views."""
        for name, table in {**self.tables(), "fact_price_view": self.view()}.items():
            table.createOrReplaceTempView(name)

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | Sequence | None = None
    ) -> DataFrame:
        """Register the temporary views and run a Spark SQL statement, binding `:name` or `?` parameters."""
        self.register()
        return self.facts.sparkSession.sql(statement, parameters)

    def row_counts(self) -> DataFrame:
        return union_all(
            table.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
            for name, table in self.tables().items()
        )
