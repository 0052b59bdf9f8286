"""Column expressions for prices, margins and calendar fields. Missing values are always null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staplestat.functions.text import full_match

RETAIL = "Retail"
WHOLESALE = "Wholesale"
MARKETS = (RETAIL, WHOLESALE)

# Retail prices are quoted per unit, wholesale prices per 100 units.
WHOLESALE_LOT = 100.0

# Raw date format: dd-MM-yyyy.
DAY_FIRST_PATTERN = "[0-9]{2}-[0-9]{2}-[0-9]{4}"

_MICROSECONDS_PER_DAY = 86_400_000_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Apply this before any comparison, because Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_present(value: Column | str) -> Column:
    """Check that a value is neither null nor NaN. The null check is pushed down to the Parquet scan."""
    return _to_column(value).isNotNull() & ~F.isnan(value)


def margin(
    retail: Column | str = "retail_price", wholesale: Column | str = "wholesale_price"
) -> Column:
    """Return the retail markup as a fraction of the wholesale price, or null if a price is missing or wholesale is 0.

    Rank statistics are sensitive to ties, so every job uses this exact expression.
    """
    return nan_to_null(
        F.try_divide(_to_column(retail) - _to_column(wholesale), wholesale)
    )


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the fractional change from `previous` to `current`, or null if `previous` is 0."""
    return F.try_divide(current, previous) - 1


def per_unit_price(
    price: Column | str = "price", market: Column | str = "market"
) -> Column:
    """Convert a price to a unit price based only on its market. Return null for an unknown market."""
    price = _to_column(price)
    market = _to_column(market)
    return F.when(market == RETAIL, price).when(
        market == WHOLESALE, price / WHOLESALE_LOT
    )


def parse_day_first(text: Column | str) -> Column:
    """Parse a dd-MM-yyyy string. Return null unless it is a valid Gregorian date in the years 1 to 9999."""
    text = _to_column(text)
    iso_date = F.concat(text.substr(7, 4), text.substr(3, 4), text.substr(1, 2))
    return F.when(
        full_match(text, DAY_FIRST_PATTERN) & ~text.endswith("0000"),
        iso_date.try_cast("date"),
    )


def year_month(date: Column | str = "date") -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.date_format(date, "yyyy-MM")


def month_number(date: Column | str = "date") -> Column:
    """Return months since January of year 0: a cheap grouping key whose differences are intervals in months."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(months: Column | str) -> Column:
    """Convert a `month_number` value to the first day of that month."""
    months = _to_column(months)
    return F.make_date(
        F.floor(months / 12).cast("int"),
        F.pmod(months, F.lit(12)).cast("int") + 1,
        F.lit(1),
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(_MICROSECONDS_PER_DAY)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )
