"""Clean raw string rows into the long table. No values are imputed, and every dropped row has an explicit reason."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import nan_to_null, parse_day_first, per_unit_price
from staplestat.operators import bloom
from staplestat.operators.contracts import (
    VIOLATIONS_COLUMN,
    Contract,
    raw_contract,
    real_date,
)
from staplestat.operators.dictionary import Dictionary
from staplestat.operators.outliers import FENCE_FACTOR, flag_outliers
from staplestat.session import run_concurrently
from staplestat.sources import tables
from staplestat.sources.scratch import materialize, materialize_with_count, stage

# Low-cardinality columns that account for most of a row's size.
DETAILS = ("unit", "source_dataset_id", "source_file_sha256", "ingested_at")

_KEY_HASH = "_key_hash"


def load_order_columns(raw: DataFrame) -> list[str]:
    """Return the columns that sort a raw table in load order."""
    return (
        ["row_id"] if "row_id" in raw.columns else ["source_dataset_id", "source_row"]
    )


def load_position(raw: DataFrame) -> Column:
    """Combine the `load_order_columns` into one numeric sort key, with nulls last.

    Unlike a struct, a number can be aggregated without a sort.
    """
    *dataset_ids, row_number = (
        F.coalesce(name, F.lit(2**63 - 1)) for name in load_order_columns(raw)
    )
    return (
        dataset_ids[0] * F.lit(Decimal(10**19)) + row_number
        if dataset_ids
        else row_number
    )


def cleaning_contract(raw: DataFrame, registry: DataFrame) -> Contract:
    """Return the input contract for cleaning: the raw contract plus a check for valid calendar dates."""
    schema = tables.RAW_PRICES if "row_id" in raw.columns else tables.INGESTED_PRICES
    return raw_contract(registry, schema).plus(real_date("date"))


def _deduplicate_by_aggregation(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate with an aggregation rather than a window, so hot keys are combined before the shuffle."""
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    first_values = [
        F.min_by(name, sort_key).alias(name) for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(*first_values, (F.count("*") - 1).alias("n_dropped"))


def _repeated_keys(rows: DataFrame, key: Sequence[str]) -> bloom.BloomFilter | None:
    """Build a Bloom filter of duplicate key hashes, or return None if it would be too large to broadcast."""
    capacity = bloom.max_filter_keys(rows.sparkSession)
    if not capacity:
        return None
    hash_counts = rows.groupBy(F.xxhash64(*key).alias(_KEY_HASH)).count()
    duplicate_hashes, n_keys = materialize_with_count(
        hash_counts.filter("count > 1").select(_KEY_HASH)
    )
    return (
        bloom.BloomFilter.of(duplicate_hashes, _KEY_HASH, n_keys)
        if n_keys <= capacity
        else None
    )


def _deduplicate(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    duplicate_filter: bloom.BloomFilter | None,
    prepare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `prepare`, then deduplicate. It may drop rows and convert columns, but distinct keys must stay distinct."""
    if duplicate_filter is None:
        prepared = prepare(rows)
        return _deduplicate_by_aggregation(prepared, key, order_by).select(
            *prepared.columns, "n_dropped"
        )
    hashed = rows.withColumn(_KEY_HASH, F.xxhash64(*key))
    candidates, unique_rows = (
        df.drop(_KEY_HASH) for df in duplicate_filter.split(hashed, _KEY_HASH)
    )
    # Materialize the duplicate candidates so that Spark cannot push `prepare` below the Bloom filter.
    deduplicated = _deduplicate_by_aggregation(
        prepare(materialize(candidates)), key, order_by
    )
    return (
        prepare(unique_rows)
        .withColumn("n_dropped", F.lit(0).cast("long"))
        .unionByName(deduplicated)
    )


def deduplicate(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by`, and count the dropped duplicates in `n_dropped`.

    The first row is kept even if its values are null. Rows that tie in `order_by` must be identical.

    Most keys are unique, so key hashes are counted first and a Bloom filter of the duplicates lets all other rows
    skip the shuffle. False positives are harmless: they are aggregated along with the duplicates. If the duplicate
    keys exceed the filter's capacity, all rows go through one aggregation. Either way, no row is shuffled twice.
    `rows` is read up to three times, so it should be a scan or be materialized.
    """
    return _deduplicate(
        rows, key, order_by, _repeated_keys(rows, key), lambda rows: rows
    )


def parse_types(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Parse the `date` and `price` strings into a date and a double, preserving nulls.

    Unparseable values fail the job, or become null if `strict` is false.
    """
    parsed = {
        "date": parse_day_first("date"),
        "price": F.col("price").try_cast("double"),
    }
    if strict:
        for name, value in parsed.items():
            error = F.raise_error(
                F.format_string(f"Cannot read '%s' as a {name}", name)
            )
            parsed[name] = F.when(F.col(name).isNotNull(), F.coalesce(value, error))
    return raw.withColumns(
        {"date": parsed["date"], "price": nan_to_null(parsed["price"])}
    )


def validate_and_parse(
    raw: DataFrame, contract: Contract, dictionary: Dictionary
) -> DataFrame:
    """Annotate every raw row with its violations, parse its types and encode the `dictionary` columns.

    Rules on the encoded columns are evaluated against the dictionary entries.
    """
    encoded = dictionary.encode(
        raw, lambda rows: contract.judged(rows, dictionary.columns)
    )
    unencoded_cols = [name for name in raw.columns if name not in dictionary.columns]
    return parse_types(contract.judged(encoded, unencoded_cols), strict=False)


def with_derived_price_columns(df: DataFrame) -> DataFrame:
    """Add `price_missing` and `price_normalized`, the per-unit price."""
    return df.withColumns(
        {"price_missing": F.isnull("price"), "price_normalized": per_unit_price()}
    )


def _deduplicate_valid_prices(
    raw: DataFrame,
    registry: DataFrame,
    dictionary: Dictionary,
    duplicate_filter: bloom.BloomFilter | None,
) -> DataFrame:
    position = load_position(raw)
    contract = cleaning_contract(raw, registry)

    # A valid date has only one string representation, so keys can be compared before they are parsed.
    def select_valid_rows(rows: DataFrame) -> DataFrame:
        parsed = validate_and_parse(
            rows.withColumn("position", position), contract, dictionary
        )
        return parsed.filter(F.col(VIOLATIONS_COLUMN) == "").select(
            *tables.LONG_KEY, "price", *dictionary.carried, "position"
        )

    return _deduplicate(
        raw.drop("note"),
        tables.LONG_KEY,
        ["position"],
        duplicate_filter,
        select_valid_rows,
    ).drop("position")


def deduplicate_valid_prices(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep the first valid raw row per date, state, market and commodity.

    Parses types, applies `with_derived_price_columns` and drops `note`.
    """
    return with_derived_price_columns(
        _deduplicate_valid_prices(
            raw, registry, Dictionary(DETAILS), _repeated_keys(raw, tables.LONG_KEY)
        )
    )


def clean_long(
    raw: DataFrame,
    registry: DataFrame,
    k: float = FENCE_FACTOR,
    with_details: bool = True,
) -> DataFrame:
    """Build the clean long table: the `deduplicate_valid_prices` rows with a `price_outlier` flag. Outliers are kept.

    Unit and provenance columns are dictionary-encoded into one code and decoded at the end. Callers that need neither
    should disable `with_details`. The outlier fences need a separate pass, so the deduplicated rows are staged.
    """
    dictionary, duplicate_filter = run_concurrently(
        raw.sparkSession,
        lambda: Dictionary.of(raw, DETAILS) if with_details else Dictionary(()),
        lambda: _repeated_keys(raw, tables.LONG_KEY),
    )
    deduplicated = stage(
        _deduplicate_valid_prices(raw, registry, dictionary, duplicate_filter).drop(
            "n_dropped"
        )
    )
    cleaned = dictionary.decode(
        with_derived_price_columns(flag_outliers(deduplicated, k=k))
    )
    return cleaned.select(
        *[
            name
            for name in tables.column_names(tables.LONG_PRICES)
            if name in cleaned.columns
        ]
    )


def reconcile_rows(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Count each dataset's raw rows by outcome: invalid, duplicate, kept without a price or kept with one.

    `conflicting_rows` counts the duplicates whose price differs from that of the row that was kept.
    """
    position = load_position(raw).alias("position")
    validated = parse_types(
        cleaning_contract(raw, registry).with_verdict(raw), strict=False
    )
    validated = stage(
        validated.select(
            *tables.LONG_KEY, "source_dataset_id", "price", "is_valid", position
        )
    )

    # Only duplicate keys are joined back; all other valid rows are kept by definition.
    first_rows = deduplicate(
        validated.filter("is_valid"), tables.LONG_KEY, ["position"]
    ).filter("n_dropped > 0")
    kept_cols = F.col("position").alias("kept_at"), F.col("price").alias("kept_price")
    kept_lookup = first_rows.select(*tables.LONG_KEY, *kept_cols, "n_dropped")
    is_duplicate = F.col("is_valid") & F.coalesce(
        F.col("position") != F.col("kept_at"), F.lit(False)
    )
    is_kept = F.col("is_valid") & ~is_duplicate
    return (
        bloom.attach_sparse(
            validated, kept_lookup, tables.LONG_KEY, "n_dropped", "position"
        )
        .groupBy("source_dataset_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~F.col("is_valid")).alias("invalid_rows"),
            F.count_if(is_duplicate).alias("duplicate_rows"),
            F.count_if(is_kept & F.isnull("price")).alias("missing_price_rows"),
            F.count_if(is_kept & F.isnotnull("price")).alias("priced_rows"),
            F.count_if(
                is_duplicate & ~F.col("price").eqNullSafe(F.col("kept_price"))
            ).alias("conflicting_rows"),
        )
    )
