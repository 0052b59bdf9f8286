"""DuckDB reference SQL for the exact (non-approximate) queries in `plans.cleaning`."""

from staplestat.plans.inputs_sql import (
    PANEL_CTES,
    PANEL_PRICES_CTES,
    build_fences_cte,
    build_pivot_sql,
)

_DATE_FORMAT_CHECK = "regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')"
_PARSED_DATE = "try_strptime(date, '%d-%m-%Y')::DATE"
_TEXT_COLUMNS = ("date", "state", "market", "commodity", "unit")

# Each rule is a (column, check name, failure condition) tuple.
_MARKET_RULE = ("market", "allowed", "market NOT IN ('Retail', 'Wholesale')")
_RAW_RULES = [
    *[
        (name, "not_null", f"{name} IS NULL")
        for name in (
            *_TEXT_COLUMNS,
            "source_dataset_id",
            "source_file_sha256",
            "ingested_at",
        )
    ],
    ("date", "pattern", f"NOT {_DATE_FORMAT_CHECK}"),
    ("price", "pattern", "NOT regexp_full_match(price, '[0-9]+([.][0-9]+)?')"),
    (
        "source_file_sha256",
        "pattern",
        "NOT regexp_full_match(source_file_sha256, '[0-9a-f]{64}')",
    ),
    _MARKET_RULE,
    (
        "source_dataset_id",
        "allowed",
        "source_dataset_id NOT IN (SELECT dataset_id FROM source_registry)",
    ),
]
_VALID_DATE_RULE = (
    "date",
    "real_date",
    f"{_DATE_FORMAT_CHECK} AND ({_PARSED_DATE} IS NULL OR date LIKE '%0000')",
)
_LONG_RULES = [
    *[(name, "not_null", f"{name} IS NULL") for name in _TEXT_COLUMNS],
    _MARKET_RULE,
    ("price", "non_negative", "price < 0"),
]


def _build_failure_counts_sql(table: str, rules: list[tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, '{check}' AS check_name, count(*) AS n_failed,
                   min({column}::VARCHAR) AS example
            FROM {table} WHERE {failure_condition}"""
        for column, check, failure_condition in rules
    )


VALIDATE_RAW = _build_failure_counts_sql("raw_prices", _RAW_RULES)

VALIDATE_LONG = _build_failure_counts_sql("price_feed", _LONG_RULES)

_WIDE_RULES = [
    *[(name, "not_null", f"{name} IS NULL") for name in ("state", "commodity", "date")],
    *[
        (name, "non_negative", f"{name} < 0")
        for name in ("retail_price", "wholesale_price")
    ],
]

VALIDATE_WIDE = f"""
    WITH candidate AS (
        SELECT state, commodity, date, retail_price, wholesale_price FROM price_panel
        UNION ALL
        SELECT state, commodity, date, first(price ORDER BY report_id) FILTER (market = 'Retail'),
               first(price / 100 ORDER BY report_id) FILTER (market = 'Wholesale')
        FROM price_feed GROUP BY state, commodity, date)
    SELECT column_name, check_name, n_failed FROM ({_build_failure_counts_sql("candidate", _WIDE_RULES)})
    UNION ALL
    SELECT 'state,commodity,date', 'unique', count(*)
    FROM (FROM candidate QUALIFY count(*) OVER (PARTITION BY state, commodity, date) > 1)
"""

RAW_FAILURE_CASES = " UNION ALL ".join(
    f"""SELECT row_id, '{column}' AS column_name, '{check}' AS check_name, {column}::VARCHAR AS failed_value,
               source_dataset_id
        FROM raw_prices WHERE {failure_condition}"""
    for column, check, failure_condition in [*_RAW_RULES, _VALID_DATE_RULE]
)

DEDUP_KEEP_FIRST = """
    SELECT row_id, date, state, market, commodity, price, unit, source_dataset_id,
           count(*) OVER same_key - 1 AS n_dropped
    FROM raw_prices
    WINDOW same_key AS (PARTITION BY date, state, market, commodity)
    QUALIFY row_id = min(row_id) OVER same_key
"""

_LONG_CTES = f"""
    valid AS (
        SELECT * REPLACE ({_PARSED_DATE} AS date, try_cast(price AS DOUBLE) AS price)
        FROM raw_prices WHERE row_id NOT IN (SELECT row_id FROM ({RAW_FAILURE_CASES}))),
    kept AS (FROM valid QUALIFY row_id = min(row_id) OVER (PARTITION BY date, state, market, commodity)),
    {build_fences_cte("kept")},
    long_prices AS (
        SELECT date, state, market, commodity, price, unit, source_dataset_id, source_file_sha256, ingested_at,
               price IS NULL AS price_missing,
               coalesce(price < low_fence OR price > high_fence, false) AS price_outlier,
               CASE WHEN market = 'Wholesale' THEN price / 100 ELSE price END AS price_normalized
        FROM kept LEFT JOIN fences USING (commodity, market))
"""

CLEAN_LONG = f"WITH {_LONG_CTES} SELECT * FROM long_prices"

PIVOT_WIDE = f"WITH {_LONG_CTES} {build_pivot_sql('long_prices')}"

JOB_TRANSFORM = PIVOT_WIDE

REPIVOT_WITHOUT_OUTLIERS = (
    f"WITH {_LONG_CTES} {build_pivot_sql('(FROM long_prices WHERE NOT price_outlier)')}"
)

OUTLIER_FENCES = f"""
    WITH {_LONG_CTES}
    SELECT commodity, market, n, q1, q3, low_fence, high_fence,
           count(*) FILTER (price < low_fence) AS n_low, count(*) FILTER (price > high_fence) AS n_high
    FROM kept JOIN fences USING (commodity, market) GROUP BY ALL
"""

ROW_RECONCILIATION = f"""
    WITH {_LONG_CTES},
    fates AS (
        SELECT valid.row_id, valid.row_id = kept.row_id AS is_kept, valid.price IS NULL AS is_missing,
               valid.price IS DISTINCT FROM kept.price AS differs
        FROM valid JOIN kept USING (date, state, market, commodity))
    SELECT source_dataset_id, count(*) AS raw_rows, count(*) FILTER (is_kept IS NULL) AS invalid_rows,
           count(*) FILTER (NOT is_kept) AS duplicate_rows,
           count(*) FILTER (is_kept AND is_missing) AS missing_price_rows,
           count(*) FILTER (is_kept AND NOT is_missing) AS priced_rows,
           count(*) FILTER (differs) AS conflicting_rows
    FROM raw_prices LEFT JOIN fates USING (row_id) GROUP BY source_dataset_id
"""

UNIT_AUDIT = f"""
    WITH {_LONG_CTES},
    units AS (SELECT commodity, market, unit, count(*) AS n_rows, median(price) AS median_price FROM kept GROUP BY ALL)
    SELECT commodity, market, unit, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY commodity, market) AS share,
           median_price,
           row_number() OVER (PARTITION BY commodity, market ORDER BY n_rows DESC, unit) = 1 AS is_usual
    FROM units
"""

QUALITY_BY_GROUP = f"""
    WITH {_LONG_CTES}
    SELECT commodity, market, count(*) AS n_rows, count(*) FILTER (price_missing) AS n_missing,
           count(*) FILTER (price_outlier) AS n_outliers,
           min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean,
           n_missing / n_rows AS missing_rate
    FROM long_prices GROUP BY commodity, market
"""

QUALITY_LONG = f"""
    WITH {_LONG_CTES}
    SELECT count(*) AS total_rows, count(DISTINCT state) AS distinct_states,
           count(DISTINCT commodity) AS distinct_commodities, count(DISTINCT date) AS distinct_dates,
           min(date) AS first_date, max(date) AS last_date,
           count(*) FILTER (price_missing) AS total_missing_price,
           count(*) FILTER (price_outlier) AS total_outliers_flagged
    FROM long_prices
"""

QUALITY_WIDE = f"""
    WITH {PANEL_CTES}
    SELECT count(*) AS total_rows, count(*) - count(retail_price) AS rows_missing_retail,
           count(*) - count(wholesale_price) AS rows_missing_wholesale,
           count(retail_price + wholesale_price) AS rows_with_both_prices
    FROM wide
"""

SERIES_COVERAGE = f"""
    WITH {PANEL_CTES},
    calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM wide),
    due AS (
        SELECT state, date FROM state_register JOIN calendar
        ON date >= valid_from AND (valid_to IS NULL OR date <= valid_to)),
    expected AS (
        SELECT state, count(date) AS expected_days FROM state_register LEFT JOIN due USING (state) GROUP BY state)
    SELECT state, commodity, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
           count(*) - count(retail_price) AS missing_retail, count(*) - count(wholesale_price) AS missing_wholesale,
           expected_days,
           count(retail_price + wholesale_price) FILTER (due.date IS NOT NULL) / nullif(expected_days, 0) AS coverage
    FROM wide LEFT JOIN due USING (state, date) LEFT JOIN expected USING (state)
    GROUP BY state, commodity, expected_days
"""

REPORTING_GAPS = f"""
    WITH {PANEL_PRICES_CTES},
    steps AS (SELECT *, lead(date) OVER (PARTITION BY state, commodity, market ORDER BY date) AS next_date FROM prices)
    SELECT state, commodity, market, date + 1 AS gap_start, next_date - 1 AS gap_end, next_date - date - 1 AS gap_days
    FROM steps WHERE gap_days > 0
"""
