"""Common table expressions (CTEs) shared across the DuckDB SQL modules."""

# `wide` contains all panel rows with NaN replaced by null; `margins` keeps those with a non-null margin.
PANEL_CTES = """
    nulled AS (
        SELECT state, commodity, date,
               CASE WHEN NOT isnan(retail_price) THEN retail_price END AS retail_price,
               CASE WHEN NOT isnan(wholesale_price) THEN wholesale_price END AS wholesale_price
        FROM price_panel),
    wide AS (SELECT *, (retail_price - wholesale_price) / nullif(wholesale_price, 0) AS margin_pct FROM nulled),
    margins AS (SELECT * FROM wide WHERE margin_pct IS NOT NULL)
"""


def quantile(column: str, probability: float) -> str:
    """Build SQL for an interpolated quantile that is exact for tied values, which `quantile_cont` may not be."""
    sorted_values = f"list_sort(list({column}) FILTER ({column} IS NOT NULL))"
    position = f"((count({column}) - 1) * {probability}::DOUBLE)"
    lower, upper = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"CASE WHEN {lower} = {upper} THEN {lower} ELSE quantile_cont({column}, {probability}) END"


def build_fences_cte(relation: str) -> str:
    """Build the `fences` CTE: price quartiles and IQR outlier fences per commodity and market."""
    return f"""
    fences AS (
        SELECT commodity, market, count(price) AS n,
               {quantile("price", 0.25)} AS q1, {quantile("price", 0.75)} AS q3,
               q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
        FROM {relation} WHERE price IS NOT NULL GROUP BY commodity, market)
    """


# `prices` unpivots the panel to one row per non-null price; `fences` holds the outlier bounds.
PANEL_PRICES_CTES = f"""
    {PANEL_CTES},
    prices AS (
        SELECT * FROM (
            SELECT state, commodity, date, 'Retail' AS market, retail_price AS price FROM wide
            UNION ALL SELECT state, commodity, date, 'Wholesale', wholesale_price FROM wide)
        WHERE price IS NOT NULL),
    {build_fences_cte("prices")}
"""

# `reports` is the price feed with NaN replaced by null, a unit-normalized price and a `usable` validity flag.
REPORTS_CTE = """
    reports AS (
        SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price),
               CASE WHEN isnan(price) THEN NULL WHEN market = 'Wholesale' THEN price / 100 ELSE price END
                   AS price_normalized,
               coalesce(date IS NOT NULL AND state IS NOT NULL AND commodity IS NOT NULL
                        AND market IN ('Retail', 'Wholesale')
                        AND (price IS NULL OR isnan(price) OR (price >= 0 AND isfinite(price))), false) AS usable
        FROM price_feed)
"""

# `lines` parses each log line as JSON (null if invalid); `log_events` keeps those with an event type and job name.
EVENTS_CTES = """
    lines AS (SELECT line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM lineage_log),
    log_events AS (
        SELECT line_no, doc, doc ->> '$.eventType' AS event_type, doc ->> '$.job.name' AS job_name,
               doc ->> '$.run.runId' AS run_id,
               doc ->> '$.inputs[*].name' AS inputs, doc ->> '$.outputs[*].name' AS outputs
        FROM lines WHERE event_type IS NOT NULL AND job_name IS NOT NULL)
"""


def build_pivot_sql(relation: str) -> str:
    """Build SQL that pivots a relation with one `price_normalized` per day and market to wide format."""
    return f"""
    SELECT state, commodity, date,
           max(price_normalized) FILTER (market = 'Retail') AS retail_price,
           max(price_normalized) FILTER (market = 'Wholesale') AS wholesale_price,
           (retail_price - wholesale_price) / nullif(wholesale_price, 0) AS margin_pct
    FROM {relation} WHERE price_normalized IS NOT NULL GROUP BY state, commodity, date
    """


def binned(relation: str, window_spec: str) -> str:
    """Build the `binned` CTE, which assigns margins to 60 equal-width bins between their group's min and max."""
    return f"""
    binned AS (
        SELECT *, CASE WHEN lo = hi THEN 1
                       ELSE least(60, 1 + floor(60 * (margin_pct - lo) / (hi - lo))) END::BIGINT AS bin
        FROM (SELECT *, min(margin_pct) OVER ({window_spec}) AS lo, max(margin_pct) OVER ({window_spec}) AS hi FROM {relation}))
    """
