"""DuckDB reference SQL for the exact (non-approximate) queries in `plans.description`."""

from staplestat.plans.inputs_sql import PANEL_CTES, PANEL_PRICES_CTES, binned, quantile

_CORRELATION = """
    CASE WHEN min(retail_price) < max(retail_price) AND min(wholesale_price) < max(wholesale_price)
         THEN corr(retail_price, wholesale_price) END
"""


def _summary(group: str) -> str:
    return f"""
    WITH {PANEL_CTES}
    SELECT {group}, count(*) AS n, avg(margin_pct) AS mean_margin, median(margin_pct) AS median_margin,
           stddev_samp(margin_pct) AS std_margin,
           row_number() OVER (ORDER BY median(margin_pct) DESC, {group}) AS {group}_rank
    FROM margins GROUP BY {group}
    """


SUMMARY_BY_STATE = _summary("state")

SUMMARY_BY_COMMODITY = _summary("commodity")

OVERALL_SUMMARY = f"""
    WITH {PANEL_CTES}
    SELECT count(*) AS n_pairs, {_CORRELATION} AS retail_wholesale_correlation, count(margin_pct) AS n_margins,
           avg(margin_pct) AS mean_margin, median(margin_pct) AS median_margin
    FROM wide WHERE retail_price + wholesale_price IS NOT NULL
"""

PRICE_CORRELATION = f"""
    WITH {PANEL_CTES}
    SELECT state, commodity, count(*) AS n_pairs, {_CORRELATION} AS correlation
    FROM wide WHERE retail_price + wholesale_price IS NOT NULL GROUP BY state, commodity
"""

BOX_STATS = f"""
    WITH {PANEL_CTES},
    grouped AS (
        SELECT 'state' AS group_col, state AS group_name, margin_pct AS x FROM margins
        UNION ALL SELECT 'commodity', commodity, margin_pct FROM margins),
    boxes AS (
        SELECT group_col, group_name, count(*) AS n, {quantile("x", 0.25)} AS q1, median(x) AS median_margin,
               {quantile("x", 0.75)} AS q3
        FROM grouped GROUP BY group_col, group_name),
    whiskers AS (
        SELECT boxes.*, least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
               greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high
        FROM boxes JOIN grouped USING (group_col, group_name)
        GROUP BY boxes.group_col, boxes.group_name, n, q1, median_margin, q3)
    SELECT whiskers.*, count(*) FILTER (x < whisker_low OR x > whisker_high) AS n_outside
    FROM whiskers JOIN grouped USING (group_col, group_name) GROUP BY ALL
"""

SHAPE_MOMENTS = f"""
    WITH {PANEL_CTES},
    scoped AS (
        SELECT 'commodity' AS scope, commodity, margin_pct AS x FROM margins
        UNION ALL SELECT 'all', '', margin_pct FROM margins
        UNION ALL SELECT 'all', '', NULL),
    centred AS (SELECT *, x - avg(x) OVER (PARTITION BY scope, commodity) AS d FROM scoped)
    SELECT scope, commodity, count(x) AS n,
           CASE WHEN n >= 3 AND min(x) < max(x) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skewness,
           CASE WHEN n >= 3 AND min(x) < max(x) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS excess_kurtosis
    FROM centred GROUP BY scope, commodity
"""

MIDRANKS = f"""
    WITH {PANEL_CTES}
    SELECT state, commodity, date, margin_pct, count(*) OVER (PARTITION BY commodity, margin_pct) AS tie_size,
           rank() OVER (PARTITION BY commodity ORDER BY margin_pct) + (tie_size - 1) / 2 AS midrank,
           rank() OVER (ORDER BY margin_pct) + (count(*) OVER (PARTITION BY margin_pct) - 1) / 2 AS overall_midrank
    FROM margins
"""

CELL_MEDIANS = f"""
    WITH {PANEL_CTES}
    SELECT state, commodity, count(*) AS n, median(margin_pct) AS median_margin FROM margins GROUP BY ALL
"""

WEIGHTED_RANKING = f"""
    SELECT *, row_number() OVER (ORDER BY median_margin DESC, state) AS state_rank
    FROM (SELECT state, weighted_avg(median_margin, n) AS median_margin, sum(n)::BIGINT AS n
          FROM ({CELL_MEDIANS}) GROUP BY state)
"""

STATE_RANK_BY_YEAR = f"""
    WITH {PANEL_CTES},
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY median_margin DESC, state) AS state_rank
        FROM (SELECT year(date) AS year, state, count(*) AS n, median(margin_pct) AS median_margin
              FROM margins GROUP BY ALL))
    SELECT ranked.*, earlier.state_rank - ranked.state_rank AS rank_change
    FROM ranked LEFT JOIN ranked AS earlier ON earlier.state = ranked.state AND earlier.year = ranked.year - 1
"""

MARGIN_HISTOGRAM = f"""
    WITH {PANEL_CTES}, {binned("margins", "")},
    bins AS (SELECT lo, hi, unnest(generate_series(1, CASE WHEN lo = hi THEN 1 ELSE 60 END)) AS bin
             FROM (SELECT DISTINCT lo, hi FROM binned))
    SELECT bin, lo + (bin - 1) * (hi - lo) / 60 AS bin_low, lo + bin * (hi - lo) / 60 AS bin_high,
           count(margin_pct) AS n
    FROM bins LEFT JOIN binned USING (lo, hi, bin) GROUP BY bin, lo, hi
"""

OUTLIER_SENSITIVITY = f"""
    WITH {PANEL_PRICES_CTES},
    outlier_days AS (
        SELECT DISTINCT state, commodity, date, true AS dropped FROM prices JOIN fences USING (commodity, market)
        WHERE price < low_fence OR price > high_fence)
    SELECT count(*) AS n_main, median(margin_pct) AS median_main,
           count(*) FILTER (dropped IS NULL) AS n_without_outliers,
           median(margin_pct) FILTER (dropped IS NULL) AS median_without_outliers,
           median_without_outliers - median_main AS delta_vs_main
    FROM margins LEFT JOIN outlier_days USING (state, commodity, date)
"""
