"""DuckDB SQL equivalents of the `plans.warehouse` queries, computed directly from the panel."""

from staplestat.plans.description_sql import CELL_MEDIANS
from staplestat.plans.inputs_sql import PANEL_CTES, REPORTS_CTE, binned

JOB_STAR_SCHEMA = f"""
    WITH {PANEL_CTES}
    SELECT state, commodity, date, dense_rank() OVER (ORDER BY state) AS state_id,
           dense_rank() OVER (ORDER BY commodity) AS commodity_id, year(date) AS year, month(date) AS month,
           strftime(date, '%Y-%m') AS year_month, retail_price, wholesale_price, margin_pct
    FROM wide
"""

STAR_ROW_COUNTS = """
    SELECT 'dim_state' AS table_name, count(DISTINCT state) AS n_rows FROM price_panel
    UNION ALL SELECT 'dim_commodity', count(DISTINCT commodity) FROM price_panel
    UNION ALL SELECT 'dim_date', count(DISTINCT date) FROM price_panel
    UNION ALL SELECT 'fact_price', count(*) FROM price_panel
"""

STAR_SQL = f"""
    WITH {PANEL_CTES}
    SELECT commodity, strftime(date, '%Y-%m') AS year_month, count(*) AS n_rows, count(DISTINCT state) AS n_states,
           avg(retail_price) AS avg_retail, avg(wholesale_price) AS avg_wholesale, avg(margin_pct) AS avg_margin
    FROM wide GROUP BY ALL
"""

STAR_UPSERT = f"""
    WITH {PANEL_CTES}, {REPORTS_CTE},
    reported AS (
        SELECT state, commodity, date,
               bool_or(market = 'Retail') AS sets_retail, bool_or(market = 'Wholesale') AS sets_wholesale,
               last(price_normalized ORDER BY received_at, report_id) FILTER (market = 'Retail') AS new_retail,
               last(price_normalized ORDER BY received_at, report_id) FILTER (market = 'Wholesale') AS new_wholesale
        FROM reports WHERE usable GROUP BY ALL),
    merged AS (
        SELECT state, commodity, date,
               CASE WHEN sets_retail THEN new_retail ELSE retail_price END AS retail_price,
               CASE WHEN sets_wholesale THEN new_wholesale ELSE wholesale_price END AS wholesale_price,
               CASE WHEN wide.date IS NULL THEN 'inserted' WHEN reported.date IS NULL THEN 'kept'
                    ELSE 'updated' END AS origin
        FROM wide FULL JOIN reported USING (state, commodity, date))
    SELECT * EXCLUDE (origin), (retail_price - wholesale_price) / nullif(wholesale_price, 0) AS margin_pct, origin
    FROM merged WHERE coalesce(retail_price, wholesale_price) IS NOT NULL
"""

FILTER_OPTIONS = """
    SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY value) AS position, value
    FROM (SELECT 'state' AS kind, state AS value FROM price_panel
          UNION SELECT 'commodity', commodity FROM price_panel
          UNION SELECT 'date_min', min(date)::VARCHAR FROM price_panel
          UNION SELECT 'date_max', max(date)::VARCHAR FROM price_panel)
    WHERE value IS NOT NULL
"""

JOB_DASHBOARD_OVERVIEW = f"""
    WITH cells AS ({CELL_MEDIANS}),
    states AS (
        SELECT state, avg(median_margin) AS state_mean,
               row_number() OVER (ORDER BY avg(median_margin) DESC, state) AS state_rank
        FROM cells GROUP BY state),
    grid AS (SELECT *, unnest((SELECT list(DISTINCT commodity) FROM cells)) AS commodity FROM states)
    SELECT state, commodity, coalesce(n, 0) AS n, median_margin, state_mean, state_rank,
           (SELECT quantile_cont(median_margin, 0.95) FROM cells) AS color_cap
    FROM grid LEFT JOIN cells USING (state, commodity)
"""

JOB_SELECTION_EXPORT = f"""
    WITH {PANEL_CTES}
    SELECT selection_id, date, state, commodity, retail_price, wholesale_price, margin_pct
    FROM (SELECT *, unnest(list_distinct(commodities)) AS commodity FROM selections) JOIN wide USING (commodity)
    WHERE list_contains(states, state) AND date BETWEEN date_start AND date_end
"""

JOB_DASHBOARD_EXPLORE = f"""
    WITH selected AS (SELECT *, retail_price > 0 AND wholesale_price > 0 AS is_point FROM ({JOB_SELECTION_EXPORT}))
    SELECT selection_id,
           CASE WHEN bool_or(len(states) = 0 OR len(commodities) = 0) THEN 'nothing_selected'
                WHEN count(date) = 0 THEN 'no_data' ELSE 'ok' END AS status,
           count(date) AS n_rows, count(margin_pct) AS n_margins, count(*) FILTER (is_point) AS n_points,
           min(wholesale_price) FILTER (is_point) AS wholesale_min,
           max(wholesale_price) FILTER (is_point) AS wholesale_max,
           min(retail_price) FILTER (is_point) AS retail_min, max(retail_price) FILTER (is_point) AS retail_max
    FROM selections LEFT JOIN selected USING (selection_id) GROUP BY selection_id
"""

SELECTION_HISTOGRAMS = f"""
    WITH selected AS (FROM ({JOB_SELECTION_EXPORT}) WHERE margin_pct IS NOT NULL),
    {binned("selected", "PARTITION BY selection_id")}
    SELECT selection_id, bin, lo + (bin - 1) * (hi - lo) / 60 AS bin_low, lo + bin * (hi - lo) / 60 AS bin_high,
           count(*) AS n
    FROM binned GROUP BY selection_id, bin, lo, hi
"""
