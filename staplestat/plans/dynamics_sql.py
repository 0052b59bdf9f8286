"""DuckDB reference SQL for the queries in `plans.dynamics` that do not require p-values."""

from staplestat.plans.inputs_sql import PANEL_CTES

CONSTANT_BORDER_PANEL = f"""
    WITH RECURSIVE {PANEL_CTES},
    links AS (SELECT state AS a, unnest([split_from, merged_into]) AS b FROM state_register),
    both_ways AS (SELECT a, b FROM links WHERE b IS NOT NULL UNION SELECT b, a FROM links WHERE b IS NOT NULL),
    reach AS (FROM both_ways UNION SELECT reach.a, step.b FROM reach JOIN both_ways step ON reach.b = step.a),
    regions AS (SELECT a AS state, min(b) AS first_name FROM reach GROUP BY a)
    SELECT coalesce(first_name, state) AS region, commodity, date, count(*) AS n_states,
           avg(retail_price) AS retail_price, avg(wholesale_price) AS wholesale_price,
           (avg(retail_price) - avg(wholesale_price)) / avg(wholesale_price) AS margin_pct
    FROM margins LEFT JOIN regions USING (state) GROUP BY 1, 2, 3
"""

PCT_CHANGE = f"""
    WITH {PANEL_CTES}
    SELECT state, commodity, date, wholesale_price, lag(date) OVER series AS previous_date,
           lag(wholesale_price) OVER series AS previous_price,
           wholesale_price / nullif(previous_price, 0) - 1 AS pct_change
    FROM wide WHERE wholesale_price IS NOT NULL
    WINDOW series AS (PARTITION BY state, commodity ORDER BY date)
    QUALIFY previous_date IS NOT NULL
"""

DISPERSION_OVER_TIME = f"""
    WITH {PANEL_CTES},
    medians AS (
        SELECT commodity, strftime(date, '%Y-%m') AS year_month, state, median(wholesale_price) AS price
        FROM wide WHERE wholesale_price IS NOT NULL GROUP BY ALL)
    SELECT commodity, year_month, count(*) AS n_states, stddev_samp(price) / nullif(avg(price), 0) AS cv_across_states
    FROM medians GROUP BY commodity, year_month
"""

SHOCK_EVENT_STUDY = f"""
    WITH monthly AS (SELECT commodity, (year_month || '-01')::DATE AS month, cv_across_states AS cv
                     FROM ({DISPERSION_OVER_TIME})),
    placed AS (
        SELECT intervention_id, commodity, cv, date_diff('month', start_date, month) AS since_start,
               date_diff('month', end_date, month) AS since_end
        FROM interventions LEFT JOIN monthly USING (commodity)
        WHERE commodity IS NOT NULL AND start_date <= coalesce(end_date, start_date))
    SELECT intervention_id, commodity,
           count(cv) FILTER (since_start >= 0 AND coalesce(since_end, 0) <= 0) AS n_months_during,
           avg(cv) FILTER (since_start BETWEEN -3 AND -1) AS cv_before,
           avg(cv) FILTER (since_start >= 0 AND coalesce(since_end, 0) <= 0) AS cv_during,
           avg(cv) FILTER (since_end BETWEEN 1 AND 3) AS cv_after
    FROM placed GROUP BY intervention_id, commodity
"""
