"""DuckDB SQL equivalents of the `plans.streams` outputs after all available input has been processed."""

from staplestat.plans.inputs_sql import (
    EVENTS_CTES,
    PANEL_PRICES_CTES,
    REPORTS_CTE,
    build_pivot_sql,
)

_FIRST_REPORTS_CTES = f"""
    {REPORTS_CTE},
    first_reports AS (
        FROM reports WHERE usable
        QUALIFY row_number() OVER (PARTITION BY date, state, commodity, market ORDER BY received_at, report_id) = 1)
"""

STREAM_MARGIN_PANEL = f"WITH {_FIRST_REPORTS_CTES} {build_pivot_sql('first_reports')}"

STREAM_LATEST_CHANGE = f"""
    WITH {_FIRST_REPORTS_CTES}
    SELECT state, commodity, date, price_normalized AS wholesale_price, lag(date) OVER series AS previous_date,
           lag(price_normalized) OVER series AS previous_price,
           wholesale_price / nullif(previous_price, 0) - 1 AS pct_change
    FROM first_reports WHERE market = 'Wholesale' AND price IS NOT NULL
    WINDOW series AS (PARTITION BY state, commodity ORDER BY date)
    QUALIFY lead(date) OVER series IS NULL
"""

STREAM_QUALITY_MONITOR = f"""
    WITH {REPORTS_CTE}
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, count(*) AS n_rows,
           count(DISTINCT report_id) AS n_reports,
           count(DISTINCT report_id) FILTER (NOT usable) AS n_unusable,
           count(DISTINCT report_id) FILTER (usable AND price IS NULL) AS n_missing,
           count(DISTINCT report_id) FILTER (usable AND date < (received_at AT TIME ZONE 'UTC')::DATE) AS n_late,
           greatest(0, received_day - min(date) FILTER (usable)) AS max_delay_days
    FROM reports GROUP BY received_day
"""

STREAM_OUTLIER_ALERTS = f"""
    WITH {PANEL_PRICES_CTES}, {REPORTS_CTE}
    SELECT DISTINCT report_id, date, state, commodity, market, price_normalized, low_fence, high_fence
    FROM reports JOIN fences USING (commodity, market)
    WHERE usable AND (price_normalized < low_fence OR price_normalized > high_fence)
"""

STREAM_JOB_STATUS = f"""
    WITH {EVENTS_CTES}
    SELECT job_name, max(line_no) AS last_line, last(event_type ORDER BY line_no) AS last_event_type,
           max(line_no) FILTER (event_type = 'COMPLETE') AS last_complete_line,
           last(run_id ORDER BY line_no) FILTER (event_type = 'COMPLETE') AS last_complete_run_id,
           count(*) FILTER (event_type = 'COMPLETE') AS n_complete_events
    FROM log_events GROUP BY job_name
"""
