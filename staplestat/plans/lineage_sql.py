"""DuckDB SQL equivalents of the `plans.lineage` queries."""

from staplestat.plans.inputs_sql import EVENTS_CTES

SCAN_EVENT_LOG = f"""
    WITH {EVENTS_CTES}
    SELECT line_no, job_name IS NOT NULL AS is_event, event_type,
           try_cast(log_events.doc ->> '$.eventTime' AS TIMESTAMPTZ) AS event_time, run_id, job_name,
           len(inputs) AS n_inputs, len(outputs) AS n_outputs
    FROM lines LEFT JOIN log_events USING (line_no) WHERE regexp_matches(line, '[^[:space:]]')
"""

_RUNS_CTES = f"""
    {EVENTS_CTES},
    runs AS (
        SELECT *, min(line_no) OVER (PARTITION BY job_name) AS first_line_no
        FROM log_events WHERE event_type = 'COMPLETE' QUALIFY line_no = max(line_no) OVER (PARTITION BY job_name)),
    folded AS (
        SELECT * REPLACE (
            CASE WHEN others = inputs THEN inputs
                 ELSE others || ['data/raw/*.zip (' || (len(inputs) - len(others)) || ' commodity files)']
            END AS inputs)
        FROM (SELECT *, [name FOR name IN inputs IF NOT regexp_full_match(name, 'data/raw/[0-9]+- export[.]zip')]
                            AS others
              FROM runs))
"""

LATEST_COMPLETE_RUNS = (
    f"WITH {_RUNS_CTES} SELECT job_name, line_no, run_id, inputs, outputs FROM folded"
)

_FIELDS_CTES = f"""
    {EVENTS_CTES},
    listed AS (
        SELECT line_no, job_name, unnest(doc -> '$.outputs[*]') AS entry, generate_subscripts(outputs, 1) AS place
        FROM log_events WHERE event_type = 'COMPLETE'),
    writes AS (
        SELECT entry ->> '$.name' AS dataset, line_no, job_name, entry -> '$.facets.schema.fields[*]' AS fields
        FROM listed WHERE len(fields) > 0 QUALIFY place = min(place) OVER (PARTITION BY line_no, dataset)),
    columns AS (
        SELECT dataset, generate_subscripts(fields, 1) - 1 AS position, unnest(fields) ->> '$.name' AS column_name,
               unnest(fields) ->> '$.type' AS column_type, job_name, line_no
        FROM writes)
"""

DATASET_COLUMNS = f"WITH {_FIELDS_CTES} FROM columns QUALIFY line_no = max(line_no) OVER (PARTITION BY dataset)"

SCHEMA_CHANGES = f"""
    WITH {_FIELDS_CTES},
    steps AS (
        SELECT dataset, line_no, job_name, lag(line_no) OVER (PARTITION BY dataset ORDER BY line_no) AS line_before
        FROM writes QUALIFY line_before IS NOT NULL),
    compared AS (
        SELECT steps.dataset, steps.line_no, column_name, steps.job_name,
               max(column_type) FILTER (columns.line_no = line_before) AS old_type,
               max(column_type) FILTER (columns.line_no = steps.line_no) AS new_type
        FROM steps JOIN columns ON steps.dataset = columns.dataset AND columns.line_no IN (steps.line_no, line_before)
        GROUP BY ALL)
    SELECT dataset, line_no, column_name, job_name,
           CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
           old_type, new_type
    FROM compared WHERE old_type IS DISTINCT FROM new_type
"""

UNFINISHED_RUNS = f"""
    WITH {_RUNS_CTES},
    open_runs AS (
        SELECT job_name, run_id, min(line_no) FILTER (event_type = 'START') AS start_line,
               bool_or(event_type = 'FAIL') AS has_failed
        FROM log_events WHERE run_id IS NOT NULL GROUP BY job_name, run_id
        HAVING start_line IS NOT NULL AND NOT bool_or(event_type = 'COMPLETE'))
    SELECT *, NOT EXISTS (FROM runs WHERE runs.job_name = open_runs.job_name AND line_no > start_line) AS needs_restart
    FROM open_runs
"""

_GRAPH_CTES = f"""
    {_RUNS_CTES},
    sources AS (
        SELECT job_name, first_line_no, outputs, generate_subscripts(inputs, 1) - 1 AS input_position,
               unnest(inputs) AS source
        FROM folded),
    edges AS (SELECT *, generate_subscripts(outputs, 1) - 1 AS output_position, unnest(outputs) AS target FROM sources),
    nodes AS (
        SELECT row_number() OVER (ORDER BY min(place)) - 1 AS node_id, dataset
        FROM (SELECT source AS dataset, [first_line_no, input_position, -1] AS place FROM sources
              UNION ALL SELECT target, [first_line_no, input_position, output_position] FROM edges)
        GROUP BY dataset)
"""

LINEAGE_NODES = f"WITH {_GRAPH_CTES} FROM nodes"

JOB_LINEAGE_GRAPH = f"""
    WITH {_GRAPH_CTES}
    SELECT job_name, input_position, output_position, source, target,
           (SELECT node_id FROM nodes WHERE dataset = source) AS source_id,
           (SELECT node_id FROM nodes WHERE dataset = target) AS target_id
    FROM edges
"""

LINEAGE_DOWNSTREAM = f"""
    WITH RECURSIVE {_RUNS_CTES},
    edges AS (
        SELECT DISTINCT source, unnest(outputs) AS target FROM (SELECT unnest(inputs) AS source, outputs FROM runs)),
    reached(source, target, hops) USING KEY (source, target) AS (
        SELECT source, target, 1::BIGINT FROM edges
        UNION ALL
        SELECT DISTINCT reached.source, edges.target, reached.hops + 1
        FROM reached JOIN edges ON reached.target = edges.source
        ANTI JOIN recurring.reached AS known ON known.source = reached.source AND known.target = edges.target)
    FROM reached WHERE source != target
"""

STALE_JOBS = f"""
    WITH RECURSIVE {_RUNS_CTES},
    feeds AS (
        SELECT DISTINCT writer, reader, written_at > read_at AS is_newer
        FROM (SELECT job_name AS writer, line_no AS written_at, unnest(outputs) AS dataset FROM runs)
        JOIN (SELECT job_name AS reader, line_no AS read_at, unnest(inputs) AS dataset FROM runs) USING (dataset)
        WHERE writer != reader),
    stale(job_name, stale_depth) USING KEY (job_name) AS (
        SELECT DISTINCT reader, 0::BIGINT FROM feeds WHERE is_newer
        UNION ALL
        SELECT DISTINCT reader, stale.stale_depth + 1 FROM stale JOIN feeds ON stale.job_name = writer
        ANTI JOIN recurring.stale AS known ON known.job_name = reader)
    SELECT job_name, line_no, stale_depth IS NOT NULL AS is_stale, stale_depth
    FROM runs LEFT JOIN stale USING (job_name)
"""
