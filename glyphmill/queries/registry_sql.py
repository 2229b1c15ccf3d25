"""DuckDB SQL for the registry queries."""

from glyphmill.queries.inputs_sql import (
    FINAL_ACCURACY,
    HAS_MODEL,
    LATEST_EVENTS,
    to_utc,
)

_MAX_VERSIONS = "SELECT model_name, max(version_no) AS highest FROM registry_events GROUP BY model_name"

PROMOTE_BEST_RUNS = f"""
WITH ranked AS (
    SELECT experiment_id, run_id, accuracy, {HAS_MODEL} AS has_model,
           row_number() OVER (
               PARTITION BY experiment_id ORDER BY accuracy DESC NULLS LAST, start_time DESC, run_id) AS place
    FROM runs LEFT JOIN ({FINAL_ACCURACY}) USING (run_id) WHERE lifecycle_stage = 'active'),
chosen AS (
    FROM ranked WHERE has_model AND place <= 200
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY place) = 1)
SELECT experiment_id, model_name,
       CASE WHEN has_model THEN 'registered'
            WHEN experiment_id IN (SELECT experiment_id FROM ranked) THEN 'no_model' ELSE 'no_runs' END AS outcome,
       run_id, accuracy,
       CASE WHEN has_model
            THEN coalesce(highest, 0) + count(run_id) OVER (PARTITION BY model_name ORDER BY experiment_id)
            END AS version_no,
       CASE WHEN has_model THEN if(promote, 'Production', coalesce(register_stage, 'Staging')) END AS stage
FROM experiments LEFT JOIN chosen USING (experiment_id) LEFT JOIN ({_MAX_VERSIONS}) USING (model_name)
WHERE lifecycle_stage = 'active' AND model_name IS NOT NULL
"""

REGISTER_VERSIONS = f"""
SELECT model_name,
       coalesce(highest, 0) + row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id) AS version_no,
       run_id, 'runs:/' || run_id || '/model' AS model_uri
FROM runs r JOIN experiments e USING (experiment_id) LEFT JOIN ({_MAX_VERSIONS}) USING (model_name)
WHERE r.lifecycle_stage = 'active' AND run_status = 'FINISHED' AND {HAS_MODEL}
  AND e.lifecycle_stage = 'active' AND model_name IS NOT NULL
"""

TRANSITION_STAGES = f"""
SELECT model_name, version_no, stage AS previous_stage, if(moved, 'Production', stage) AS stage, moved
FROM (
    SELECT v.*, coalesce(
        stage = 'Staging' AND r.lifecycle_stage = 'active' AND e.lifecycle_stage = 'active' AND promote, false) AS moved
    FROM ({LATEST_EVENTS}) v LEFT JOIN runs r USING (run_id) LEFT JOIN experiments e USING (experiment_id))
"""

RESOLVE_STAGE_MODELS = f"""
SELECT model_name, stage, version_no, run_id, model_id, count(*) OVER peers AS n_versions,
       coalesce(model_id IN (SELECT model_id FROM stored_models), false) AS has_weights
FROM ({LATEST_EVENTS})
WINDOW peers AS (PARTITION BY model_name, stage)
QUALIFY version_no = max(version_no) OVER peers
"""

STAGE_HISTORY = f"""
WITH moves AS (
    FROM (SELECT DISTINCT * FROM registry_events)
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY model_name, version_no ORDER BY changed_at, event_id))
SELECT model_name, version_no, (row_number() OVER life)::INTEGER AS period_no, stage,
       {to_utc("changed_at")} AS valid_from, {to_utc("lead(changed_at) OVER life")} AS valid_to
FROM moves
WINDOW life AS (PARTITION BY model_name, version_no ORDER BY changed_at, event_id)
"""

VERSION_LINEAGE = f"""
SELECT v.model_name, version_no, run_id, experiment_name, accuracy, lag(version_no) OVER line AS previous_version,
       accuracy - lag(accuracy) OVER line AS accuracy_change, accuracy_change < 0 AS regressed
FROM ({LATEST_EVENTS}) v
LEFT JOIN runs USING (run_id) LEFT JOIN experiments USING (experiment_id) LEFT JOIN ({FINAL_ACCURACY}) USING (run_id)
WHERE stage = 'Production'
WINDOW line AS (PARTITION BY v.model_name ORDER BY version_no)
"""
