"""DuckDB SQL for the expected results of the streaming jobs after all input is processed."""

from glyphmill.queries.inputs_sql import (
    CAPTURE_DAY,
    IDX_IMAGES,
    LATEST_EVENTS,
    REQUESTS,
    drift,
    to_utc,
)

DRIFT_MONITOR_STREAM = f"""
SELECT delivery_id, n AS n_labels, psi, drifted
FROM ({drift("SELECT delivery_id, label AS bin FROM delivery_rows", "delivery_id")})
"""

DAILY_DRIFT_STREAM = f"""
WITH labelled AS (
    SELECT {CAPTURE_DAY} AS capture_day, label AS bin,
           epoch_us(received_at) - epoch_us(captured_at) > 72 * 3600e6 AS late
    FROM delivery_rows WHERE label IS NOT NULL)
SELECT capture_day, n AS n_labels, n_late, psi, drifted
FROM ({drift("FROM labelled", "capture_day")})
JOIN (SELECT capture_day, count(*) FILTER (late) AS n_late FROM labelled GROUP BY ALL) USING (capture_day)
"""

REQUEST_HEALTH_STREAM = f"""
SELECT date_trunc('hour', {to_utc("received_at")}) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (vals IS NULL) AS n_errors, n_errors / n_requests AS error_rate,
       count(DISTINCT client_id) AS n_clients
FROM ({REQUESTS}) GROUP BY hour_start
"""

LABEL_UPSERT_STREAM = f"""
FROM (
    SELECT image_id, label, delivery_id, {to_utc("received_at")} AS received_at FROM delivery_rows
    UNION ALL SELECT image_id, label, NULL, NULL FROM digit_images)
WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY received_at DESC NULLS LAST, delivery_id DESC, label DESC) = 1
"""

RUN_PROGRESS_STREAM = """
SELECT run_id, max(step) AS last_step, last(metric_value ORDER BY step, logged_at, metric_value) AS last_accuracy,
       first(step ORDER BY metric_value DESC, step) FILTER (NOT isnan(metric_value)) AS peak_step,
       max(metric_value) FILTER (NOT isnan(metric_value)) AS peak_accuracy
FROM run_metrics WHERE metric_key = 'test_accuracy' GROUP BY run_id
"""

CURRENT_STAGES_STREAM = f"""
SELECT model_name, version_no, stage, run_id, model_id,
       {to_utc("created_at")} AS created_at, {to_utc("changed_at")} AS changed_at
FROM ({LATEST_EVENTS})
"""

IDX_INGEST_STREAM = f"""
SELECT split, label, count(*) AS n_images, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
       coalesce(sum(list_sum(pixels)), 0)::BIGINT AS pixel_sum
FROM ({IDX_IMAGES}) GROUP BY split, label
"""
