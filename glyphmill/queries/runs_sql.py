"""DuckDB SQL queries for the run and metric reports."""

from glyphmill.queries.inputs_sql import (
    DECIMAL,
    FINAL_ACCURACY,
    FINAL_METRICS,
    HAS_MODEL,
    to_utc,
)

_PEAK_ACCURACY = """
    SELECT run_id, max(metric_value) AS peak FROM run_metrics
    WHERE metric_key = 'test_accuracy' AND NOT isnan(metric_value) GROUP BY run_id
"""


def _latest_per_step_sql(condition: str) -> str:
    return f"""
        FROM run_metrics WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY run_id, metric_key, step ORDER BY logged_at DESC, metric_value DESC) = 1"""


def _last_entry_sql(entries: str, name: str) -> str:
    return f"list_filter({entries}, lambda entry: entry.name = {name})[-1]"


def _param_or_default_sql(name: str, default: str) -> str:
    return f"coalesce(nullif(trim({_last_entry_sql('params', repr(name))}.val), ''), '{default}')"


LATEST_METRICS = f"""
SELECT run_id, metric_key, step, {to_utc("logged_at")} AS logged_at, metric_value, n_steps
FROM ({FINAL_METRICS})
JOIN (SELECT run_id, metric_key, count(DISTINCT step) AS n_steps FROM run_metrics GROUP BY ALL)
    USING (run_id, metric_key)
"""

BEST_SO_FAR = f"""
SELECT run_id, step, accuracy, best_accuracy,
       min(step) OVER (PARTITION BY run_id, best_accuracy) AS best_step, best_step = step AS improved
FROM (
    SELECT run_id, step, metric_value AS accuracy,
           max(metric_value) OVER (PARTITION BY run_id ORDER BY step) AS best_accuracy
    FROM ({_latest_per_step_sql("metric_key = 'test_accuracy' AND NOT isnan(metric_value)")}))
"""

LEARNING_CURVES = f"""
SELECT run_id, step, max(metric_value) FILTER (metric_key = 'train_train_loss') AS train_loss,
       max(metric_value) FILTER (metric_key = 'test_val_loss') AS test_loss,
       max(metric_value) FILTER (metric_key = 'test_accuracy') AS accuracy,
       CASE WHEN isfinite(train_loss) AND isfinite(test_loss) THEN test_loss - train_loss END AS loss_gap
FROM ({_latest_per_step_sql("metric_key IN ('train_train_loss', 'test_val_loss', 'test_accuracy')")})
GROUP BY run_id, step
"""

EPOCH_THROUGHPUT = f"""
SELECT run_id, count(*) AS n_timed, median(took) AS median_seconds, max(took) AS max_seconds,
       sum(metric_value) / sum(took) AS images_per_second
FROM (
    SELECT *, lag(step) OVER run AS step_before,
           (epoch_us(logged_at) - epoch_us(lag(logged_at) OVER run)) / 1e6 AS took
    FROM ({_latest_per_step_sql("metric_key = 'train_num_samples' AND isfinite(metric_value)")})
    WINDOW run AS (PARTITION BY run_id ORDER BY step))
WHERE step_before = step - 1 AND took > 0
GROUP BY run_id
"""

BEST_EPOCH_FROM_REPORTS = f"""
WITH reports AS (
    SELECT run_id, epoch_no + 1 AS step, reported_at,
           list_transform(['Accuracy', 'accuracy', 'acc', 'top1accuracy', 'top1_accuracy'],
                          lambda wanted: trim({_last_entry_sql("stats", "wanted")}.val)) AS texts,
           list_filter(texts, lambda t: regexp_full_match(t, '{DECIMAL}') AND isfinite(TRY_CAST(t AS DOUBLE))) AS good,
           coalesce(good[1]::DOUBLE, 0) AS accuracy
    FROM epoch_reports WHERE phase = 'test')
SELECT run_id, count(*) AS n_epochs, first(step ORDER BY accuracy DESC, step) AS best_step,
       max(accuracy) AS best_accuracy, max(step) AS last_step, arg_max(accuracy, step) AS last_accuracy
FROM (FROM reports QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY reported_at DESC, accuracy DESC) = 1)
GROUP BY run_id
"""

EPOCH_STATS = """
SELECT run_id, epoch_no, count(*) AS n_batches, sum(b.n_samples)::BIGINT AS n_samples,
       sum(loss * b.n_samples) / nullif(sum(b.n_samples), 0) AS mean_loss, arg_max(loss, batch_no) AS last_loss,
       count(*) FILTER (NOT isfinite(loss)) AS n_not_finite
FROM (
    FROM batch_losses WHERE loss IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch_no, batch_no ORDER BY logged_at DESC, loss DESC, n_samples DESC) = 1) b
GROUP BY run_id, epoch_no
"""

RANK_RUNS = f"""
SELECT (row_number() OVER (ORDER BY accuracy DESC NULLS LAST, r.start_time DESC, run_id))::INTEGER AS rank_no,
       run_id, run_name, {to_utc("r.start_time")} AS start_time, accuracy
FROM runs r JOIN experiments USING (experiment_id) LEFT JOIN ({FINAL_ACCURACY}) USING (run_id)
WHERE r.lifecycle_stage = 'active' AND experiment_name = 'digits-main'
QUALIFY rank_no <= 200
"""

COMPARE_RUNS = f"""
WITH finals AS (
    SELECT run_id, max(metric_value) FILTER (metric_key = 'test_accuracy') AS accuracy,
           max(metric_value) FILTER (metric_key = 'train_train_loss') AS train_loss,
           max(metric_value) FILTER (metric_key = 'train_last_train_loss') AS last_batch_loss,
           max(metric_value) FILTER (metric_key = 'test_val_loss') AS test_loss
    FROM ({FINAL_METRICS}) GROUP BY run_id)
SELECT run_id, experiment_name, {_last_entry_sql("tags", "'note'")}.val AS description,
       CASE WHEN end_time >= start_time THEN (epoch_us(end_time) - epoch_us(start_time)) / 6e7 END AS duration_min,
       TRY_CAST(replace(regexp_extract(layer_summary, '(?m)^Total params: ([0-9,]+)$', 1), ',', '') AS BIGINT)
           AS n_params,
       accuracy, train_loss, last_batch_loss, test_loss
FROM runs r LEFT JOIN experiments USING (experiment_id) LEFT JOIN finals USING (run_id)
WHERE r.lifecycle_stage = 'active'
"""

RUNS_WITH_MODEL = f"""
SELECT run_id, experiment_id, 'runs:/' || run_id || '/model' AS model_uri, count(version_no) AS n_versions
FROM runs LEFT JOIN (SELECT DISTINCT run_id, model_name, version_no FROM registry_events) USING (run_id)
WHERE lifecycle_stage = 'active' AND {HAS_MODEL}
GROUP BY run_id, experiment_id
"""

EXPERIMENT_OVERVIEW = f"""
SELECT experiment_id, experiment_name, count(run_id) AS n_runs, count(*) FILTER (active) AS n_active,
       count(*) FILTER (active AND run_status = 'FAILED') AS n_failed,
       count(*) FILTER (active AND silent) AS n_without_metrics,
       count(*) FILTER (active AND has_model) AS n_with_model, max(accuracy) FILTER (active) AS best_accuracy,
       {to_utc("max(start_time) FILTER (active)")} AS last_start
FROM experiments
LEFT JOIN (
    SELECT *, lifecycle_stage = 'active' AS active, {HAS_MODEL} AS has_model,
           run_id NOT IN (SELECT run_id FROM run_metrics) AS silent
    FROM runs) USING (experiment_id)
LEFT JOIN ({FINAL_ACCURACY}) USING (run_id)
GROUP BY experiment_id, experiment_name
"""

HYPERPARAMETER_SUMMARY = f"""
SELECT lower({_param_or_default_sql("optimizer", "adam")}) AS optimizer, lower({_param_or_default_sql("scheduler", "none")}) AS scheduler,
       TRY_CAST({_param_or_default_sql("lr", "0.001")} AS DOUBLE) AS lr, count(*) AS n_runs, avg(accuracy) AS mean_accuracy,
       stddev_samp(accuracy) AS std_accuracy, max(accuracy) AS best_accuracy,
       first(run_id ORDER BY accuracy DESC, start_time DESC, run_id) AS best_run_id
FROM runs JOIN ({FINAL_ACCURACY}) USING (run_id)
WHERE lifecycle_stage = 'active' AND run_status = 'FINISHED' AND isfinite(accuracy)
  AND regexp_full_match({_param_or_default_sql("lr", "0.001")}, '{DECIMAL}')
GROUP BY 1, 2, 3
"""

SELECTION_RULE_AUDIT = f"""
WITH scores AS (
    SELECT run_id, metric_key AS ranked_by, metric_value AS score FROM ({FINAL_METRICS})
    WHERE metric_key IN ('accuracy', 'test_accuracy') AND NOT isnan(metric_value)
    UNION ALL SELECT run_id, 'peak', peak FROM ({_PEAK_ACCURACY})),
ranked AS (
    SELECT experiment_id, ranked_by, run_id, score, {HAS_MODEL} AS has_model,
           row_number() OVER (
               PARTITION BY experiment_id, ranked_by ORDER BY score DESC NULLS LAST, start_time DESC, run_id) AS place
    FROM (SELECT *, unnest(['accuracy', 'test_accuracy', 'peak']) AS ranked_by FROM runs)
    LEFT JOIN scores USING (run_id, ranked_by)
    WHERE lifecycle_stage = 'active')
SELECT experiment_id, ranked_by, run_id, place::INTEGER AS rank_no, score
FROM ranked WHERE has_model AND place <= 200
QUALIFY row_number() OVER (PARTITION BY experiment_id, ranked_by ORDER BY place) = 1
"""

RESOLVE_BEST_RUN_TAGS = f"""
SELECT t.run_id, tag.val AS tagged_run_id, r.run_id IS NOT NULL AS is_known, r.run_status AS tagged_status,
       peak AS peak_accuracy
FROM (SELECT run_id, {_last_entry_sql("tags", "'best_run_id'")} AS tag FROM runs) t
LEFT JOIN runs r ON r.run_id = tag.val
LEFT JOIN ({_PEAK_ACCURACY}) p ON p.run_id = r.run_id
WHERE tag IS NOT NULL
"""
