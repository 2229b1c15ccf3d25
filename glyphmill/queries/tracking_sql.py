"""DuckDB SQL for the import and logging queries."""

from glyphmill.queries.inputs_sql import DECIMAL, to_utc

_RUN_FOLDER = r"tracking/\d+/[0-9a-f]{32}"


def _files_sql(pattern: str) -> str:
    return f"""
        SELECT file_path, modified_at, string_split(file_path, '/') AS parts, try(decode(file_bytes)) AS text
        FROM workspace_files WHERE regexp_full_match(file_path, '{pattern}')"""


def _yaml_field_sql(key: str) -> str:
    raw = f"trim(list_filter(string_split(text, chr(10)), lambda l: starts_with(l, '{key}: '))[-1][{len(key) + 3}:])"
    unquoted = f"replace({raw}[2:-2], '''''', '''')"
    return f"CASE WHEN {raw} LIKE '''%''' THEN {unquoted} WHEN {raw} NOT IN ('null', '') THEN {raw} END"


def _parse_integer_sql(expr: str) -> str:
    return rf"TRY_CAST(nullif(regexp_extract({expr}, '^[+-]?\d+$'), '') AS BIGINT)"


_RUN_METAS = _files_sql(r"tracking/\d+/[^/]+/meta\.yaml")
_EXPERIMENT_METAS = _files_sql(r"tracking/\d+/meta\.yaml")
_MODEL_METAS = _files_sql(r"tracking/\d+/models/[^/]+/meta\.yaml")
_MODEL_ARTIFACTS = _files_sql(r"tracking/\d+/models/[^/]+/artifacts/.+")
_VERSION_METAS = _files_sql(r"tracking/models/[^/]+/version-\d+/meta\.yaml")

IMPORTED_RUNS = f"""
    FROM (
        SELECT {_yaml_field_sql("run_id")} AS run_id, parts[2] AS experiment_id, {_yaml_field_sql("run_name")} AS run_name,
               epoch_ms({_parse_integer_sql(_yaml_field_sql("start_time"))}) AS start_time,
               epoch_ms({_parse_integer_sql(_yaml_field_sql("end_time"))}) AS end_time, {_parse_integer_sql(_yaml_field_sql("status"))} AS status,
               CASE WHEN status > 0 THEN ['RUNNING', 'SCHEDULED', 'FINISHED', 'FAILED', 'KILLED'][status] END
                   AS run_status,
               {_yaml_field_sql("lifecycle_stage")} AS lifecycle_stage, parts[:3] AS folder, modified_at, file_path
        FROM ({_RUN_METAS}))
    WHERE run_id IS NOT NULL AND start_time IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY modified_at DESC, file_path DESC) = 1
"""

IMPORT_TRACKING_STORE = f"""
SELECT run_id, experiment_id, experiment_name, run_name, start_time, end_time, run_status, lifecycle_stage,
       count(*) FILTER (kind = 'params') AS n_params, count(*) FILTER (kind = 'tags') AS n_tags,
       count(*) FILTER (kind = 'metrics') AS n_metrics
FROM ({IMPORTED_RUNS})
LEFT JOIN (SELECT parts[2] AS experiment_id, {_yaml_field_sql("name")} AS experiment_name FROM ({_EXPERIMENT_METAS}))
    USING (experiment_id)
LEFT JOIN (SELECT parts[:3] AS folder, parts[4] AS kind FROM ({_files_sql("tracking/.+")}) WHERE len(parts) > 4)
    USING (folder)
GROUP BY ALL
"""

IMPORT_METRIC_FILES = rf"""
SELECT parts[3] AS run_id, array_to_string(parts[5:], '/') AS metric_key, TRY_CAST(words[2] AS DOUBLE) AS metric_value,
       {_parse_integer_sql("words[3]")} AS step, epoch_ms({_parse_integer_sql("words[1]")}) AS logged_at
FROM (
    SELECT parts, regexp_extract_all(unnest(string_split(text, chr(10))), '\S+') AS words
    FROM ({_files_sql(_RUN_FOLDER + "/metrics/.+")}))
WHERE len(words) = 3 AND regexp_full_match(words[2], '{DECIMAL}|nan|-?inf')
  AND step IS NOT NULL AND logged_at IS NOT NULL
"""

IMPORT_RUN_ENTRIES = f"""
SELECT run_id, kind, entry_name, entry_value
FROM (
    SELECT parts[3] AS run_id, parts[4][:-2] AS kind, array_to_string(parts[5:], '/') AS entry_name,
           CASE WHEN kind <> 'artifact' THEN text END AS entry_value, modified_at, file_path
    FROM ({_files_sql(_RUN_FOLDER + "/(params|tags|artifacts)/.+")})
    UNION ALL
    SELECT owner, 'artifact', name || '/' || array_to_string(parts[6:], '/'), NULL, modified_at, file_path
    FROM ({_MODEL_ARTIFACTS})
    JOIN (SELECT parts[:4] AS folder, {_yaml_field_sql("name")} AS name, {_yaml_field_sql("source_run_id")} AS owner
          FROM ({_MODEL_METAS})) ON parts[:4] = folder
    WHERE name IS NOT NULL AND owner IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY run_id, kind, entry_name ORDER BY modified_at DESC, file_path DESC) = 1
"""

IMPORT_REGISTRY_FILES = f"""
SELECT file_path, parts[3] AS model_name, parts[4][9:]::BIGINT AS version_no, {_yaml_field_sql("current_stage")} AS stage,
       {_yaml_field_sql("run_id")} AS run_id, {_yaml_field_sql("model_id")} AS model_id,
       epoch_ms({_parse_integer_sql(_yaml_field_sql("creation_timestamp"))}) AS created_at
FROM ({_VERSION_METAS})
WHERE stage IS NOT NULL AND created_at IS NOT NULL
"""

FINAL_IMPORTED_METRICS = f"""
    FROM ({IMPORT_METRIC_FILES})
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1
"""

PROMOTE_FROM_TRACKING_FOLDER = f"""
WITH imported AS (
    SELECT model_name, version_no, stage, run_id FROM ({IMPORT_REGISTRY_FILES}) JOIN workspace_files USING (file_path)
    QUALIFY row_number() OVER (PARTITION BY model_name, version_no ORDER BY modified_at DESC, file_path DESC) = 1),
ranked AS (
    SELECT run_id, row_number() OVER (ORDER BY metric_value DESC NULLS LAST, start_time DESC, run_id) AS rank_no
    FROM ({IMPORT_TRACKING_STORE})
    LEFT JOIN (FROM ({FINAL_IMPORTED_METRICS}) WHERE metric_key = 'test_accuracy' AND NOT isnan(metric_value))
        USING (run_id)
    WHERE experiment_name = 'digits-main' AND lifecycle_stage = 'active'),
best AS (
    SELECT run_id FROM ranked JOIN ({IMPORT_RUN_ENTRIES}) USING (run_id)
    WHERE rank_no <= 200 AND kind = 'artifact' AND regexp_full_match(entry_name, 'model/[^/]*MLmodel')
    ORDER BY rank_no LIMIT 1),
highest AS (SELECT coalesce(max(version_no), 0) FROM imported WHERE model_name = 'field-digit-reader'),
versions AS (
    SELECT *, false AS is_new FROM imported
    UNION ALL SELECT 'field-digit-reader', (FROM highest) + 1, 'Production', run_id, true FROM best)
SELECT *, stage = 'Production' AND version_no = max(version_no) OVER (PARTITION BY model_name, stage) AS is_served
FROM versions
"""

MERGE_IMPORTED_RUNS = f"""
WITH known AS (
    SELECT run_id, experiment_id, {to_utc("start_time")} AS start_time, {to_utc("end_time")} AS end_time,
           run_status, lifecycle_stage
    FROM runs),
imported AS (SELECT run_id, experiment_id, start_time, end_time, run_status, lifecycle_stage FROM ({IMPORTED_RUNS})),
updated AS (
    SELECT run_id, k.experiment_id, k.start_time, i.end_time, i.run_status, i.lifecycle_stage
    FROM known k JOIN imported i USING (run_id)
    WHERE i.end_time IS NOT NULL AND (k.end_time IS NULL OR k.end_time < i.end_time))
SELECT *, 'updated' AS outcome FROM updated
UNION ALL SELECT *, 'kept' FROM known ANTI JOIN updated USING (run_id)
UNION ALL SELECT *, 'inserted' FROM imported ANTI JOIN known USING (run_id)
"""

LOG_RUN_PARAMS = rf"""
WITH rules(param_name, fallback, pattern) AS (VALUES
    ('lr', '0.001', '{DECIMAL}'), ('optimizer', 'adam', '(?i)sgd|adam|adamw'), ('momentum', '0.9', '{DECIMAL}'),
    ('weight_decay', '0', '{DECIMAL}'), ('scheduler', 'none', '(?i)none|step|cosine'), ('step_size', '10', '\d+'),
    ('gamma', '0.1', '{DECIMAL}'), ('batch_size', NULL, '\d+'), ('epochs', NULL, '\d+'),
    ('workers_per_node', '1', '\d+')),
chosen AS (
    SELECT run_id, param_name, nullif(trim(list_filter(params, lambda p: p.name = param_name)[-1].val), '') AS given,
           coalesce(given, fallback) AS text, regexp_full_match(text, pattern) AS fits,
           param_name IN ('optimizer', 'scheduler') AS is_text
    FROM runs, rules WHERE len(params) > 0)
SELECT run_id, param_name, CASE WHEN fits AND is_text THEN lower(text) END AS text_value,
       CASE WHEN fits AND NOT is_text THEN TRY_CAST(text AS DOUBLE) END AS number_value,
       CASE WHEN text IS NULL THEN 'missing' WHEN NOT fits THEN 'invalid'
            WHEN given IS NULL THEN 'default' ELSE 'given' END AS origin
FROM chosen
"""

LOG_EPOCH_METRICS = rf"""
SELECT run_id, phase || '_' || trim(lower(regexp_replace(entry.name, '[^\pL\pN]', '_', 'g')), '_') AS metric_key,
       TRY_CAST(trim(entry.val) AS DOUBLE) AS metric_value, epoch_no + 1 AS step, {to_utc("reported_at")} AS logged_at
FROM (SELECT *, unnest(stats) AS entry FROM (SELECT DISTINCT * FROM epoch_reports))
WHERE entry.name IS NOT NULL AND regexp_full_match(trim(entry.val), '{DECIMAL}|(?i)[+-]?(nan|inf|infinity)')
"""
