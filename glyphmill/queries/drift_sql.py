"""DuckDB SQL for the drift queries."""

from glyphmill.queries.inputs_sql import (
    CAPTURE_DAY,
    DECIMAL,
    PSI_TERM,
    VALID_DELIVERIES,
    VALID_IMAGES,
    WEEK_START,
    aligned_shares_sql,
    drift,
    shares_sql,
    to_utc,
)

_BY_SITE = "SELECT site_code, label AS bin FROM delivery_rows"
_BY_SITE_WEEK = (
    f"SELECT site_code, {WEEK_START} AS week_start, label AS bin FROM delivery_rows"
)
_BY_DELIVERY = "SELECT delivery_id, site_code, label AS bin FROM delivery_rows"
_ARRIVALS = "SELECT delivery_id, site_code, min(received_at) AS arrived_at, count(label) AS n_labels FROM delivery_rows"

DRIFT_CHECK = f"""
WITH checked AS (
    SELECT 'deliveries' AS new_data, label AS bin FROM delivery_rows
    UNION ALL SELECT 'test', label FROM digit_images WHERE split = 'test'
    UNION ALL VALUES ('deliveries', NULL), ('test', NULL))
SELECT new_data, bin AS label, e AS baseline_share, a AS current_share,
       sum({PSI_TERM}) OVER (PARTITION BY new_data) AS psi, psi >= 0.2 AS drifted
FROM ({aligned_shares_sql("FROM checked", "new_data")})
"""

DRIFT_BY_SITE_WEEK = f"""
SELECT site_code, week_start, n AS n_labels, psi, drifted FROM ({drift(_BY_SITE_WEEK, "site_code, week_start")})
"""

DRIFT_LABEL_TERMS = f"""
SELECT site_code, bin AS label, n AS n_rows, e AS baseline_share, a AS current_share, {PSI_TERM} AS term
FROM ({aligned_shares_sql(_BY_SITE, "site_code")})
"""

DRIFT_ROLLING_WEEK = f"""
WITH labelled AS (SELECT site_code, {CAPTURE_DAY} AS own_day, label AS bin FROM delivery_rows WHERE label IS NOT NULL),
windows AS (
    SELECT d.site_code, d.own_day AS capture_day, bin
    FROM (SELECT DISTINCT site_code, own_day FROM labelled) d
    JOIN labelled r ON r.site_code = d.site_code AND r.own_day BETWEEN d.own_day - 6 AND d.own_day)
SELECT site_code, capture_day, n AS n_labels, psi, drifted FROM ({drift("FROM windows", "site_code, capture_day")})
"""

DRIFT_WEEK_OVER_WEEK = f"""
WITH weekly AS ({shares_sql(_BY_SITE_WEEK, "site_code, week_start")}),
weeks AS (
    SELECT site_code, week_start, sum(n)::BIGINT AS n_labels,
           lag(week_start) OVER (PARTITION BY site_code ORDER BY week_start) AS previous_week
    FROM weekly GROUP BY site_code, week_start),
earlier AS (
    SELECT w.site_code, w.week_start, bin, share
    FROM weeks w JOIN weekly p ON p.site_code = w.site_code AND p.week_start = w.previous_week)
SELECT w.site_code, w.week_start, previous_week, n_labels, psi, drifted
FROM weeks w LEFT JOIN ({drift(_BY_SITE_WEEK, "site_code, week_start", expected="FROM earlier")}) d
  ON d.site_code = w.site_code AND d.week_start = w.week_start AND previous_week IS NOT NULL
"""

DRIFT_ALERT_EPISODES = f"""
WITH checks AS (
    SELECT *, row_number() OVER site AS place, lead(arrived_at) OVER site AS next_at,
           place - row_number() OVER (PARTITION BY site_code, drifted ORDER BY arrived_at, delivery_id) AS island
    FROM ({drift(_BY_DELIVERY, "delivery_id, site_code")})
    JOIN ({_ARRIVALS} GROUP BY ALL) USING (delivery_id, site_code)
    WINDOW site AS (PARTITION BY site_code ORDER BY arrived_at, delivery_id))
SELECT site_code, arg_min(delivery_id, place) AS first_delivery_id, {to_utc("min(arrived_at)")} AS opened_at,
       {to_utc("max(arrived_at)")} AS last_alert_at, count(*) AS n_alerts, max(psi) AS max_psi,
       {to_utc("last(next_at ORDER BY place)")} AS cleared_at
FROM checks WHERE drifted GROUP BY site_code, island
"""

READ_BASELINES = rf"""
WITH documents AS (
    SELECT file_path, CASE WHEN json_valid(try(decode(file_bytes))) THEN try(decode(file_bytes)) END AS document
    FROM workspace_files WHERE regexp_full_match(file_path, 'baselines/[^/]+/[^/]+\.json')),
entries AS (
    SELECT file_path, unnest(json_keys(document)) AS name, unnest(json_extract_string(document, '$.*')) AS val
    FROM documents WHERE json_type(document) = 'OBJECT')
SELECT file_path, TRY_CAST(name AS BIGINT) AS label, split_part(file_path, '/', 2) AS site_code,
       TRY_CAST(val AS DOUBLE) AS share
FROM entries
WINDOW file AS (PARTITION BY file_path)
QUALIFY count(*) OVER file = count(DISTINCT label) FILTER (
    regexp_full_match(name, '[+-]?\d+') AND regexp_full_match(val, '{DECIMAL}') AND isfinite(share)) OVER file
"""

DRIFT_AGAINST_SITE_BASELINES = f"""
WITH declared AS ({READ_BASELINES}),
matched AS (
    SELECT d.*, file_path
    FROM ({_ARRIVALS} GROUP BY ALL) d
    LEFT JOIN (SELECT DISTINCT file_path, site_code, modified_at FROM declared JOIN workspace_files USING (file_path)) f
      ON f.site_code = d.site_code AND modified_at <= arrived_at
    QUALIFY row_number() OVER (PARTITION BY delivery_id, d.site_code ORDER BY modified_at DESC, file_path DESC) = 1),
in_force AS (SELECT delivery_id, m.site_code, label AS bin, share FROM matched m JOIN declared USING (file_path))
SELECT m.delivery_id, m.site_code, file_path AS baseline_path, n_labels, psi, drifted
FROM matched m LEFT JOIN ({drift(_BY_DELIVERY, "delivery_id, site_code", expected="FROM in_force")}) d
  ON d.delivery_id = m.delivery_id AND d.site_code = m.site_code AND file_path IS NOT NULL
"""

DRIFT_ANY_COLUMN = f"""
WITH typed AS (SELECT ts::DATE AS event_day, event_type AS bin FROM events WHERE event_type IS NOT NULL),
later AS (FROM typed WHERE event_day >= DATE '2024-01-16')
SELECT event_day, n AS n_rows, psi, drifted
FROM ({drift("FROM later", "event_day", "FROM typed WHERE event_day < DATE '2024-01-16'")})
"""

PIXEL_DRIFT = f"""
WITH trained AS (SELECT unnest(pixels) // 32 AS bin FROM ({VALID_IMAGES}) WHERE split = 'train'),
delivered AS (
    SELECT site_code, least(greatest(round((x::DOUBLE * 0.3081 + 0.1307) * 255), 0), 255)::INTEGER // 32 AS bin
    FROM (SELECT site_code, unnest(image) AS x FROM ({VALID_DELIVERIES})))
SELECT site_code, n // 784 AS n_images, psi, drifted FROM ({drift("FROM delivered", "site_code", "FROM trained")})
"""

WRITE_SITE_BASELINES = f"SELECT site_code, bin AS label, n AS n_rows, share FROM ({shares_sql(_BY_SITE, 'site_code')})"
