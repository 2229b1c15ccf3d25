"""DuckDB SQL fragments shared across queries."""

DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

VALID_IMAGES = """
    SELECT *, list_transform(pixels, lambda p: ((p / 255 - 0.1307::DOUBLE) / 0.3081::DOUBLE)::FLOAT) AS image
    FROM digit_images
    WHERE split IN ('train', 'test') AND label BETWEEN 0 AND 9 AND height = 28 AND width = 28
      AND len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784
"""

VALID_DELIVERIES = """
    SELECT * FROM delivery_rows
    WHERE label BETWEEN 0 AND 9 AND height = 28 AND width = 28
      AND len(image) = 784 AND len(list_filter(image, lambda x: isfinite(x))) = 784
"""

# Deduplicated requests; vals holds the 784 pixel values, or NULL if the request is invalid.
# DuckDB accepts trailing commas, so reject them explicitly to match strict JSON.
REQUESTS = r"""
    SELECT request_id, client_id, received_at, nested,
           CASE WHEN len(cells) = 784 AND len(list_filter(cells, lambda c:
                    json_type(c) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(c AS FLOAT)))) = 784
                THEN TRY_CAST(cells AS DOUBLE[]) END AS vals
    FROM (
        SELECT *, CASE WHEN nested THEN json_extract(document, '$.image[*][*]') ELSE items END AS cells
        FROM (
            SELECT *, json_extract(document, '$.image[*]') AS items,
                   len(items) = 28 AND len(list_filter(items, lambda r: json_array_length(r) = 28)) = 28 AS nested
            FROM (
                SELECT DISTINCT request_id, client_id, received_at,
                       CASE WHEN json_valid(body) AND NOT regexp_matches(body, ',\s*[\]}]') THEN body END AS document
                FROM predict_requests)))
"""

# IDX image/label file pairs with their validation status, header fields and hex-encoded contents.
IDX_PAIRS = r"""
    WITH files AS (
        SELECT split_part(file_path, '/', 2) AS set_name, regexp_extract(file_path, '/(\w+)-\w+\.idx$', 1) AS split,
               file_path LIKE '%images.idx' AS is_images, hex(file_bytes) AS digits, octet_length(file_bytes) AS size,
               list_transform([0, 1, 2, 3], lambda k: TRY_CAST('0x' || digits[8 * k + 1:8 * k + 8] AS BIGINT)) AS head
        FROM workspace_files
        WHERE regexp_full_match(file_path, 'raw/[^/]+/(train|test)-(images|labels)\.idx'))
    SELECT set_name, split, i.head[2] AS n, i.head[3] AS height, i.head[4] AS width,
           i.digits AS images, l.digits AS labels,
           CASE WHEN i.size IS NULL THEN 'no_images'
                WHEN l.size IS NULL THEN 'no_labels'
                WHEN i.size < 16 OR l.size < 8 OR i.head[1] <> 2051 OR l.head[1] <> 2049 THEN 'bad_header'
                WHEN i.size <> 16 + i.head[2]::HUGEINT * i.head[3] * i.head[4] OR l.size <> 8 + l.head[2]
                    THEN 'bad_length'
                WHEN i.head[2] <> l.head[2] THEN 'count_mismatch'
                ELSE 'ok' END AS verdict
    FROM (FROM files WHERE is_images) i FULL JOIN (FROM files WHERE NOT is_images) l USING (set_name, split)
"""

IDX_IMAGES = f"""
    SELECT set_name, split, image_no, ('0x' || labels[17 + 2 * image_no:18 + 2 * image_no])::BIGINT AS label,
           list_transform(
               regexp_extract_all(substr(images, 33 + 2 * image_no * height * width, 2 * height * width), '..'),
               lambda byte: ('0x' || byte)::INTEGER) AS pixels,
           height, width
    FROM (SELECT *, unnest(range(n)) AS image_no FROM ({IDX_PAIRS}) WHERE verdict = 'ok')
"""

FINAL_METRICS = """
    SELECT * FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1
"""

FINAL_ACCURACY = f"""
    SELECT run_id, metric_value AS accuracy FROM ({FINAL_METRICS})
    WHERE metric_key = 'test_accuracy' AND NOT isnan(metric_value)
"""

LATEST_EVENTS = """
    SELECT *, min(changed_at) OVER (PARTITION BY model_name, version_no) AS created_at FROM registry_events
    QUALIFY row_number() OVER (PARTITION BY model_name, version_no ORDER BY changed_at DESC, event_id DESC) = 1
"""

HAS_MODEL = "coalesce(len(list_filter(artifacts, lambda a: regexp_full_match(a, 'model/[^/]*MLmodel'))) > 0, false)"

TRAIN_LABELS = "SELECT label AS bin FROM digit_images WHERE split = 'train'"

PSI_TERM = "(greatest(a, 1e-6) - greatest(e, 1e-6)) * ln(greatest(a, 1e-6) / greatest(e, 1e-6))"


def to_utc(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


WEEK_START = f"date_trunc('week', {to_utc('received_at')})::DATE"
CAPTURE_DAY = f"{to_utc('coalesce(captured_at, received_at)')}::DATE"


def shares_sql(source_sql: str, keys: str = "") -> str:
    """Build SQL for the row count (``n``) and ``share`` of each non-null ``bin`` per group."""
    key_prefix, partition_clause = (
        (f"{keys},", f"PARTITION BY {keys}") if keys else ("", "")
    )
    return f"""
        SELECT {key_prefix} bin, count(*) AS n, count(*) / sum(count(*)) OVER ({partition_clause}) AS share
        FROM ({source_sql}) WHERE bin IS NOT NULL GROUP BY {key_prefix} bin"""


def aligned_shares_sql(
    current: str, keys: str, baseline: str = TRAIN_LABELS, expected: str = ""
) -> str:
    """Build SQL that joins actual (``a``) and expected (``e``) shares by group and bin.

    Expected shares are computed from the ``baseline`` rows unless ``expected`` supplies them per group.
    """
    expected = (
        expected
        or f"FROM (SELECT DISTINCT {keys} FROM ({current})), ({shares_sql(baseline)})"
    )
    return f"""
        SELECT {keys}, bin, coalesce(c.n, 0) AS n, coalesce(c.share, 0) AS a, coalesce(b.share, 0) AS e
        FROM ({shares_sql(current, keys)}) c FULL JOIN ({expected}) b USING ({keys}, bin)"""


def drift(
    current: str, keys: str, baseline: str = TRAIN_LABELS, expected: str = ""
) -> str:
    """Build SQL for the row count, population stability index (PSI) and drift flag per group."""
    return f"""
        SELECT {keys}, sum(n)::BIGINT AS n, sum({PSI_TERM}) AS psi, psi >= 0.2 AS drifted
        FROM ({aligned_shares_sql(current, keys, baseline, expected)}) GROUP BY {keys}"""
