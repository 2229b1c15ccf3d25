"""DuckDB reference SQL for the dataset queries."""

from glyphmill.queries.inputs_sql import (
    IDX_IMAGES,
    IDX_PAIRS,
    VALID_DELIVERIES,
    VALID_IMAGES,
    shares_sql,
)

PREPARE_DATASET = f"""
WITH usable AS ({VALID_IMAGES})
SELECT image_id, split, label, image, height, width, share AS baseline_share
FROM usable LEFT JOIN ({shares_sql("SELECT label AS bin FROM usable WHERE split = 'train'")}) ON label = bin
"""

PREPARE_DATASET_FROM_IDX = f"""
SELECT set_name, split, image_no, label,
       list_transform(pixels, lambda p: ((p / 255 - 0.1307::DOUBLE) / 0.3081::DOUBLE)::FLOAT) AS image, height, width
FROM ({IDX_IMAGES})
"""

IDX_PAIR_AUDIT = f"""
SELECT set_name, split, verdict, if(verdict = 'ok', n, NULL) AS n_images,
       if(verdict = 'ok', height, NULL) AS height, if(verdict = 'ok', width, NULL) AS width
FROM ({IDX_PAIRS})
"""

VALIDATE_DELIVERIES = """
SELECT delivery_id, count(*) AS n_rows, count(DISTINCT image_id) AS n_images,
       count(*) FILTER (class = 1) AS n_bad_label, count(*) FILTER (class = 2) AS n_no_image,
       count(*) FILTER (class = 3) AS n_bad_shape, count(*) FILTER (class = 4) AS n_bad_value,
       count(*) FILTER (class = 5) AS n_usable
FROM (
    SELECT delivery_id, image_id,
           CASE WHEN label IS NULL OR label NOT BETWEEN 0 AND 9 THEN 1
                WHEN image IS NULL THEN 2
                WHEN height IS DISTINCT FROM 28 OR width IS DISTINCT FROM 28 OR len(image) <> 784 THEN 3
                WHEN len(list_filter(image, lambda x: isfinite(x))) < 784 THEN 4
                ELSE 5 END AS class
    FROM delivery_rows)
GROUP BY delivery_id
"""

APPEND_DELIVERIES = f"""
SELECT split, label, count(*) AS n_rows, count(*) FILTER (appended) AS n_appended, count(DISTINCT image_id) AS n_ids
FROM (
    SELECT image_id, split, label, false AS appended FROM ({VALID_IMAGES})
    UNION ALL SELECT image_id, 'train', label, true FROM ({VALID_DELIVERIES}))
GROUP BY split, label
"""

UPSERT_DELIVERIES = f"""
WITH winners AS (
    FROM ({VALID_DELIVERIES})
    QUALIFY row_number() OVER (
        PARTITION BY image_id ORDER BY received_at DESC, delivery_id DESC, label DESC, image DESC) = 1)
SELECT image_id, coalesce(s.split, 'train') AS split, coalesce(w.label, s.label) AS label,
       coalesce(w.image, s.image) AS image, w.delivery_id,
       CASE WHEN w.label IS NULL THEN 'kept' WHEN s.label IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM ({VALID_IMAGES}) s FULL JOIN winners w USING (image_id)
"""

RESHAPE_IMAGES = """
SELECT image_id, delivery_id,
       CASE WHEN fits THEN list_transform(range(height), lambda r: image[r * width + 1:(r + 1) * width]) END AS grid,
       CASE WHEN fits THEN NULL ELSE 'size_mismatch' END AS error
FROM (SELECT *, height > 0 AND width > 0 AND height::HUGEINT * width = len(image) AS fits FROM delivery_rows)
WHERE image IS NOT NULL
"""

PIXEL_STATISTICS = f"""
SELECT split, count(*) // 784 AS n_images, avg(p / 255) AS pixel_mean, stddev_pop(p / 255) AS pixel_std,
       avg((p > 0)::INTEGER) AS ink_share,
       (pixel_mean - 0.1307) / 0.3081 AS standardised_mean, pixel_std / 0.3081 AS standardised_std
FROM (SELECT split, unnest(pixels) AS p FROM ({VALID_IMAGES}))
GROUP BY split
"""
