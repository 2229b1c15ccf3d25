"""DuckDB SQL for the scoring queries that do not run the neural network."""

from glyphmill.queries.inputs_sql import VALID_IMAGES

SCORE_WITH_OWN_PREDICTOR = f"""
WITH usable AS ({VALID_IMAGES}),
cells AS (
    SELECT image_id, split, label, unnest(range(784)) AS place, (unnest(pixels) / 255 - 0.1307) / 0.3081 AS x
    FROM usable),
means AS (SELECT label::INTEGER AS prediction, place, avg(x) AS mean FROM cells WHERE split = 'train' GROUP BY ALL),
distances AS (
    SELECT image_id, prediction, sqrt(sum((x - mean) ^ 2)) AS distance
    FROM cells JOIN means USING (place) WHERE split = 'test' GROUP BY ALL)
SELECT image_id, label, prediction, distance
FROM usable LEFT JOIN distances USING (image_id) WHERE split = 'test'
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY distance, prediction) = 1
"""

SAVE_AND_LOAD_MODELS = """
SELECT model_id, layer_no, tensor_name, run_id, layer.kind AS kind, tensor_name IN ('weight', 'bias') AS trainable,
       layer.shape AS shape, tensor_values
FROM (
    SELECT *, unnest(['weight', 'bias', 'running_mean', 'running_var']) AS tensor_name,
           unnest([layer.weight, layer.bias, layer.running_mean, layer.running_var]) AS tensor_values
    FROM (
        SELECT model_id, run_id, unnest(range(len(layers)))::INTEGER AS layer_no, unnest(layers) AS layer
        FROM stored_models))
WHERE tensor_values IS NOT NULL
"""
