"""DuckDB SQL for the request queries that do not require a model."""

from glyphmill.queries.inputs_sql import REQUESTS

NORMALIZE_REQUESTS = f"""
SELECT request_id, nested, rescaled,
       list_transform(vals, lambda x: ((x / if(rescaled, 255, 1) - 0.1307) / 0.3081)::FLOAT) AS image
FROM (SELECT *, list_max(vals)::FLOAT > 1.5 AS rescaled FROM ({REQUESTS}) WHERE vals IS NOT NULL)
"""

REQUEST_AUDIT = f"""
SELECT client_id, count(*) AS n_requests, count(*) FILTER (low IS NULL) AS n_invalid,
       count(*) FILTER (low < 0) AS n_negative,
       count(*) FILTER (low >= 0 AND high = 0) AS n_blank,
       count(*) FILTER (low >= 0 AND high > 0 AND high <= 1) AS n_unit,
       count(*) FILTER (low >= 0 AND high > 1 AND high <= 1.5) AS n_unscaled,
       count(*) FILTER (low >= 0 AND high > 1.5) AS n_rescaled
FROM (SELECT client_id, list_min(vals)::FLOAT AS low, list_max(vals)::FLOAT AS high FROM ({REQUESTS}))
GROUP BY client_id
"""
