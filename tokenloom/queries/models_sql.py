"""DuckDB equivalents of the queries in ``models``."""

_STATUSES_CTE = """
declared AS (
    SELECT model_name, adam_step, list_sort(
        [('b1', 0::BIGINT, hidden_size), ('b2', 0::BIGINT, class_count)]
        || list_transform(range(input_size), lambda r: ('w1', r, hidden_size))
        || list_transform(range(hidden_size), lambda r: ('w2', r, class_count))
    ) AS layout
    FROM saved_models
),
stored AS (
    SELECT model_name, list_sort(list((tensor, row_idx::BIGINT, len(weights)::INT))) AS layout,
           sum(len(weights))::BIGINT AS n_weights,
           sum(len(list_filter(weights, lambda w: isfinite(w)))) AS n_finite,
           sum(list_sum(list_transform(weights, lambda w: w * w))) AS squares,
           bool_and(coalesce(
               len(adam_m) = len(weights) AND len(adam_v) = len(weights)
               AND len(list_filter(adam_m || adam_v, lambda m: isfinite(m))) = 2 * len(weights),
               false
           )) AS has_moments
    FROM model_params
    GROUP BY model_name
),
statuses AS (
    SELECT model_name, n_weights, squares, has_moments, adam_step, CASE
        WHEN declared.layout IS NULL THEN 'no_header'
        WHEN declared.layout IS DISTINCT FROM stored.layout THEN 'bad_shape'
        WHEN n_finite < n_weights THEN 'not_finite'
        ELSE 'ok'
    END AS status
    FROM declared FULL JOIN stored USING (model_name)
)"""

MODEL_STATUS_SQL = f"""
WITH {_STATUSES_CTE}
SELECT model_name, status, if(status = 'ok', n_weights, NULL) AS n_parameters,
       if(status = 'ok', sqrt(squares), NULL) AS weight_norm,
       status = 'ok' AND adam_step IS NOT NULL AND has_moments AS can_resume
FROM statuses
"""

TENSOR_CHECKS_SQL = f"""
WITH {_STATUSES_CTE},
cells AS (
    SELECT model_name, tensor, row_idx, len(weights) AS n_cols,
           unnest(range(greatest(len(weights), len(adam_m), len(adam_v)))) AS col_idx,
           unnest(weights) AS w, unnest(adam_m) AS m, unnest(adam_v) AS v
    FROM model_params
    WHERE model_name IN (SELECT model_name FROM statuses WHERE status = 'ok')
)
SELECT model_name, tensor, count(DISTINCT row_idx)::INT AS n_rows, max(n_cols)::INT AS n_cols,
       learning_rate, adam_step,
       sum(abs(w) * factor) AS weights_check,
       sum(abs(m) * factor) AS m_check,
       sum(abs(v) * factor) AS v_check
FROM (SELECT *, 1 + (row_idx * n_cols + col_idx) % 97 AS factor FROM cells)
JOIN saved_models USING (model_name)
GROUP BY model_name, tensor, learning_rate, adam_step
"""
