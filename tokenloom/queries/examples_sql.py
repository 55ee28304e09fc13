"""DuckDB equivalents of the queries in ``examples``."""

from tokenloom.queries.inputs_sql import VALID_EXAMPLES_CTE

SHARD_QUALITY_COUNTS_SQL = """
WITH kinds AS (
    SELECT shard_id, CASE
        WHEN row_number() OVER (PARTITION BY example_id) > 1 THEN 'repeat'
        WHEN len(features) IS DISTINCT FROM 25 THEN 'width'
        WHEN len(list_filter(features, lambda item: isfinite(item))) < 25 THEN 'value'
        WHEN label IS NULL OR label NOT BETWEEN 0 AND 9999 THEN 'label'
        ELSE 'valid'
    END AS kind
    FROM stored_examples
)
SELECT shard_id, count(*) AS n_rows,
       count(*) FILTER (kind = 'repeat') AS n_repeats,
       count(*) FILTER (kind = 'width') AS n_bad_width,
       count(*) FILTER (kind = 'value') AS n_bad_value,
       count(*) FILTER (kind = 'label') AS n_bad_label,
       count(*) FILTER (kind = 'valid') AS n_valid
FROM kinds
GROUP BY shard_id
"""

BATCH_MANIFEST_SQL = f"""
WITH {VALID_EXAMPLES_CTE},
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY shard_id ORDER BY example_id) - 1) // 64 AS batch_no
    FROM valid_examples
)
SELECT shard_id, batch_no, count(*)::INT AS n_examples,
       min(example_id) AS first_example_id, max(example_id) AS last_example_id,
       sum(label)::BIGINT AS label_sum,
       sum(list_sum(list_transform(features, lambda item: abs(item)))) AS feature_sum
FROM batched
GROUP BY shard_id, batch_no
"""

FEATURE_PROFILE_SQL = """
WITH cells AS (
    SELECT unnest(range(25))::INT AS place,
           unnest(list_transform(features, lambda item: if(isfinite(item), item, NULL))) AS cell
    FROM (SELECT DISTINCT example_id, features FROM stored_examples WHERE len(features) = 25)
)
SELECT place // 5 AS slot, place % 5 AS element_no,
       count(cell) AS n_values, count(*) - count(cell) AS n_bad,
       avg(cell) AS mean_value, stddev_pop(cell) AS std_value,
       min(cell) AS min_value, max(cell) AS max_value
FROM cells
GROUP BY place
"""

ONE_HOT_LABELS_SQL = """
SELECT DISTINCT example_id, 10000 AS vector_size, 1 AS n_nonzero, label AS hot_index,
       1::DOUBLE AS hot_value
FROM stored_examples
WHERE label BETWEEN 0 AND 9999
"""
