"""DuckDB equivalents of the queries in ``history``."""

_STEPS_CTE = """
steps AS (
    SELECT *, if(isfinite(loss) AND batch_rows > 0, batch_rows, NULL) AS usable_rows,
           epoch_us(finished_at) AS end_us, end_us - 1000 * coalesce(wall_ms, 0) AS start_us
    FROM training_steps
    QUALIFY row_number() OVER (PARTITION BY run_id, worker_no, step_no ORDER BY attempt DESC) = 1
)"""

_CELLS_CTE = """
raw_cells AS (
    SELECT run_id, round_no, worker_no, tensor, row_idx, len(weights) AS n_weights,
           unnest(range(greatest(len(weights), len(adam_m), len(adam_v), 1)))::INT AS col_idx,
           unnest(weights) AS w, unnest(adam_m) AS m, unnest(adam_v) AS v
    FROM (SELECT DISTINCT * FROM replica_params)
),
averages AS (
    SELECT run_id, round_no, tensor, row_idx, col_idx,
           (count(*) FILTER (isfinite(w)))::INT AS n_workers,
           avg(w) FILTER (isfinite(w)) AS mean_weight,
           avg(m) FILTER (isfinite(m)) AS mean_m,
           avg(v) FILTER (isfinite(v)) AS mean_v
    FROM raw_cells
    GROUP BY run_id, round_no, tensor, row_idx, col_idx
    HAVING bool_or(col_idx < n_weights)
)"""

LOSS_CURVE_SQL = f"""
WITH {_STEPS_CTE}
SELECT run_id, step_no, count(*)::INT AS n_workers,
       (count(*) - count(usable_rows))::INT AS n_unusable,
       coalesce(sum(usable_rows), 0)::BIGINT AS n_examples,
       sum(loss * usable_rows) / sum(usable_rows) AS loss
FROM steps
WHERE step_no % 10 = 0
GROUP BY run_id, step_no
"""

EPOCH_LOSSES_SQL = f"""
WITH {_STEPS_CTE},
marked AS (
    SELECT *, if(round_no = max(round_no) OVER (PARTITION BY run_id, epoch_no), usable_rows, NULL)
              AS closing_rows
    FROM steps
),
epochs AS (
    SELECT run_id, epoch_no, sum(loss * usable_rows) / sum(usable_rows) AS mean_loss,
           sum(loss * closing_rows) / sum(closing_rows) AS closing_loss,
           coalesce(bool_or(NOT isfinite(loss)), false) AS diverged
    FROM marked
    GROUP BY run_id, epoch_no
)
SELECT this.run_id, this.epoch_no, this.mean_loss, this.closing_loss,
       this.mean_loss - previous.mean_loss AS loss_change, this.diverged
FROM epochs this
LEFT JOIN epochs previous ON previous.run_id = this.run_id AND previous.epoch_no = this.epoch_no - 1
"""

EPOCH_TIMING_SQL = f"""
WITH {_STEPS_CTE}
SELECT run_id, epoch_no, count(DISTINCT round_no)::INT AS n_rounds, count(*) AS n_steps,
       coalesce(sum(batch_rows), 0)::BIGINT AS n_examples,
       coalesce(sum(wall_ms), 0)::BIGINT AS busy_ms,
       (max(end_us) - min(start_us)) / 1000 AS elapsed_ms,
       if(elapsed_ms > 0, 1000 * n_examples / elapsed_ms, NULL) AS examples_per_second
FROM steps
GROUP BY run_id, epoch_no
"""

RUN_SUMMARIES_SQL = f"""
WITH {_STEPS_CTE},
marked AS (
    SELECT *, if(round_no = max(round_no) OVER (PARTITION BY run_id), usable_rows, NULL)
              AS closing_rows
    FROM steps
)
SELECT run_id, count(DISTINCT worker_no)::INT AS n_workers,
       count(DISTINCT epoch_no)::INT AS n_epochs, count(DISTINCT round_no)::INT AS n_rounds,
       count(*) AS n_steps, max(learning_rate) AS learning_rate,
       (max(end_us) - min(start_us)) / 1000 / n_epochs AS epoch_ms,
       sum(loss * closing_rows) / sum(closing_rows) AS training_loss
FROM marked
GROUP BY run_id
"""

STRAGGLERS_SQL = """
WITH entries AS (
    SELECT run_id, round_no, worker_no, coalesce(wall_ms, 0) AS ms,
           rank() OVER (PARTITION BY run_id, worker_no, step_no ORDER BY attempt DESC) > 1 AS lost
    FROM (SELECT DISTINCT * FROM training_steps)
),
workers AS (
    SELECT run_id, round_no, worker_no, sum(ms) AS busy, sum(if(lost, ms, 0)) AS retried,
           max(sum(ms)) OVER (PARTITION BY run_id, round_no) AS slowest
    FROM entries
    GROUP BY run_id, round_no, worker_no
)
SELECT run_id, round_no, count(*)::INT AS n_workers,
       min(worker_no) FILTER (busy = slowest) AS slowest_worker, max(busy)::BIGINT AS slowest_ms,
       sum(slowest - busy)::BIGINT AS idle_ms, sum(retried)::BIGINT AS retry_ms
FROM workers
GROUP BY run_id, round_no
"""

AVERAGED_CELLS_SQL = f"WITH {_CELLS_CTE} SELECT * FROM averages"

WORKER_DRIFT_SQL = f"""
WITH {_CELLS_CTE}
SELECT run_id, round_no, worker_no, count(gap) AS n_values,
       sqrt(sum(gap * gap)) AS distance, max(gap) AS max_gap
FROM (
    SELECT *, if(isfinite(w), abs(w - mean_weight), NULL) AS gap
    FROM raw_cells LEFT JOIN averages USING (run_id, round_no, tensor, row_idx, col_idx)
)
GROUP BY run_id, round_no, worker_no
"""
