"""DuckDB SQL equivalents of the queries in ``recfeat.plans.logs``."""

_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"
_DIGIT_ACCURACY = "accuracy=(.*?);"
_SPACED_VALUE = r":\s([0-1].[0-9]*)"
_LOSS_LINE = (
    r"epoch:([0-9]{1,9})\t step:([0-9]{1,9})\t loss_mse:(\S+)\t loss_ce:(\S+)\t"
)
_RESULT_LINE = (
    "Test Loss (N), Test Accuracy (N), Test ROC AUC (N), Test PR AUC (N)".replace(
        "N", _NUMBER
    )
)
_LINES = "(SELECT DISTINCT job_id, line_no, line FROM job_logs)"


def _extract_metric_sql(pattern: str, group: int = 1) -> str:
    match_expr = f"regexp_extract(line, '{pattern}', {group})"
    return f"CASE WHEN regexp_full_match({match_expr}, '{_NUMBER}') THEN try_cast({match_expr} AS DOUBLE) END"


def _final_metrics_sql(pattern: str) -> str:
    return f"""
    SELECT job_id, arg_max(value, line_no) AS reading
    FROM (SELECT *, {_extract_metric_sql(pattern)} AS value FROM job_logs) WHERE value IS NOT NULL GROUP BY job_id"""


LOG_METRICS = f"""
SELECT * FROM (
    SELECT job_id, line_no, unnest(['accuracy', 'roc_auc', 'pr_auc']) AS metric,
           unnest([
               if(regexp_matches(line, '{_DIGIT_ACCURACY}'),
                  {_extract_metric_sql(_DIGIT_ACCURACY)}, {_extract_metric_sql("accuracy" + _SPACED_VALUE)}),
               {_extract_metric_sql("auc" + _SPACED_VALUE)},
               {_extract_metric_sql("auc_1" + _SPACED_VALUE)}
           ]) AS value
    FROM {_LINES}
) WHERE value IS NOT NULL
"""

_STEPS = f"""
    SELECT job_id, line_no, {_extract_metric_sql(_LOSS_LINE, 1)}::INT AS epoch, {_extract_metric_sql(_LOSS_LINE, 2)}::INT AS step,
           {_extract_metric_sql(_LOSS_LINE, 3)} AS loss_mse, {_extract_metric_sql(_LOSS_LINE, 4)} AS loss_ce
    FROM {_LINES} WHERE regexp_full_match(line, '{_LOSS_LINE}')"""

LOG_LOSS_CURVES = f"""
SELECT job_id, epoch, count(*) AS line_count, max(step) AS last_step, avg(loss_mse) AS avg_loss_mse,
       avg(loss_ce) AS avg_loss_ce, list(loss_ce ORDER BY line_no)[-1] AS last_loss_ce
FROM ({_STEPS}) GROUP BY job_id, epoch
"""

_ANY_LOSS = r"(?:loss_ce:|- loss: )(\S+)"

TRAINING_LOSS_STALLS = f"""
WITH judged AS (
    SELECT job_id, line_no, min_decrease_percent,
           coalesce(loss > (lag(loss) OVER earlier * (100 - min_decrease_percent)) / 100, false) AS stalls,
           row_number() OVER earlier AS place
    FROM (SELECT job_id, line_no, {_extract_metric_sql(_ANY_LOSS)} AS loss FROM {_LINES}),
         (VALUES (99), (1)) t(min_decrease_percent)
    WHERE loss IS NOT NULL WINDOW earlier AS (PARTITION BY job_id, min_decrease_percent ORDER BY line_no)
),
lengths AS (
    SELECT *, place - max(if(stalls, 0, place)) OVER earlier AS length
    FROM judged WINDOW earlier AS (PARTITION BY job_id, min_decrease_percent ORDER BY place)
)
SELECT job_id, min_decrease_percent, count(*) AS loss_count, count(*) FILTER (stalls) AS stall_count,
       max(length) AS longest_stall, min(line_no) FILTER (stalls) AS first_stall_line_no,
       arg_max(stalls, line_no) AS stalled
FROM lengths GROUP BY job_id, min_decrease_percent
"""

TRAINING_LOSS_ALERTS = f"""
WITH compared AS (
    SELECT job_id, line_no, epoch, step, loss_ce,
           lag(loss_ce IGNORE NULLS) OVER (PARTITION BY job_id ORDER BY line_no) AS previous_loss
    FROM ({_STEPS})
)
SELECT *, if(loss_ce IS NULL, 'not_finite', 'increase') AS alert
FROM compared WHERE loss_ce IS NULL OR loss_ce > 1.05::DOUBLE * previous_loss
"""

LOG_TEST_RESULTS = f"""
SELECT job_id, study_id, learning_rate,
       {_extract_metric_sql(_RESULT_LINE, 1)} AS test_loss, {_extract_metric_sql(_RESULT_LINE, 2)} AS test_accuracy,
       {_extract_metric_sql(_RESULT_LINE, 3)} AS test_roc_auc, {_extract_metric_sql(_RESULT_LINE, 4)} AS test_pr_auc
FROM job_logs LEFT JOIN training_jobs USING (job_id)
WHERE regexp_full_match(line, '{_RESULT_LINE}')
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY line_no DESC) = 1
"""

EXPERIMENT_METRIC_SUMMARY = f"""
SELECT job_id, metric, study_id, learning_rate, count(*) AS reading_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, arg_max(value, line_no) AS final_value
FROM ({LOG_METRICS}) JOIN training_jobs USING (job_id) WHERE study_id IS NOT NULL GROUP BY ALL
"""

_RANKED_TRIALS = f"""
    SELECT study_id, (row_number() OVER (PARTITION BY study_id ORDER BY reading DESC NULLS LAST, job_id))::INT AS rank,
           job_id, learning_rate, epochs, batch_size, reading AS objective
    FROM training_jobs LEFT JOIN ({_final_metrics_sql(_DIGIT_ACCURACY)}) USING (job_id)
    WHERE task = 'digits' AND study_id IS NOT NULL"""

TOP_TRIALS = f"SELECT * FROM ({_RANKED_TRIALS}) WHERE rank <= 5"

BEST_TRIAL_PER_STUDY = f"""
WITH trials AS ({_RANKED_TRIALS})
SELECT study_id, trial_count, scored_count, job_id, learning_rate, epochs, batch_size, objective
FROM (SELECT study_id, count(*) AS trial_count, count(objective) AS scored_count FROM trials GROUP BY study_id)
LEFT JOIN (SELECT * FROM trials WHERE rank = 1 AND objective IS NOT NULL) USING (study_id)
"""

RELEASE_GATE = f"""
SELECT job_id, reading AS accuracy, if(reading > 0.9::DOUBLE, 'publish', 'fail') AS decision
FROM training_jobs LEFT JOIN ({_final_metrics_sql("accuracy" + _SPACED_VALUE)}) USING (job_id)
WHERE task = 'ranking' AND status = 'Completed'
"""
