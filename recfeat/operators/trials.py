"""Compare training jobs by their logged metrics: experiment summaries, best trials and the release gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.operators import logs as job_logs
from recfeat.operators.ordering import top_n_per_group

TRIAL_COLUMNS = ["job_id", "learning_rate", "epochs", "batch_size", "objective"]
TOP_TRIALS = 5
# A model is published only if its accuracy exceeds this threshold.
RELEASE_ACCURACY_THRESHOLD = 0.9


def join_results_with_settings(jobs_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Join each job's final test metrics to its study and learning rate, where available."""
    results_df = job_logs.extract_final_test_results(logs_df).join(
        jobs_df, "job_id", "left"
    )
    return results_df.select(
        "job_id", "study_id", "learning_rate", *job_logs.RESULT_COLUMNS
    )


def summarize_trial_metrics(jobs_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and final value of each logged metric for every trial in a study."""
    stats = {
        "reading_count": F.count("*"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "avg_value": F.avg("value"),
        "final_value": F.max_by("value", "line_no"),
    }
    return (
        job_logs.extract_distinct_metrics(logs_df)
        .groupBy("job_id", "metric")
        .agg(*[stat.alias(name) for name, stat in stats.items()])
        .join(jobs_df.filter(F.isnotnull("study_id")), "job_id")
        .select("job_id", "metric", "study_id", "learning_rate", *stats)
    )


def get_top_trials(
    jobs_df: DataFrame, logs_df: DataFrame, n: int = TOP_TRIALS
) -> DataFrame:
    """Return the top ``n`` trials of each study by final accuracy, with nulls last."""
    order_by = [F.desc_nulls_last("objective"), "job_id"]
    return top_n_per_group(
        _get_trials_with_objective(jobs_df, logs_df), ["study_id"], order_by, n
    ).select("study_id", "rank", *TRIAL_COLUMNS)


def get_best_trials(jobs_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Return each study's best trial for deployment. Trial columns are null if no trial reported an accuracy."""
    candidate = F.when(
        F.isnotnull("objective"),
        F.struct((-F.col("objective")).alias("order"), *TRIAL_COLUMNS),
    )
    return (
        _get_trials_with_objective(jobs_df, logs_df)
        .groupBy("study_id")
        .agg(
            F.count("*").alias("trial_count"),
            F.count("objective").alias("scored_count"),
            F.min(candidate).alias("best"),
        )
        .select(
            "study_id",
            "trial_count",
            "scored_count",
            *[f"best.{name}" for name in TRIAL_COLUMNS],
        )
    )


def evaluate_release_gate(
    jobs_df: DataFrame,
    logs_df: DataFrame,
    threshold: float = RELEASE_ACCURACY_THRESHOLD,
) -> DataFrame:
    """Mark each completed ranking job ``publish`` if its final accuracy exceeds ``threshold``, otherwise ``fail``."""
    completed_df = jobs_df.filter(
        (F.col("task") == "ranking") & (F.col("status") == "Completed")
    )
    decision = F.when(F.col("accuracy") > threshold, "publish").otherwise("fail")
    accuracy_df = _with_final_metric(
        completed_df, logs_df, "accuracy", job_logs.RANKING_ACCURACY
    )
    return accuracy_df.select("job_id", "accuracy", decision.alias("decision"))


def _get_trials_with_objective(jobs_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    trials_df = jobs_df.filter((F.col("task") == "digits") & F.isnotnull("study_id"))
    return _with_final_metric(trials_df, logs_df, "objective", job_logs.DIGIT_ACCURACY)


def _with_final_metric(
    jobs_df: DataFrame, logs_df: DataFrame, metric_name: str, pattern: str
) -> DataFrame:
    metrics_df = job_logs.get_latest_metrics(logs_df, {metric_name: [pattern]})
    return jobs_df.join(
        metrics_df.select("job_id", F.col("final_value").alias(metric_name)),
        "job_id",
        "left",
    )
