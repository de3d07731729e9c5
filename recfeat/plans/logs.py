"""Tables derived from training job logs: metrics, loss curves, trial rankings and release decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recfeat.operators import logs, trials
from recfeat.operators.logs import (
    METRIC_PATTERNS,
    MIN_DECREASE_PERCENTS,
    MetricPatterns,
)
from recfeat.sources.tables import read_table, read_tables


def log_metrics(
    spark: SparkSession, data_dir: str, patterns: MetricPatterns = METRIC_PATTERNS
) -> DataFrame:
    """Extract every logged value of the metrics in ``patterns``: by default accuracy, ROC AUC and PR AUC."""
    return logs.extract_distinct_metrics(
        read_table(spark, data_dir, "job_logs"), patterns
    )


def log_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logged step losses by job and epoch."""
    return logs.compute_loss_curves(read_table(spark, data_dir, "job_logs"))


def training_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps at which a job's loss was non-finite or increased by more than 5%."""
    return logs.detect_loss_anomalies(read_table(spark, data_dir, "job_logs"))


def training_loss_stalls(
    spark: SparkSession,
    data_dir: str,
    min_decrease_percents: Sequence[int] = MIN_DECREASE_PERCENTS,
) -> DataFrame:
    """Report how often and for how long each job's loss failed to drop by a minimum percentage between logged values."""
    return logs.detect_loss_plateaus(
        read_table(spark, data_dir, "job_logs"), min_decrease_percents
    )


def log_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's final test loss, accuracy and AUCs with its learning rate."""
    return trials.join_results_with_settings(*_read_jobs_and_logs(spark, data_dir))


def experiment_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean and final value of each metric per trial, for comparing trials."""
    return trials.summarize_trial_metrics(*_read_jobs_and_logs(spark, data_dir))


def top_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trials of each tuning study, ranked by final logged accuracy."""
    return trials.get_top_trials(*_read_jobs_and_logs(spark, data_dir))


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best trial of each tuning study for deployment."""
    return trials.get_best_trials(*_read_jobs_and_logs(spark, data_dir))


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each completed ranking job can be published: its final accuracy must exceed 0.9."""
    return trials.evaluate_release_gate(*_read_jobs_and_logs(spark, data_dir))


def _read_jobs_and_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "training_jobs", "job_logs")
