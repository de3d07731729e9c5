"""Metric extraction from training job logs.

Log rows with the same ``job_id`` and ``line_no`` are duplicates. Lines are parsed before deduplication
so that only the extracted values are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recfeat.functions.text import (
    NUMBER,
    extract_first_match,
    parse_number,
    anchor_pattern,
)
from recfeat.operators.slices import GroupSlicer
from recfeat.workspace import checkpoint

MetricPatterns = Mapping[str, Sequence[str]]

LINE_KEY = ["job_id", "line_no"]

# Patterns for the metrics that the trainers log; capture group 1 is the value.
DIGIT_ACCURACY = r"accuracy=(.*?);"
RANKING_ACCURACY = r"accuracy:\s([0-1].[0-9]*)"
METRIC_PATTERNS = {
    "accuracy": [DIGIT_ACCURACY, RANKING_ACCURACY],
    "roc_auc": [r"auc:\s([0-1].[0-9]*)"],
    "pr_auc": [r"auc_1:\s([0-1].[0-9]*)"],
}
LOSS_LINE = anchor_pattern(
    r"epoch:([0-9]{1,9})\t step:([0-9]{1,9})\t loss_mse:(\S+)\t loss_ce:(\S+)\t"
)
RESULT_LINE = anchor_pattern(
    f"Test Loss ({NUMBER}), Test Accuracy ({NUMBER}), Test ROC AUC ({NUMBER}), Test PR AUC ({NUMBER})"
)
RESULT_COLUMNS = ["test_loss", "test_accuracy", "test_roc_auc", "test_pr_auc"]
LOSS_INCREASE_FACTOR = 1.05
ANY_LOSS = r"(?:loss_ce:|- loss: )(\S+)"
MIN_DECREASE_PERCENTS = (99, 1)


def extract_metrics(
    logs: DataFrame, patterns: MetricPatterns = METRIC_PATTERNS
) -> DataFrame:
    """Return one row per log row and ``metric`` with a parsed ``value``, without deduplicating.

    ``patterns`` lists each metric's patterns in priority order. ``logs`` may be a streaming DataFrame.
    """
    matches_df = logs.select(
        *LINE_KEY,
        *[
            extract_first_match("line", regexes).alias(metric)
            for metric, regexes in patterns.items()
        ],
    )
    unpivoted_df = matches_df.unpivot(LINE_KEY, None, "metric", "text")
    return unpivoted_df.select(
        *LINE_KEY, "metric", parse_number("text").alias("value")
    ).filter(F.isnotnull("value"))


def extract_distinct_metrics(
    logs: DataFrame, patterns: MetricPatterns = METRIC_PATTERNS
) -> DataFrame:
    """Return the output of ``extract_metrics``, deduplicated by job, line number and metric."""
    return extract_metrics(logs, patterns).dropDuplicates([*LINE_KEY, "metric"])


def get_latest_metrics(
    logs: DataFrame, patterns: MetricPatterns = METRIC_PATTERNS
) -> DataFrame:
    """Return the latest and maximum value per job and metric. ``logs`` may be a streaming DataFrame."""
    return (
        extract_metrics(logs, patterns)
        .groupBy("job_id", "metric")
        .agg(
            F.max("line_no").alias("last_line_no"),
            F.max_by("value", "line_no").alias("final_value"),
            F.max("value").alias("max_value"),
        )
    )


def extract_step_losses(logs: DataFrame) -> DataFrame:
    """Parse and deduplicate the logged training steps. Losses that are not finite numbers become null."""
    epoch, step, squared_error, cross_entropy = _extract_regex_groups(LOSS_LINE, 4)
    steps_df = logs.filter(F.col("line").rlike(LOSS_LINE)).select(
        *LINE_KEY,
        epoch.try_cast("int").alias("epoch"),
        step.try_cast("int").alias("step"),
        parse_number(squared_error).alias("loss_mse"),
        parse_number(cross_entropy).alias("loss_ce"),
    )
    return steps_df.distinct()


def compute_loss_curves(logs: DataFrame) -> DataFrame:
    """Aggregate the losses per job and epoch."""
    return (
        extract_step_losses(logs)
        .groupBy("job_id", "epoch")
        .agg(
            F.count("*").alias("line_count"),
            F.max("step").alias("last_step"),
            F.avg("loss_mse").alias("avg_loss_mse"),
            F.avg("loss_ce").alias("avg_loss_ce"),
            F.max_by("loss_ce", "line_no").alias("last_loss_ce"),
        )
    )


def detect_loss_anomalies(
    logs: DataFrame, increase_factor: float = LOSS_INCREASE_FACTOR
) -> DataFrame:
    """Return the steps whose loss is non-finite or exceeds ``increase_factor`` times the job's previous finite loss."""
    slicer = GroupSlicer(logs, "job_id", ["line_no"])
    steps_df = slicer.carry(
        slicer.assign(extract_step_losses(logs)),
        lambda name: F.last(name, ignorenulls=True),
        carried_loss=F.expr(
            "max_by(loss_ce, line_no) FILTER (WHERE loss_ce IS NOT NULL)"
        ),
    )
    prev_loss_in_slice = F.last("loss_ce", ignorenulls=True).over(
        slicer.window.rowsBetween(Window.unboundedPreceding, -1)
    )
    loss = F.col("loss_ce")
    alert = F.when(loss.isNull(), "not_finite").when(
        loss > increase_factor * F.col("previous_loss"), "increase"
    )
    return (
        steps_df.withColumn(
            "previous_loss", F.coalesce(prev_loss_in_slice, "carried_loss")
        )
        .select(
            *LINE_KEY, "epoch", "step", "loss_ce", "previous_loss", alert.alias("alert")
        )
        .filter(F.isnotnull("alert"))
    )


def detect_loss_plateaus(
    logs: DataFrame, min_decrease_percents: Sequence[int] = MIN_DECREASE_PERCENTS
) -> DataFrame:
    """Count stalls (loss failing to drop by the given percentage) and their longest streak, per job and threshold."""
    parsed_df = logs.select(
        *LINE_KEY, parse_number(F.regexp_extract("line", ANY_LOSS, 1)).alias("loss")
    )
    losses_df = checkpoint(parsed_df.filter(F.isnotnull("loss")).distinct())
    slicer = GroupSlicer(losses_df, "job_id", ["line_no"])
    sliced_df = slicer.carry(
        slicer.assign(losses_df), F.last, carried_loss=F.max_by("loss", "line_no")
    )
    lagged_df = sliced_df.withColumn(
        "previous", F.coalesce(F.lag("loss").over(slicer.window), "carried_loss")
    )

    # Gaps and islands: consecutive stalls share the same running count of decreases.
    percents = list(dict.fromkeys(min_decrease_percents))
    stall_flags = [
        F.expr(f"coalesce(loss > previous * {100 - percent} / 100, false)")
        for percent in percents
    ]
    decrease_flags = {
        f"falls{index}": (~is_stall).cast("int")
        for index, is_stall in enumerate(stall_flags)
    }
    threshold_structs = [
        F.struct(
            F.lit(percent).alias("min_decrease_percent"),
            is_stall.alias("stalls"),
            F.col(count_col).alias("falls"),
        )
        for percent, is_stall, count_col in zip(percents, stall_flags, decrease_flags)
    ]
    streaks_df = (
        slicer.running_sums(lagged_df, **decrease_flags)
        .select(*LINE_KEY, F.inline(F.array(*threshold_structs)))
        .groupBy("job_id", "min_decrease_percent", "falls")
        .agg(
            F.count("*").alias("losses"),
            F.count_if("stalls").alias("length"),
            F.min(F.when(F.col("stalls"), F.col("line_no"))).alias("start"),
        )
    )
    return streaks_df.groupBy("job_id", "min_decrease_percent").agg(
        F.sum("losses").alias("loss_count"),
        F.sum("length").alias("stall_count"),
        F.max("length").alias("longest_stall"),
        F.min("start").alias("first_stall_line_no"),
        (F.max_by("length", "falls") > 0).alias("stalled"),
    )


def extract_final_test_results(logs: DataFrame) -> DataFrame:
    """Parse the test metrics from each job's last complete result line."""
    metric_exprs = dict(
        zip(RESULT_COLUMNS, _extract_regex_groups(RESULT_LINE, len(RESULT_COLUMNS)))
    )
    return (
        logs.filter(F.col("line").rlike(RESULT_LINE))
        .groupBy("job_id")
        .agg(
            *[
                F.max_by(expr.try_cast("double"), "line_no").alias(name)
                for name, expr in metric_exprs.items()
            ]
        )
    )


def _extract_regex_groups(pattern: str, num_groups: int) -> list[Column]:
    return [
        F.regexp_extract("line", pattern, group) for group in range(1, num_groups + 1)
    ]
