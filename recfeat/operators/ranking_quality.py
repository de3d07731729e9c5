"""Binary classification metrics per model.

The metrics take labeled predictions: ``model_name``, a ``score`` in [0, 1] and a ``label`` of 0 or 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recfeat.functions.metrics import EPSILON, is_correct, log_loss
from recfeat.functions.text import format_percent
from recfeat.operators.joins import join_lookup_tables
from recfeat.operators.ordering import top_n_per_group
from recfeat.operators.slices import GroupSlicer
from recfeat.workspace import checkpoint

MODEL = "model_name"
THRESHOLD_COUNT = 200
REPORT_ROWS = 12
AUC_TOLERANCE = 0.01
BINS_PER_LOGIT = 256
AUC_COLUMNS = [MODEL, "positive_count", "negative_count", "roc_auc", "pr_auc"]


def has_label() -> Column:
    """Return whether a row has a valid binary label for training or evaluation."""
    return F.col("label").isin(0, 1)


def join_scores_with_labels(scores_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Join valid logged scores to their labels on ``sample_id``."""
    labels_df = samples_df.filter(has_label()).select("sample_id", "label")
    return join_lookup_tables(
        scores_df.filter(F.col("score").between(0, 1)),
        "sample_id",
        labels_df,
        how="inner",
    )


def compute_exact_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute counts, log loss, accuracy, ROC AUC (ties count as half) and PR AUC (average precision).

    Rows are aggregated by distinct score, and each model's scores are ranked in slices across multiple tasks.
    """
    levels_df = checkpoint(
        predictions_df.groupBy(MODEL, (-F.col("score")).alias("level")).agg(
            *_label_count_aggregates(),
            F.sum(log_loss()).alias("loss"),
            F.count_if(is_correct()).alias("correct"),
        )
    )
    slicer = GroupSlicer(levels_df, MODEL, ["level"])
    ranked_df = slicer.running_sums(
        slicer.assign(levels_df),
        positives_so_far=F.col("positives"),
        negatives_so_far=F.col("negatives"),
    )
    score_count = F.expr("sum(positives + negatives)")
    return ranked_df.groupBy(MODEL).agg(
        score_count.alias("score_count"),
        F.sum("correct").alias("correct_count"),
        (F.sum("loss") / score_count).alias("log_loss"),
        (F.sum("correct") / score_count).alias("accuracy"),
        *_auc_aggregates(),
    )


def compute_approximate_auc(
    predictions_df: DataFrame, tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate ROC AUC and PR AUC within ``tolerance`` from a histogram that is aggregated map-side.

    Bins have equal width in log-odds to preserve resolution near 0 and 1. Only the order within a bin is
    unknown, which bounds the error. Models whose bound exceeds the tolerance fall back to exact metrics.
    """
    log_odds = F.expr(
        "CASE score WHEN 0 THEN -1000 WHEN 1 THEN 1000 ELSE ln(score) - log1p(-score) END"
    )
    bins_df = predictions_df.groupBy(
        MODEL, F.floor(log_odds * -BINS_PER_LOGIT).alias("level")
    ).agg(
        *_label_count_aggregates(), (F.min("score") < F.max("score")).alias("is_mixed")
    )
    window = Window.partitionBy(MODEL).orderBy("level")
    ranked_df = bins_df.withColumns(
        {
            f"{name}_so_far": F.sum(name).over(window)
            for name in ("positives", "negatives")
        }
    )

    best_precision = (
        "positives_so_far / (positives_so_far + negatives_so_far - negatives)"
    )
    worst_precision = "(positives_so_far - positives + 1) / (positives_so_far - positives + 1 + negatives_so_far)"
    pair_error = "sum(if(is_mixed, double(positives) * negatives / 2, 0))"
    precision_error = f"sum(if(is_mixed AND positives > 0, positives * ({best_precision} - {worst_precision}), 0))"
    error_bound = F.expr(
        f"try_divide(greatest(try_divide({pair_error}, sum(negatives)), {precision_error}), sum(positives))"
    )
    exceeds_tolerance = F.coalesce(error_bound > tolerance, F.lit(False))
    estimates_df = checkpoint(
        ranked_df.groupBy(MODEL).agg(
            *_auc_aggregates(), exceeds_tolerance.alias("is_coarse")
        )
    )

    fallback_df = estimates_df.filter("is_coarse").select(MODEL)
    result_df = estimates_df.filter("NOT is_coarse").select(AUC_COLUMNS)
    if fallback_df.isEmpty():
        return result_df
    return result_df.unionByName(
        compute_exact_metrics(
            join_lookup_tables(predictions_df, MODEL, fallback_df, how="inner")
        ).select(AUC_COLUMNS)
    )


def compute_threshold_curve(
    predictions_df: DataFrame, num_thresholds: int = THRESHOLD_COUNT
) -> DataFrame:
    """Compute confusion matrices at evenly spaced thresholds, with the first and last just outside [0, 1].

    Each row is binned once, at the highest threshold it exceeds. Cumulative sums give the counts per threshold.
    """
    last_idx = num_thresholds - 1

    def get_threshold(idx: Column) -> Column:
        return (
            F.when(idx == 0, -EPSILON)
            .when(idx == last_idx, 1 + EPSILON)
            .otherwise(idx / last_idx)
        )

    nearest_idx = F.rint(F.col("score") * last_idx).cast("int")
    bin_idx = F.when(
        F.col("score") > get_threshold(nearest_idx), nearest_idx
    ).otherwise(nearest_idx - 1)
    histograms_df = (
        predictions_df.groupBy(MODEL, bin_idx.alias("threshold_no"))
        .agg(F.struct(*_label_count_aggregates()).alias("counts"))
        .groupBy(MODEL)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("threshold_no", "counts"))
            ).alias("bins")
        )
    )
    bins_df = histograms_df.selectExpr(
        MODEL,
        f"posexplode(transform(sequence(0, {last_idx}), n -> bins[n])) AS (threshold_no, counts)",
    )
    window = Window.partitionBy(MODEL).orderBy("threshold_no")
    above_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below_window = window.rowsBetween(Window.unboundedPreceding, -1)
    confusion_counts = {
        "true_positives": F.sum("counts.positives").over(above_window),
        "false_positives": F.sum("counts.negatives").over(above_window),
        "false_negatives": F.sum("counts.positives").over(below_window),
        "true_negatives": F.sum("counts.negatives").over(below_window),
    }
    return bins_df.select(
        MODEL,
        "threshold_no",
        get_threshold(F.col("threshold_no")).alias("threshold"),
        *[
            F.coalesce(count, F.lit(0)).alias(name)
            for name, count in confusion_counts.items()
        ],
    )


def build_prediction_report(
    predictions_df: DataFrame, key_col: str = "sample_id", n: int = REPORT_ROWS
) -> DataFrame:
    """Return each model's first ``n`` predictions by ``key_col``, formatted as percentages with the true label."""
    return top_n_per_group(
        predictions_df, [MODEL], [key_col, "score"], n, "position"
    ).select(
        MODEL,
        "position",
        key_col,
        format_percent(F.col("score")).alias("predicted_text"),
        F.when(F.col("label") == 1, "Good Rating")
        .otherwise("Bad Rating")
        .alias("verdict"),
    )


def _label_count_aggregates() -> list[Column]:
    return [
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    ]


def _auc_aggregates() -> list[Column]:
    """Build the AUC aggregates from label counts per score level and their cumulative sums by descending score."""
    concordant_pairs = "sum(negatives * (positives_so_far - positives / 2))"
    precision_sum = (
        "sum(positives * (positives_so_far / (positives_so_far + negatives_so_far)))"
    )
    return [
        F.expr("sum(positives) AS positive_count"),
        F.expr("sum(negatives) AS negative_count"),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
        ),
        F.expr(f"try_divide({precision_sum}, sum(positives)) AS pr_auc"),
    ]
