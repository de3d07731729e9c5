"""Training jobs that fit models on CSV directories and save them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeat import reporting
from recfeat.models.architectures import DEFAULT_ARCHITECTURE
from recfeat.models.digits import DEFAULT_SCHEDULE, LOGGING_INTERVAL, DigitTrainer
from recfeat.models.ranking import (
    HeldOutMetrics,
    Ranker,
    RankerTrainer,
    report_test_metrics,
)
from recfeat.models.storage import make_timestamped_path
from recfeat.models.training import Schedule
from recfeat.operators.ranking_quality import MODEL, has_label, build_prediction_report
from recfeat.sources.csv_files import read_samples
from recfeat.sources.number_lines import read_examples
from recfeat.workspace import checkpoint, run_concurrently, materialize

SAMPLE_IDS = ["sample_id", "user_id", "movie_id"]


@dataclass(frozen=True)
class RankerRun:
    """A trained ranker reloaded from ``path``, with its validation scores and metrics."""

    path: str
    model: Ranker
    train_count: int
    scored: DataFrame
    metrics: HeldOutMetrics


def train_ranker(
    spark: SparkSession,
    train: str,
    validation: str,
    models: str,
    schedule: Schedule | None = None,
    architecture: str = DEFAULT_ARCHITECTURE,
    size_ids: bool = False,
    version: str | None = None,
    single_line: bool = False,
) -> RankerRun:
    """Train a ranker on CSV samples, save it, and report metrics and example predictions on the validation set.

    The model is saved in a subdirectory of ``models`` named after ``version``, or a timestamp by default. Null
    labels are filled with 0. Set ``single_line`` if no record spans multiple lines, so that Spark can split a
    large file across tasks.
    """

    def load_samples(directory: str) -> DataFrame:
        return materialize(
            read_samples(spark, directory, multi_line=not single_line).fillna(
                {"label": 0}
            ),
            "samples",
        )

    train_df, validation_df = run_concurrently(
        spark, lambda: load_samples(train), lambda: load_samples(validation)
    )
    trainer = RankerTrainer(train_df, architecture, size_ids, schedule)
    path = f"{models}/{version}" if version else make_timestamped_path(models)
    trainer.fit().save(spark, path)

    model = Ranker.load(spark, path)
    id_cols = [name for name in SAMPLE_IDS if name in validation_df.columns]
    scored_df = checkpoint(
        model.score(validation_df).select(*id_cols, "label", "score")
    )
    examples = build_prediction_report(
        scored_df.filter(has_label()).withColumn(MODEL, F.lit(architecture)), id_cols[0]
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: report_test_metrics(scored_df),
        lambda: reporting.show("Predictions", examples),
    )
    return RankerRun(path, model, trainer.example_count, scored_df, metrics)


def train_digit_classifier(
    spark: SparkSession,
    train: str,
    validation: str,
    models: str,
    schedule: Schedule = DEFAULT_SCHEDULE,
    normalized: bool = False,
    version: str | None = None,
    log_every: int = LOGGING_INTERVAL,
) -> str:
    """Train the five-layer classifier on CSV images, logging step losses and per-epoch validation accuracy.

    Return the saved model's path: a subdirectory of ``models`` named after ``version``, or a timestamp by default.
    """
    datasets = [
        read_examples(spark, directory, "float") for directory in (train, validation)
    ]
    trainer = DigitTrainer(*datasets, normalized, schedule)
    path = f"{models}/{version}" if version else make_timestamped_path(models)
    trainer.fit(log_every=log_every).save(spark, path)
    return path
