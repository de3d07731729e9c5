"""Release workflows: prepare the data, train, and publish the model under its name.

In the output folder, ``models/<model>/<run>`` holds every trained model, ``published/<model>/<run>`` the
released ones, and ``runs/<run>`` each run's final status. A restarted run overwrites its own folders. A model counts
as published only while its run is recorded as completed, so a failed rerun unpublishes it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from recfeat import reporting
from recfeat.jobs.embeddings import write_movie_embeddings
from recfeat.jobs.image_files import normalize_images
from recfeat.jobs.ingest import parse_rating_file
from recfeat.jobs.samples import SAMPLE_FOLDERS, write_sample_folders
from recfeat.jobs.training import train_digit_classifier, train_ranker
from recfeat.models.digits import DEFAULT_SCHEDULE, DigitClassifier
from recfeat.models.training import Schedule
from recfeat.operators.splits import TEST, TRAIN, VALIDATION
from recfeat.operators.trials import RELEASE_ACCURACY_THRESHOLD
from recfeat.sources.tables import from_records, write_records
from recfeat.workspace import run_concurrently, list_committed_folders

COMPLETED, FAILED = "Completed", "Failed"
RUN_SCHEMA = "run_name string, model_name string, status string, reason string"
SUMMARY_SCHEMA = """
    sample_count bigint, train_count bigint, test_count bigint, correct_count bigint, accuracy double,
    roc_auc double, published boolean, vector_count bigint"""


def release_recommender(
    spark: SparkSession,
    source: str,
    output: str,
    run_name: str,
    model_name: str,
    schedule: Schedule | None = None,
    min_accuracy: float = RELEASE_ACCURACY_THRESHOLD,
) -> DataFrame:
    """Build samples, train the ranker and publish it if its accuracy is high enough; train embeddings concurrently.

    Returns a single-row summary of the run, whether or not the ranker was published.
    """

    def build_ranker(ratings: DataFrame) -> dict:
        samples = write_sample_folders(spark, source, output, ratings=ratings)
        split_paths = [f"{output}/{SAMPLE_FOLDERS[split]}" for split in (TRAIN, TEST)]
        run = train_ranker(
            spark,
            *split_paths,
            f"{output}/models/{model_name}",
            schedule,
            size_ids=True,
            version=run_name,
        )
        published = (
            run.metrics.accuracy is not None and run.metrics.accuracy > min_accuracy
        )
        if published:
            run.model.save(spark, f"{output}/published/{model_name}/{run_name}")
        counts = {
            "sample_count": samples.count,
            "train_count": run.train_count,
            "test_count": run.metrics.score_count,
        }
        return asdict(run.metrics) | counts | {"published": published}

    def build_embeddings(ratings: DataFrame) -> int:
        return write_movie_embeddings(spark, source, output, ratings=ratings).count()

    with _track_run(spark, output, run_name, model_name) as run_record:
        parsed = parse_rating_file(spark, source)
        summary, vector_count = run_concurrently(
            spark, lambda: build_ranker(parsed), lambda: build_embeddings(parsed)
        )
        if not summary["published"]:
            run_record.update(
                status=FAILED,
                reason=f"low accuracy: {summary['accuracy']} is not above {min_accuracy}",
            )
    return from_records(
        spark, [summary | {"vector_count": vector_count}], SUMMARY_SCHEMA
    )


def release_digit_classifier(
    spark: SparkSession,
    source: str,
    output: str,
    run_name: str,
    model_name: str,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DigitClassifier:
    """Normalise the images, train and publish the classifier, and return the published model."""
    with _track_run(spark, output, run_name, model_name):
        normalize_images(spark, source, f"{output}/normalized")
        split_paths = [f"{output}/normalized/{split}" for split in (TRAIN, VALIDATION)]
        models_dir = f"{output}/models/{model_name}"
        model_path = train_digit_classifier(
            spark, *split_paths, models_dir, schedule, normalized=True, version=run_name
        )
        DigitClassifier.load(spark, model_path).save(
            spark, f"{output}/published/{model_name}/{run_name}"
        )
    return DigitClassifier.load(
        spark, get_published_model_path(spark, output, model_name)
    )


def get_published_model_path(spark: SparkSession, output: str, model_name: str) -> str:
    """Return the path of the latest published version of a model whose run is recorded as completed."""
    published_dir = f"{output}/published/{model_name}"
    recorded_runs = list_committed_folders(spark, f"{output}/runs")
    for run_name in reversed(list_committed_folders(spark, published_dir)):
        if (
            run_name in recorded_runs
            and spark.read.parquet(f"{output}/runs/{run_name}").first().status
            == COMPLETED
        ):
            return f"{published_dir}/{run_name}"
    raise FileNotFoundError(f"no published model in {published_dir}")


@contextmanager
def _track_run(
    spark: SparkSession, output: str, run_name: str, model_name: str
) -> Iterator[dict]:
    """Record a run's final status. An exception aborts the run and propagates after the failure is recorded."""
    run_record = {
        "run_name": run_name,
        "model_name": model_name,
        "status": COMPLETED,
        "reason": None,
    }
    try:
        yield run_record
    except BaseException as error:
        run_record.update(status=FAILED, reason=f"{type(error).__name__}: {error}")
        raise
    finally:
        reporting.log(
            f"Run {run_name}: {run_record['status']} {run_record['reason'] or ''}".strip()
        )
        write_records(spark, [run_record], RUN_SCHEMA, f"{output}/runs/{run_name}")
