"""Command-line interface: one subcommand per job, plus ``query`` to run any named query."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from recfeat import reporting
from recfeat.jobs import embeddings, image_files, release, samples, scoring, training
from recfeat.models.architectures import ARCHITECTURES, DEFAULT_ARCHITECTURE
from recfeat.models.digits import DEFAULT_SCHEDULE
from recfeat.models.training import Schedule
from recfeat.plans.catalog import get_named_queries
from recfeat.session import build_session
from recfeat.sources.tables import write_table
from recfeat.workspace import new_scratch_folder, remove_scratch_folders


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its checkpoints and scratch tables."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    spark.sparkContext.setCheckpointDir(new_scratch_folder(spark, "checkpoints"))
    try:
        run(spark, args)
    finally:
        remove_scratch_folders(spark)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call the selected job with the parsed arguments. Omitted options fall back to the job's defaults."""
    kwargs = dict(vars(args))
    job = kwargs.pop("job")
    if "schedule" in kwargs:
        default = (
            kwargs["schedule"]
            or ARCHITECTURES[kwargs.get("architecture", DEFAULT_ARCHITECTURE)].schedule
        )
        overrides = {
            field.name: kwargs.pop(field.name)
            for field in fields(Schedule)
            if field.name in kwargs
        }
        kwargs["schedule"] = replace(default, **overrides)
    result = job(spark, **kwargs)
    if job is release.release_recommender and not result.first().published:
        raise SystemExit("the ranker was not published")


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    save: str | None = None,
) -> None:
    """Run a named query over a folder of Parquet tables, and print or save its result."""
    query = get_named_queries()[name]
    if output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{name} writes no files of its own; use --save to keep its result"
        )
    result = query(spark, data_dir, output=output) if output else query(spark, data_dir)
    reporting.show(name, write_table(result, save) if save else result, limit=20)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each option is named after the parameter it sets."""
    parser = argparse.ArgumentParser(
        "recfeat", description="Recommendation features and models on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *required: str, **optional: type
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(job=job)
        for option in required:
            command.add_argument(_to_cli_flag(option), required=True)
        for option, arg_type in optional.items():
            command.add_argument(
                _to_cli_flag(option),
                **{"action": "store_true"} if arg_type is bool else {"type": arg_type},
            )
        return command

    schedule_opts = {field.name: field.type for field in fields(Schedule)}
    io_opts = "source", "output"
    train_opts = "train", "validation", "models"
    release_opts = "run_name", "model_name"

    sampling_opts = {
        "by_time": bool,
        "fraction": float,
        "train_share": float,
        "seed": int,
    }
    add_command(
        "samples",
        samples.write_sample_folders,
        *io_opts,
        **sampling_opts,
        single_file=bool,
        camel_case=bool,
    )
    add_command(
        "embeddings",
        embeddings.write_movie_embeddings,
        *io_opts,
        movie_id=int,
        seed=int,
    )
    add_command(
        "normalize-images",
        image_files.normalize_images,
        *io_opts,
        train_prefix=str,
        validation_prefix=str,
    )

    ranker = add_command(
        "train-ranker",
        training.train_ranker,
        *train_opts,
        **schedule_opts,
        size_ids=bool,
        single_line=bool,
    )
    ranker.add_argument("--architecture", choices=ARCHITECTURES)
    for command in ranker, add_command(
        "release-recommender",
        release.release_recommender,
        *io_opts,
        *release_opts,
        **schedule_opts,
    ):
        command.set_defaults(schedule=None)
    digits = add_command(
        "train-digits",
        training.train_digit_classifier,
        *train_opts,
        **schedule_opts,
        normalized=bool,
        log_every=int,
    )
    for command in digits, add_command(
        "release-digits",
        release.release_digit_classifier,
        *io_opts,
        *release_opts,
        **schedule_opts,
    ):
        command.set_defaults(schedule=DEFAULT_SCHEDULE)

    add_command("score-samples", scoring.score_samples, "model", *io_opts)
    add_command("classify-images", scoring.classify_images, "model", *io_opts)
    query = add_command("query", run_query, "data_dir", output=str, save=str)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    return parser


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")
