"""End-to-end tests that chain CLI commands into typical user workflows."""

import inspect

import pytest

from recfeat import cli
from recfeat.models.storage import get_latest_version
from recfeat.sources.csv_files import write_csv
from recfeat.sources.tables import read_table
from tests.support import get_sample_data_dir


@pytest.fixture
def command(spark, tmp_path):
    return lambda line: cli.run(
        spark, cli.build_parser().parse_args(line.replace("~", str(tmp_path)).split())
    )


def test_ranking_pipeline_end_to_end(spark, tmp_path, command, capsys):
    for name in "ratings", "movies":
        write_csv(
            read_table(spark, get_sample_data_dir("sf0.001"), name),
            f"{tmp_path}/{name}.csv",
        )
    command("samples --source ~ --output ~ --fraction 0.5 --single-file --camel-case")
    (sample_file,) = (tmp_path / "sampledata/testSamples").glob("*.csv")
    header, *lines = sample_file.read_text().splitlines()
    assert header.startswith(
        "userId,movieId,rating,timestamp,label,releaseYear,movieGenre1"
    )

    input_args = (
        "--train ~/sampledata/trainingSamples --validation ~/sampledata/testSamples"
    )
    command(
        f"train-ranker {input_args} --models ~/models --architecture deep_fm --epochs 3 --size-ids"
    )
    assert "Epoch 3/3" in capsys.readouterr().out
    model_path = get_latest_version(spark, f"{tmp_path}/models")
    command(
        f"score-samples --model {model_path} --source ~/sampledata/testSamples --output ~/scores"
    )
    assert spark.read.parquet(f"{tmp_path}/scores").filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(lines)


def test_digit_pipeline_end_to_end(spark, tmp_path, command):
    command(
        f"query digit_export_job --data-dir {get_sample_data_dir('sf0.001')} --output ~/images --save ~/lines"
    )
    command(
        "train-digits --train ~/images/train --validation ~/images/validation --models ~/models --epochs 1"
    )
    model_path = get_latest_version(spark, f"{tmp_path}/models")
    command(
        f"classify-images --model {model_path} --source ~/images/test --output ~/digits"
    )
    test_count = (
        spark.read.parquet(f"{tmp_path}/lines").filter("split = 'test'").count()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/digits")
        .filter("predicted BETWEEN 0 AND 9")
        .count()
        == test_count
        > 0
    )


@pytest.mark.parametrize(
    "line",
    [
        "embeddings --source a --output b --movie-id 3 --seed 1",
        "normalize-images --source a --output b --train-prefix c --validation-prefix d",
        "release-recommender --source a --output b --run-name c --model-name d --learning-rate 0.1",
        "release-digits --source a --output b --run-name c --model-name d --batch-size 9",
    ],
)
def test_options_match_job_signature(line):
    options = cli.build_parser().parse_args(line.split())
    options.job = inspect.signature(options.job).bind
    cli.run(None, options)


def test_rejects_output_option_for_read_only_query(command):
    with pytest.raises(SystemExit, match="--save"):
        command("query training_samples --data-dir ~ --output ~/out")
