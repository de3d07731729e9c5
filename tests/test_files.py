"""Tests for text file formats: lossless round trips and handling of malformed lines."""

import itertools
from pathlib import Path

import numpy as np
import pytest

from recfeat.jobs.image_files import normalize_images
from recfeat.plans import digits, ingest, vectors
from recfeat.plans.vectors_sql import MOVIE_VECTOR_EXPORT_VALUES
from recfeat.sources import csv_files
from tests.support import assert_matches_sql, assert_rows, collect_tuples, write_table


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


@pytest.mark.parametrize("single_file", [False, True])
def test_movie_csv_roundtrip_preserves_special_characters(spark, tmp_path, single_file):
    characters = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        " ",
        "a",
        "🎬",
    ]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in itertools.product(characters, repeat=length)
    ]
    texts += ["title", "null", "x" * 100_000]
    movies = [(movie_id, text, texts[-movie_id]) for movie_id, text in enumerate(texts)]
    for part in range(2):
        write_table(tmp_path, "movies", movies[part::2], f"part{part}")
    for _ in range(2):
        loaded = ingest.movie_csv_roundtrip(
            spark, str(tmp_path), str(tmp_path / "csv"), single_file
        )
    assert_rows(loaded, movies)
    assert len(list((tmp_path / "csv").glob("*.csv"))) == (1 if single_file else 2)


def test_embedding_text_roundtrip_preserves_floats(spark, tmp_path):
    floats = (
        np.random.default_rng(0)
        .integers(2**32, size=(500, 10), dtype=np.uint32)
        .view(np.float32)
    )
    rows = [
        (i - 2**40, [float(value) for value in row]) for i, row in enumerate(floats)
    ]
    write_table(
        tmp_path,
        "movie_vectors",
        [*rows, (1, None), (2, [0.0] * 10), (3, [0.0] * 10), (4, [1.0])],
    )
    exported = vectors.movie_vector_export(spark, str(tmp_path))
    assert_matches_sql(exported.drop("line"), tmp_path, MOVIE_VECTOR_EXPORT_VALUES)
    for movie_id, line, embedding in collect_tuples(exported):
        key, vector_text = line.split(":")
        assert (
            int(key) == movie_id
            and np.float32(vector_text.split(" ")).tolist() == embedding
        )


def test_rejected_rating_lines_preserve_raw_text(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        ("a", 1, "header"),
        ("a", 2, "1,2,3.5,4"),
        ("a", 3, "1;2"),
        ("a", 3, "1;2"),
        ("b", 2, None),
    ]
    write_table(tmp_path, "rating_lines", lines)
    for _ in range(2):
        ingest.rating_csv_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    accepted, rejected = (
        spark.read.parquet(f"{tmp_path}/out/accepted={flag}")
        for flag in ("true", "false")
    )
    assert_rows(
        accepted.select("user_id", "movie_id", "rating", "rated_at"), [(1, 2, 3.5, 4)]
    )
    assert_rows(
        rejected.select("file_name", "line_no", "rejected_text"),
        [("a", 3, "1;2"), ("b", 2, None)],
    )


def test_read_samples_drops_malformed_lines_regardless_of_column_pruning(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    header = "movieId,timestamp,label,userGenre1"
    write_lines(
        tmp_path / "a.csv",
        header,
        "1,10,1, Drama",
        "2,20,0,War,extra",
        "3,30",
        "4,40,0,War,",
    )
    write_lines(
        tmp_path / "b.csv", header, "5,,,", "6,soon,1,War", '7,70,0,"Two\nlines"'
    )
    samples = csv_files.read_samples(spark, str(tmp_path))
    assert samples.columns == ["movie_id", "rated_at", "label", "user_genre1"]
    assert_rows(
        samples, [(1, 10, 1, " Drama"), (5, None, None, None), (7, 70, 0, "Two\nlines")]
    )
    assert_rows(samples.select("movie_id"), [(1,), (5,), (7,)])
    assert samples.count() == 3


def test_export_reports_counts_per_split(spark, tmp_path, capsys):
    blank = [0] * 784
    images = [
        (1, "train", 3, blank),
        (2, "train", None, blank),
        (3, "test", None, blank),
        (4, "test", 1, blank[1:]),
    ]
    write_table(tmp_path, "digit_images", images)
    digits.digit_export_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "left out: 2 images",
        "test: 1 rows of 784 columns",
        "train: 1 rows of 785 columns",
        "validation: 0 rows of 785 columns",
    ]
    assert (
        "".join(path.read_text() for path in (tmp_path / "out/train").glob("part-*"))
        == "3" + ",0" * 784 + "\n"
    )


def test_normalize_images_keeps_labels_aligned_with_pixels(spark, tmp_path):
    write_lines(tmp_path / "in/fit/a.csv", "1" + ",255" * 784, "2,51,,510")
    write_lines(tmp_path / "in/fit/more/b.csv", "3.0" + ",2.55e2" * 790, ",")
    write_lines(tmp_path / "in/check/a.csv", "11,0", "11,0")
    for _ in range(2):
        normalized = normalize_images(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", "fit", "check"
        )
    expected = [
        ("train", 1, [1.0] * 784),
        ("train", 2, [0.2, None, 2.0] + [None] * 781),
        ("train", 3, [1.0] * 784),
        ("train", None, [None] * 784),
        *[("validation", 11, [0.0] + [None] * 783)] * 2,
    ]
    assert_rows(normalized, expected)


def test_normalize_images_rejects_overwriting_input(spark, tmp_path):
    write_lines(tmp_path / "train/a.csv", "1,255")
    with pytest.raises(ValueError, match="replace the input"):
        normalize_images(spark, str(tmp_path), f"{tmp_path.as_uri()}/")
    assert (tmp_path / "train/a.csv").exists()
