"""Tests that streaming output matches batch output regardless of micro-batch boundaries, arrival order and restarts."""

import random

import pytest

from recfeat.plans import streams, streams_sql
from recfeat.sources.tables import read_table, stream_table
from recfeat.streaming import live, sinks
from tests.support import assert_matches_sql, assert_rows, collect_tuples, write_table


def delete_last_commit(output_dir):
    """Simulate a crash after the last micro-batch is written but before it is committed to the checkpoint."""
    commits_dir = output_dir / "progress/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query, source",
    [
        (streams.log_metrics_stream, "job_logs"),
        (streams.latest_metrics_stream, "job_logs"),
        (streams.rating_ingest_stream, "rating_lines"),
        (streams.movie_stats_stream, "ratings"),
        (streams.user_features_stream, "ratings"),
        (streams.ranking_quality_stream, "ranking_scores"),
    ],
)
def test_stream_matches_batch_after_late_data_restarts_and_replays(
    spark, odd_tables, tmp_path, query, source
):
    write_table(
        tmp_path,
        "ranking_samples",
        collect_tuples(read_table(spark, odd_tables, "ranking_samples")),
    )
    rows = collect_tuples(read_table(spark, odd_tables, source))
    random.Random(1).shuffle(rows)
    for batch_index in range(3):
        write_table(tmp_path, source, rows[batch_index::3], f"delivery{batch_index}")
        result_df = query(spark, str(tmp_path), str(tmp_path / "live"))
        if batch_index == 1:
            delete_last_commit(tmp_path / "live")
    assert_matches_sql(
        result_df, odd_tables, getattr(streams_sql, query.__name__.upper())
    )


def test_rejected_lines_are_retained_and_deduplicated(spark, tmp_path):
    # The malformed line is synthetic test data.
    for file_name in "ab":
        write_table(
            tmp_path,
            "rating_lines",
            [("file", 2, "1,2,4,9"), ("file", 3, "1,2")],
            file_name,
        )
    lines_df = stream_table(spark, str(tmp_path), "rating_lines", files_per_batch=1)
    result_df = live.stream_parsed_ratings(lines_df, str(tmp_path / "live")).catch_up()
    assert_rows(
        result_df.select("line_no", "label", "rejected_text"),
        [(2, 1, None), (3, None, "1,2")],
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    write_table(tmp_path, "ratings", [(1, 5, 2.0, 1)], "first")
    stats = live.stream_movie_stats(
        stream_table(spark, str(tmp_path), "ratings"), str(tmp_path / "live")
    )
    assert stats.read().isEmpty()
    streaming_query = stats.start("100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        write_table(tmp_path / "staging", "ratings", [(2, 5, 4.0, 0)], "second")
        (tmp_path / "ratings.parquet/second.parquet").hardlink_to(
            tmp_path / "staging/ratings.parquet/second.parquet"
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_rows(stats.catch_up(), [(5, 2, 3.0, 2**0.5)])


def test_upserts_across_snapshots(spark, tmp_path, configure, monkeypatch):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 3)
    table = sinks.UpsertTable(spark, str(tmp_path), ["id"], "id bigint, batch int")
    for batch_id in [0, 1, 2, 3, 3, 4]:
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            batch_id,
        )
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    assert_rows(table.read(before=2), [(0, 0), (1, 1), (2, 1)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {"3", "4"}
