"""Tests for reading compressed input files."""

from recfeat.sources.csv_files import read_movies, read_ratings, write_csv
from recfeat.sources.tables import read_table
from tests.support import assert_rows, collect_tuples


def test_gzipped_csv_round_trips(spark, odd_tables, tmp_path):
    for name, reader in ("ratings", read_ratings), ("movies", read_movies):
        df = read_table(spark, odd_tables, name)
        write_csv(df, f"{tmp_path}/{name}", compression="gzip")
        assert list(tmp_path.glob(f"{name}/*.csv.gz"))
        assert_rows(reader(spark, f"{tmp_path}/{name}"), collect_tuples(df))
