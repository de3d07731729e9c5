"""Readers and writers for CSV files with a header row: ratings, movies and labelled samples."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from recfeat.columns import GENRE_INPUTS, MODEL_INPUTS
from recfeat.functions.text import format_two_decimals
from recfeat.sources.tables import SCHEMAS

RATINGS_FILE = "ratings.csv"
MOVIES_FILE = "movies.csv"
# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty field as null unless nullValue is overridden. These noncharacters never occur in text.
SENTINEL_TEXT = "\ufffe\uffff"
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
MAX_ROWS_PER_FILE = 1_000_000
ROUNDED_SAMPLE_COLUMNS = [
    "movie_avg_rating",
    "movie_rating_stddev",
    "user_release_year_stddev",
    "user_avg_rating",
    "user_rating_stddev",
]
MISSING_SAMPLE_VALUE = "0"


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, **options: object
) -> None:
    """Write CSV to ``path`` in overwrite mode. Use ``single_file`` only for data small enough for one task."""
    writer = (
        df.repartition(1).write
        if single_file
        else df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    )
    writer.options(**DIALECT | options).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read a CSV file or folder, matching columns to ``schema`` by position."""
    return spark.read.schema(schema).options(**DIALECT | options).csv(path)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the ratings CSV. Unparseable values become null, and rows missing either id are dropped."""
    return read_csv(spark, path, SCHEMAS["ratings"]).dropna(
        subset=["user_id", "movie_id"]
    )


def read_movies(
    spark: SparkSession, path: str, empty_as_null: bool = False
) -> DataFrame:
    """Read the movies CSV. Quoted fields may span lines; empty strings are kept unless ``empty_as_null`` is set."""
    options = {"multiLine": True, "nullValue": "" if empty_as_null else SENTINEL_TEXT}
    return read_csv(spark, path, SCHEMAS["movies"], **options).dropna(
        subset=["movie_id"]
    )


def write_samples(
    samples: DataFrame, path: str, single_file: bool = False, camel_case: bool = False
) -> None:
    """Write labelled samples, formatting rating means and all standard deviations to two decimal places.

    With ``camel_case``, headers follow the naming of the ratings files: ``userId``, ``timestamp`` and so on.
    """
    rounded_df = samples.withColumns(
        {
            name: format_two_decimals(name, grouped=False)
            for name in ROUNDED_SAMPLE_COLUMNS
        }
    )
    write_csv(
        (
            rounded_df.toDF(*map(_column_to_header, samples.columns))
            if camel_case
            else rounded_df
        ),
        path,
        single_file,
    )


def read_samples(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read all sample files in a folder, dropping malformed rows (wrong field count or unparseable numbers).

    Column names come from the header, in snake or camel case, and types from the declared schema. If no field
    contains a line break, disable ``multi_line`` so that large files can be split across tasks.
    """
    column_types = {
        field.name: field.dataType
        for field in StructType.fromDDL(SCHEMAS["ranking_samples"])
    }
    headers = spark.read.options(**DIALECT).csv(path).columns
    names = [_header_to_column(header) for header in headers]
    schema = StructType(
        [
            StructField(header, column_types.get(name, StringType()))
            for header, name in zip(headers, names)
        ]
    )
    samples = read_csv(
        spark,
        path,
        schema,
        multiLine=multi_line,
        mode="DROPMALFORMED",
        enforceSchema=False,
    )
    # With plain aliases, constraint propagation would infer the filter below for every mix of old and new names.
    renamed_df = samples.toDF(*names).selectExpr("inline(array(struct(*)))")
    # Spark validates only the columns a query reads. Dropping all-null rows reads them all, preventing column pruning.
    return renamed_df.dropna(how="all")


def load_sample_folders(spark: SparkSession, root: str) -> DataFrame:
    """Load sample ids, splits, labels and model inputs from ``split=<name>`` partitions, filling nulls.

    Empty fields and a literal 0 are treated as missing, and become 0 or an empty string depending on the column.
    """
    samples = read_samples(spark, root).select(
        "sample_id", "split", "label", *MODEL_INPUTS
    )
    return (
        samples.fillna(0)
        .fillna("")
        .replace(MISSING_SAMPLE_VALUE, "", subset=GENRE_INPUTS)
    )


def _column_to_header(name: str) -> str:
    return (
        "timestamp"
        if name == "rated_at"
        else re.sub("_(.)", lambda match: match[1].upper(), name)
    )


def _header_to_column(header: str) -> str:
    return (
        "rated_at"
        if header == "timestamp"
        else re.sub("(?<=[a-z])(?=[A-Z])", "_", header).lower()
    )
