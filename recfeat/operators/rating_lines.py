"""Parse raw lines from incoming rating files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.functions.text import anchor_pattern

LINE_KEY = ["file_name", "line_no"]
HEADER_LINE_NO = 1
# Data type and validation regex for each field. Eighteen digits always fit in a 64-bit integer.
FIELDS = {
    "user_id": ("bigint", "[0-9]{1,18}"),
    "movie_id": ("bigint", "[0-9]{1,18}"),
    "rating": ("double", r"(?:[0-9]+(?:\.[0-9]+)?)?"),
    "rated_at": ("bigint", "[0-9]{0,18}"),
}
ACCEPTED_LINE = anchor_pattern(
    ",".join(f'(?:{pattern}|"{pattern}")' for _, pattern in FIELDS.values()) + r"\r?"
)


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines into typed columns without deduplicating. Supports streaming DataFrames.

    An ``accepted`` line yields four values, with empty fields as null. An invalid line yields null values
    and keeps its raw text in ``rejected_text``.
    """
    accepted = F.col("accepted")
    values = [
        F.get("fields", i).try_cast(dtype).alias(name)
        for i, (name, (dtype, _)) in enumerate(FIELDS.items())
    ]
    return (
        lines_df.filter(F.col("line_no") != HEADER_LINE_NO)
        .withColumn(
            "accepted", F.coalesce(F.col("line").rlike(ACCEPTED_LINE), F.lit(False))
        )
        .withColumn(
            "fields", F.when(accepted, F.split(F.translate("line", '"\r', ""), ","))
        )
        .select(
            *LINE_KEY,
            accepted,
            *values,
            F.when(~accepted, F.col("line")).alias("rejected_text"),
        )
    )
