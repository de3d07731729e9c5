"""Test helpers for inspecting physical plans and shuffled data."""

from pyspark.sql import DataFrame, SparkSession


def make_dense_ratings(
    spark: SparkSession, num_users: int, num_movies: int
) -> DataFrame:
    """Generate a rating for every user-movie pair, with pseudorandom timestamps and about two-thirds positive."""
    return spark.range(num_users * num_movies).selectExpr(
        f"id div {num_movies} AS user_id",
        f"id % {num_movies} AS movie_id",
        "if(pmod(hash(id), 3) = 0, 1D, 5D) AS rating",
        "xxhash64(id) AS rated_at",
    )


def spy_on_grouped_row_counts(monkeypatch, module) -> list[int]:
    """Patch ``module.numbered_groups`` and return a list that records the input row count of each call."""
    row_counts, original = [], module.numbered_groups

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, "numbered_groups", record_row_count)
    return row_counts


def get_operators_from_scan(df: DataFrame) -> list[str]:
    """Return the exchange, sort, join and window operators on the plan's leftmost branch, in execution order."""
    node, operators = df._jdf.queryExecution().executedPlan().executedPlan(), []
    while node.children().nonEmpty():
        operators += [
            kind
            for kind in ("Exchange", "Sort", "Join", "Window")
            if node.nodeName().endswith(kind)
        ]
        node = node.children().head()
    return operators[::-1]


def get_shuffle_schemas(df: DataFrame) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle on the plan's leftmost branch, in execution order."""
    node, schemas = df._jdf.queryExecution().executedPlan().executedPlan(), []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            schemas.append(
                {
                    field.name(): field.dataType().simpleString()
                    for field in node.schema().fields()
                }
            )
        node = node.children().head()
    return schemas[::-1]
