"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the data
folder, whose labelled documents train the toxicity model. All stages but the last return the columns of ``docs``.

Every stage treats null text as empty, reads text of any length without truncation, handles duplicate rows
consistently, and returns an empty result for empty input. Extra columns are preserved regardless of their names,
until packing drops them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeat.llm import bpe
from recfeat.llm.lines import dedup_lines
from recfeat.llm.lsh_forest import find_near_duplicates
from recfeat.llm.packing import split_into_pieces, pack
from recfeat.llm.queries import TOXICITY_THRESHOLD, train_toxicity_model
from recfeat.llm.tables import read_corpus
from recfeat.session import build_session
from recfeat.workspace import materialize, remove_scratch_folders


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with empty text are kept."""
    scored = train_toxicity_model(spark, sf_dir).score(_with_row_struct(docs))
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified text. Documents that were already blank are kept.
    """
    is_modified = F.size("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    deduped = dedup_lines(_with_row_struct(docs, "text")).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    return deduped.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. All rows with a null id are kept."""
    kept_ids = find_near_duplicates(docs).filter("kept").select("doc_id")
    deduped = (
        _with_row_struct(docs)
        .join(kept_ids, "doc_id", "left_semi")
        .select("doc_id", "row")
        .dropDuplicates(["doc_id"])
    )
    return deduped.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents. Each piece gets its token ``ids``, their checksum and its sequence position."""
    return pack(
        split_into_pieces(bpe.encode(docs)).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output in the shared folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline, write the packed pieces to a new folder, and clean up the scratch tables."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.output)
    finally:
        remove_scratch_folders(spark)


def _with_row_struct(docs: DataFrame, *null_fields: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects all input columns from name collisions."""
    row = F.struct("*")
    for name in null_fields:
        row = row.withField(name, F.lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


if __name__ == "__main__":
    main()
