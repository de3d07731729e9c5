"""Queries that run the corpus operators on the tables in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeat.llm import bpe
from recfeat.llm.learned_partitions import nearest_neighbours
from recfeat.llm.lines import dedup_lines
from recfeat.llm.lsh_forest import find_near_duplicates
from recfeat.llm.packing import split_into_pieces, pack
from recfeat.llm.product_quantisation import find_near_duplicate_vectors
from recfeat.llm.tables import read_corpus
from recfeat.llm.toxicity import ToxicityModel, train_toxicity
from recfeat.llm.urls import Rule, filter_urls, label_junk_pages

TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = split_into_pieces(bpe.encode(read_corpus(spark, data_dir, "documents")))
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    return nearest_neighbours(
        read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(
        read_corpus(spark, data_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        (F.length("ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each page using the URL rules, falling back to its host's known junk rate."""
    pages = read_corpus(spark, data_dir, "pages")
    return filter_urls(pages, label_junk_pages(pages), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that have a Jaccard similarity of at least 0.8 with an earlier line in the corpus."""
    return dedup_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), threshold=0.85
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the labelled documents in a data directory, holding out one third for evaluation."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
