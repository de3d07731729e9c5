"""Licence detection in pure Spark SQL, by TF-IDF cosine similarity to templates with directory-based fallback.

Candidate passages are converted to sparse unigram and bigram vectors and joined to the templates on term. Terms used
by fewer licences get a higher IDF, so that "lesser" or "version 3" distinguishes otherwise similar texts. A file that
declares no licence inherits from the licence file in its nearest enclosing directory.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeat.functions.draws import fingerprint
from recfeat.functions.hints import bind_once
from recfeat.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from recfeat.operators.joins import join_lookup_tables
from recfeat.sources.tables import from_records
from recfeat.workspace import Scratch, materialize, get_shuffle_parallelism

LICENSE_FILE = (
    r"(?i)(?:^|[/\\])(?:(?:un)?licen[sc]e|copying|copyright)(?:[-._][^/\\]*)?$"
)
# Matches a file's leading comments: complete block comments and lines that start with a comment marker.
HEADER = r"\A(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:#|//|--|;|%)[^\n]*+))++"
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_BREAK = r"\n|(?<=[.!?])\s++(?=\p{Lu})"
SIMILARITY_DIGITS = 6


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.6,
) -> DataFrame:
    """Detect the licence of each (``doc_id``, ``path``, ``text``) row. ``templates`` holds (licence, text) pairs.

    Passages take precedence in this order: the full text of a licence file or the header of any other file, its
    paragraphs, then every sentence in the file. The first kind to reach the cosine similarity ``threshold`` is used.
    Returns one row per input row with ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` (``own``,
    ``inherited`` or null for no licence) and ``license_path``, the file that declares the licence. Licence files that
    match no template are ignored for inheritance. A passage is pruned before scoring only if it shares too few terms
    with the templates to reach the threshold.

    Ties are broken by licence, then path, in ascending order. A file with null or empty text declares no licence but
    can inherit one, and a null path takes no part in inheritance. Long texts are never truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    file_key = fingerprint(F.struct("doc_id", "path", F.isnull("path"), "text"))
    keyed_files = files.select("doc_id", "path", "text", file_key.alias("file"))
    with Scratch(files.sparkSession) as scratch:
        template_terms = _template_term_frequencies(templates, scratch)
        vocabulary = [
            row.term for row in template_terms.select("term").distinct().collect()
        ]
        passages = scratch.table(
            _extract_candidate_passages(keyed_files, vocabulary, threshold), "passages"
        )
        # Partition by passage, the key of later aggregations and joins, to avoid shuffling terms and dot products.
        distinct_passages = (
            passages.select("passage", "text")
            .distinct()
            .repartition(get_shuffle_parallelism(scratch.spark), "passage")
        )
        matches = scratch.table(
            _best_templates(distinct_passages, templates, template_terms), "matches"
        )
        file_matches = join_lookup_tables(
            passages.drop("text"),
            "passage",
            matches.filter(F.col("similarity") >= threshold),
            how="inner",
        )
        declared = materialize(
            file_matches.groupBy("file", "path").agg(_best_match("kind").alias("own")),
            "stated-licenses",
        )

        license_files = declared.filter(F.col("path").rlike(LICENSE_FILE))
        dir_licenses = license_files.select(
            "path",
            "own.license",
            "own.similarity",
            _directory_parts().alias("ancestor"),
        )
        directories = (
            keyed_files.filter("path IS NOT NULL")
            .select(_directory_parts().alias("directory"))
            .distinct()
        )
        inherited = materialize(
            _resolve_inherited_licenses(directories, dir_licenses), "inherited-licenses"
        )

    with_directory = keyed_files.select(
        "doc_id", "path", "file", _directory_parts().alias("directory")
    )
    with_declared = with_directory.join(declared.drop("path"), "file", "left")
    resolved_license = F.coalesce("own", "inherited")
    return join_lookup_tables(
        with_declared, "directory", inherited, keys_from=with_directory
    ).select(
        "doc_id",
        "path",
        resolved_license["license"].alias("license"),
        resolved_license["similarity"].alias("similarity"),
        F.when(F.col("own").isNotNull(), "own")
        .when(resolved_license.isNotNull(), "inherited")
        .alias("origin"),
        resolved_license["path"].alias("license_path"),
    )


def _best_match(*priority_cols: str) -> Column:
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        *priority_cols,
        -F.col("similarity"),
        "license",
        "path"
    )
    return F.min_by(F.struct("license", "similarity", "path"), sort_key)


def _extract_candidate_passages(
    files: DataFrame, vocabulary: list[str], threshold: float
) -> DataFrame:
    """Extract passages that could reach the threshold, with their ``kind``, ``text`` and ``passage`` fingerprint."""
    text = F.col("text")
    notice = F.when(F.col("path").rlike(LICENSE_FILE), text).otherwise(
        F.regexp_extract(text, HEADER, 0)
    )
    passages_by_kind = F.array(
        F.array(notice), F.split(notice, PARAGRAPH_BREAK), F.split(text, SENTENCE_BREAK)
    )
    return (
        files.select(
            "file", "path", F.posexplode(passages_by_kind).alias("kind", "texts")
        )
        .select("file", "path", "kind", F.explode("texts").alias("text"))
        .filter(_highest_cosine(vocabulary) >= threshold - 10**-SIMILARITY_DIGITS)
        .withColumn("passage", fingerprint("text"))
    )


def _highest_cosine(vocabulary: list[str]) -> Column:
    """Return an upper bound on the similarity of ``text`` to any template, or null if no term is in ``vocabulary``.

    Cosine similarity cannot exceed the ratio of a vector's in-vocabulary norm to its full norm. Out-of-vocabulary
    terms have the maximum IDF and a count of at least one. In-vocabulary terms have at most that IDF, and their norm
    is largest when their counts are equal.
    """

    def compute_upper_bound(terms: Column) -> Column:
        def compute_norm_ratio(known: Column) -> Column:
            distinct_count = F.size(F.array_distinct(known))
            vocab_norm_sq = (
                distinct_count * (1 + F.log(F.size(known) / distinct_count)) ** 2
            )
            oov_norm_sq = F.size(F.array_distinct(terms)) - distinct_count
            return F.when(
                F.size(known) > 0, F.sqrt(vocab_norm_sq / (vocab_norm_sq + oov_norm_sq))
            )

        return bind_once(
            F.filter(terms, lambda term: term.isin(vocabulary)), compute_norm_ratio
        )

    return bind_once(_extract_terms(), compute_upper_bound)


def _extract_terms() -> Column:
    """Extract the unigrams (words and version numbers) and bigrams of ``text``."""

    def add_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.zip_with(
            words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
        )
        return F.concat(words, F.array_compact(bigrams))

    normalized_text = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    return bind_once(
        F.regexp_extract_all(normalized_text, F.lit(r"\p{L}++|\d++(?:\.\d++)?"), 0),
        add_bigrams,
    )


def _term_frequencies(texts: DataFrame, *key: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` per key."""
    occurrences = texts.select(*key, F.explode(_extract_terms()).alias("term"))
    return occurrences.groupBy(*key, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _template_term_frequencies(
    templates: Sequence[tuple[str, str]], scratch: Scratch
) -> DataFrame:
    """Compute the term frequencies of each ``template``, keeping its ``license``."""
    records = [
        {"template": index, "license": name, "text": text}
        for index, (name, text) in enumerate(templates)
    ]
    templates_df = from_records(
        scratch.spark, records, "template bigint, license string, text string"
    )
    return scratch.table(
        _term_frequencies(templates_df, "template", "license"), "template-terms"
    )


def _best_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], known: DataFrame
) -> DataFrame:
    """Find the ``license`` of the most similar template for each distinct passage. Only templates are broadcast."""
    # Out-of-vocabulary terms get the same IDF as a term used by a single licence.
    max_idf = 1 + log(len({name for name, _ in templates}))
    idf = F.broadcast(
        known.groupBy("term").agg(
            (max_idf - F.log(F.count_distinct("license"))).alias("idf")
        )
    )
    weight = (F.col("tf") * F.coalesce("idf", F.lit(max_idf))).alias("weight")
    norm = F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")

    template_weights = known.join(idf, "term").select(
        "term", "template", "license", weight
    )
    with_norms = template_weights.join(
        template_weights.groupBy("template").agg(norm), "template"
    )
    postings = with_norms.selectExpr(
        "term", "template", "license", "weight / norm AS unit"
    )
    vectors = (
        _term_frequencies(passages, "passage")
        .join(idf, "term", "left")
        .select("passage", "term", weight)
    )
    return (
        vectors.join(F.broadcast(postings), "term")
        .groupBy("passage", "template", "license")
        .agg(F.round(F.sum(F.col("weight") * F.col("unit")), 9).alias("product"))
        .groupBy("passage")
        .agg(
            F.expr("min_by(license, struct(-product, license)) AS license"),
            F.max("product").alias("product"),
        )
        .join(vectors.groupBy("passage").agg(norm), "passage")
        .select(
            "passage",
            "license",
            F.round(F.col("product") / F.col("norm"), SIMILARITY_DIGITS).alias(
                "similarity"
            ),
        )
    )


def _directory_parts() -> Column:
    """Return the directory components of ``path``, excluding the file name."""
    parts = F.split("path", r"[/\\]")
    return F.filter(
        F.slice(parts, 1, F.size(parts) - 1), lambda part: ~part.isin("", ".")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, dir_licenses: DataFrame
) -> DataFrame:
    """Resolve the ``inherited`` licence of each ``directory`` from the nearest licence file in it or its ancestors."""
    depths = F.explode(F.sequence(F.lit(0), F.size("directory"))).alias("depth")
    ancestors = directories.select("directory", depths).withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    ancestor_licenses = dir_licenses.groupBy("ancestor").agg(
        _best_match().alias("grant")
    )
    candidates = join_lookup_tables(
        ancestors, "ancestor", ancestor_licenses, how="inner"
    )
    return candidates.groupBy("directory").agg(
        F.max_by("grant", "depth").alias("inherited")
    )
