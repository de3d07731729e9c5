"""A toxicity classifier with counterfactual regularisation, so that identity terms alone are not flagged as toxic.

The model is a logistic regression on a text's unique words and their stems. Its weights are non-negative, so adding
harmless text cannot lower a score. In labelled sentences that contain an identity term, the term is swapped for each
other term in its group and for a neutral word, and the squared change in log-odds is added to the loss
(counterfactual logit pairing, Garg et al. 2019).
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.llm.slabs import split_batches_by_bytes
from recfeat.llm.tables import empty_if_null
from recfeat.operators.ordering import bounded_sample
from recfeat.workspace import Scratch, repartition_small_scan, get_task_slots

# Identity terms, grouped so that terms in the same group can be substituted for each other.
IDENTITY_TERMS = (
    (
        "asexual",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
    ),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
# Swaps within a group only equalise the terms' weights; swapping in this word pushes them towards zero.
NEUTRAL_TERM = "some"

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"[.!?\n]+")
STEM_LENGTHS = range(4, 8)
WORD_CACHE_SIZE = 1 << 16
# Feature selection thresholds: the toxic-to-clean document frequency ratio and the log-likelihood ratio.
MIN_LIFT = 2.0
MIN_EVIDENCE = 3.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``sample_rows`` (half per label) and ``max_features`` cap the data collected to the driver."""

    sample_rows: int = 20_000
    max_features: int = 20_000
    counterfactual_weight: float = 2.0
    sparsity: float = 20.0
    ridge: float = 0.02
    steps: int = 300
    learning_rate: float = 0.2
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with weights for word and stem features. Stem features end in a hyphen."""

    weights: Mapping[str, float]
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column from 0 to 1 that depends only on the full ``text``.

        Null and empty texts get the lowest score, and identical texts get identical scores. Empty input returns an
        empty result.
        """
        weights = dict(self.weights)
        prefix_length = STEM_LENGTHS[0]
        # Prefilter by prefix, since most words do not share one with any feature.
        feature_prefixes = {feature[:prefix_length] for feature in weights}

        def sum_weights(text: str) -> float:
            words = [
                word
                for word in _unique_words(text)
                if word[:prefix_length] in feature_prefixes
            ]
            return math.fsum(
                weights.get(feature, 0.0)
                for word in words
                for feature in _word_features(word)
            )

        @F.arrow_udf("double")
        def sum_weights_udf(texts: pa.Array) -> pa.Array:
            return pa.array([sum_weights(text.as_py()) for text in texts], pa.float64())

        return repartition_small_scan(docs).withColumn(
            "score",
            1 / (1 + F.exp(-self.bias - sum_weights_udf(empty_if_null("text")))),
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Class weights are balanced. Null ids, other label values and extra columns are ignored, and null text is treated
    as empty. Repeated ids and texts are deduplicated, and count as toxic if any of their rows is labelled toxic.
    If either class has no examples, the returned model scores every text 0.5.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        sampled_labels = F.broadcast(_sample_labels(labels, config.sample_rows))
        labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        texts = labelled.groupBy(empty_if_null("text").alias("text")).agg(
            F.max("toxic").alias("toxic")
        )
        sample = scratch.table(
            texts.repartition(get_task_slots(spark)), "labelled-texts"
        )
        clean_count, toxic_count = sample.agg(
            *[F.count_if(F.col("toxic") == label) for label in (0, 1)]
        ).first()
        if not clean_count or not toxic_count:
            return ToxicityModel({}, 0.0)
        feature_scores = _select_features(
            sample, clean_count, toxic_count, config.max_features
        )
        design_matrix = _build_design_matrix(
            sample, list(feature_scores), config.identity_terms
        ).toArrow()
    *weights, bias = _fit(
        design_matrix,
        np.array(list(feature_scores.values())),
        clean_count / toxic_count,
        config,
    ).tolist()
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(feature_scores, weights)
            if weight > 0
        },
        bias,
    )


def _unique_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def _word_features(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}-" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = dict(doc_labels.groupBy("toxic").count().collect())
    clean, toxic = (
        bounded_sample(
            doc_labels.filter(F.col("toxic") == label),
            "doc_id",
            limit // 2,
            counts.get(label, 0),
        )
        for label in (0, 1)
    )
    return clean.union(toxic)


def _select_features(
    sample: DataFrame, clean_count: int, toxic_count: int, limit: int
) -> dict[str, float]:
    """Return the features most strongly associated with toxic texts, mapped to their log-likelihood ratios."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_word_features = lru_cache(WORD_CACHE_SIZE)(_word_features)
        for chunk in split_batches_by_bytes(batches, "text"):
            doc_freqs = Counter(), Counter()
            for text, label in zip(
                chunk["text"].to_pylist(), chunk["toxic"].to_pylist()
            ):
                doc_freqs[label].update(
                    set().union(*map(cached_word_features, _unique_words(text)))
                )
            for label, counts in enumerate(doc_freqs):
                if counts:
                    labels = [label] * len(counts)
                    yield pa.record_batch(
                        {
                            "feature": list(counts),
                            "n": list(counts.values()),
                            "label": labels,
                        }
                    )

    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    overall_rate = (toxic_freq + clean_freq) / (toxic_count + clean_count)
    toxic_llr, clean_llr = (
        F.coalesce(doc_freq * F.log(doc_freq / count / overall_rate), F.lit(0.0))
        for doc_freq, count in ((toxic_freq, toxic_count), (clean_freq, clean_count))
    )
    return dict(
        sample.mapInArrow(count_features, "feature string, n bigint, label bigint")
        .groupBy("feature")
        .agg(F.expr("sum(n * label) AS toxic"), F.expr("sum(n * (1 - label)) AS clean"))
        .filter(
            (toxic_freq > 1)
            & (toxic_freq / toxic_count >= MIN_LIFT * clean_freq / clean_count)
        )
        .select("feature", (toxic_llr + clean_llr).alias("evidence"))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .take(limit)
    )


def _build_design_matrix(
    sample: DataFrame, features: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Build distinct sparse rows with counts: labelled texts, plus counterfactual feature deltas with a null label."""
    feature_index = {feature: index for index, feature in enumerate(features)}
    substitutes = {
        term: {*group, NEUTRAL_TERM} - {term}
        for group in identity_terms
        for term in group
    }
    schema = pa.schema(
        {
            "label": pa.int32(),
            "indexes": pa.list_(pa.int32()),
            "values": pa.list_(pa.int32()),
        }
    )

    def build_row(
        label: int | None, words: Iterable[str], subtracted_words: Iterable[str] = ()
    ) -> dict:
        values = Counter(
            feature_index[feature]
            for word in words
            for feature in _word_features(word)
            if feature in feature_index
        )
        values.subtract(
            feature_index[feature]
            for word in subtracted_words
            for feature in _word_features(word)
            if feature in feature_index
        )
        indexes = sorted(index for index, value in values.items() if value)
        return {
            "label": label,
            "indexes": indexes,
            "values": [values[index] for index in indexes],
        }

    def generate_rows(text: str, label: int) -> Iterator[dict]:
        words = _unique_words(text)
        yield build_row(label, words)
        for sentence in (
            []
            if words.isdisjoint(substitutes)
            else map(_unique_words, SENTENCE_END.split(text))
        ):
            for term in sentence.intersection(substitutes):
                for substitute in substitutes[term]:
                    counterfactual = sentence - {term} | {substitute}
                    yield build_row(
                        None,
                        sentence - counterfactual,
                        subtracted_words=counterfactual - sentence,
                    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, "text"):
            examples = zip(chunk["text"].to_pylist(), chunk["toxic"].to_pylist())
            yield pa.RecordBatch.from_pylist(
                [row for text, label in examples for row in generate_rows(text, label)],
                schema,
            )

    rows = sample.mapInArrow(
        encode_batches, "label int, indexes array<int>, values array<int>"
    )
    return rows.groupBy(*rows.columns).count().orderBy(*rows.columns)


def _fit(
    design_matrix: pa.Table,
    feature_scores: np.ndarray,
    toxic_weight: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit with projected Adam and return the weights, then the bias. Lower-scoring features get a larger L1 penalty."""
    index_lists = design_matrix["indexes"].combine_chunks()
    row_idx = pc.list_parent_indices(index_lists).to_numpy()
    feature_idx = index_lists.flatten().to_numpy()
    values = pc.list_flatten(design_matrix["values"]).to_numpy()
    labels = design_matrix["label"].fill_null(-1).to_numpy()
    counts = design_matrix["count"].to_numpy()
    sample_weights = counts * np.select([labels == 1, labels == 0], [toxic_weight, 1.0])
    counterfactual_weights = counts * (labels < 0) * config.counterfactual_weight

    parameters = np.zeros(len(feature_scores) + 1)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(config.steps):
        weights, bias = parameters[:-1], parameters[-1]
        weighted_sums = np.bincount(
            row_idx, values * weights[feature_idx], len(design_matrix)
        )
        errors = sample_weights * (
            (1 + np.tanh((weighted_sums + bias) / 2)) / 2 - labels
        )
        weight_gradient = np.bincount(
            feature_idx,
            values * (errors + counterfactual_weights * weighted_sums)[row_idx],
            len(weights),
        )
        gradient = np.r_[
            weight_gradient
            + config.sparsity / feature_scores**2
            + config.ridge * weights,
            errors.sum(),
        ]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            config.learning_rate
            * (1 - step / config.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters
