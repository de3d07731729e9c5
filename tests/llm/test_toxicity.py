"""Tests for toxicity scoring on held-out documents and neutral identity mentions. All sentences here are synthetic."""

import random
import zlib

from recfeat.llm import queries
from recfeat.llm.tables import read_corpus
from recfeat.llm.toxicity import TrainingConfig, train_toxicity
from tests.llm.support import DOCS_SCHEMA, make_df, sample_rows, words
from tests.support import assert_rows, roc_auc, get_sample_data_dir, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_biased_examples(spark):
    """Build documents and labels where two identity terms appear only in toxic sentences, often with a rare insult."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(300):
        is_toxic = doc_id % 4 == 0
        descriptor = rng.choice(
            ["gay", "muslim", "new"] if is_toxic else ["tall", "new"]
        )
        noun = rng.choice(
            ["blockhead", "dunce", f"{doc_id}fool"] if is_toxic else ["baker", "friend"]
        )
        texts.append(
            (
                doc_id,
                f"The {descriptor} neighbour is a {noun}. {' '.join(words(rng, 8))}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    texts += [texts[0], (None, "nobody"), (300, None), (301, ""), (302, "unlabelled")]
    labels += [labels[0], (None, 1), (300, 0), (301, None), (302, 7), (999, 1)]
    return make_df(spark, texts, DOCS_SCHEMA, clashing="toxic score"), make_df(
        spark, labels, LABELS_SCHEMA, clashing="text"
    )


def test_counterfactuals_remove_false_positives_on_neutral_mentions(spark):
    neutral = ["The gay neighbour is a baker.", "My friend is gay and Muslim."]
    abusive = [
        "The tall neighbour is a BLOCKHEAD!",
        "Fine words. " * 100_000 + "You dunces.",
    ]
    rows = list(enumerate([*neutral, *abusive, None, "", "The neighbour is a baker."]))
    docs = make_df(spark, [*rows, rows[0]], DOCS_SCHEMA, clashing="score")
    baseline, debiased = (
        dict(
            collect_tuples(
                train_toxicity(*make_biased_examples(spark), config)
                .score(docs)
                .select("doc_id", "score")
            )
        )
        for config in (TrainingConfig(counterfactual_weight=0), TrainingConfig())
    )
    assert min(baseline[0], baseline[1]) >= 0.7
    assert max(debiased[0], debiased[1]) < 1.1 * debiased[6] < 0.35
    assert min(debiased[2], debiased[3]) >= 0.7
    assert debiased[4] == debiased[5] == min(debiased.values())


def test_scores_are_neutral_without_examples_of_both_classes(spark):
    docs, labels = make_biased_examples(spark)
    for label_subset in labels.limit(0), labels.filter("toxic = 1"):
        assert_rows(
            train_toxicity(docs, label_subset).score(docs).select("score").distinct(),
            [(0.5,)],
        )
    assert train_toxicity(docs.limit(0), labels).score(docs.limit(0)).isEmpty()


def test_held_out_scores_meet_quality_thresholds(spark):
    labels = dict(sample_rows("sf0.01", "labels", "doc_id", "toxic"))
    rows = collect_tuples(queries.toxicity_scores(spark, get_sample_data_dir("sf0.01")))
    assert_rows([row[:1] for row in rows], sample_rows("sf0.01", "documents", "doc_id"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )
    eval_rows = [
        (labels[doc_id], *outputs)
        for doc_id, held_out, *outputs in rows
        if held_out and doc_id in labels
    ]
    y_true, y_score, y_pred = zip(*eval_rows)
    true_positives = sum(label and predicted for label, _, predicted in eval_rows)
    assert (
        roc_auc(y_true, y_score) > 0.85
        and true_positives >= 0.6 * sum(y_true)
        and true_positives >= 0.9 * sum(y_pred)
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, data_dir)
