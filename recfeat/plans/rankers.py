"""Ranking models, trained on the ``train`` samples.

Each ``*_model`` query prints its test metrics and returns every ``test`` sample's label and score.
"""

from pyspark.sql import DataFrame, SparkSession

from recfeat.jobs.experiments import (
    check_gradients,
    compare_learning_rates,
    learning_curve,
)
from recfeat.models.ranking import RankerTrainer, report_test_metrics
from recfeat.operators.splits import TEST, TRAIN, filter_by_split
from recfeat.sources.tables import read_table
from recfeat.workspace import checkpoint, new_scratch_folder


def wide_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on crossed, categorical and numeric features."""
    return _score_test_samples(spark, data_dir, "wide_linear")


def factorization_machine_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factorisation machine on pairwise interactions of movie, user, genre and numeric features."""
    return _score_test_samples(spark, data_dir, "factorization_machine")


def embedding_mlp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an MLP on ID embeddings, genre embeddings and numeric features."""
    return _score_test_samples(spark, data_dir, "embedding_mlp")


def deep_fm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a DeepFM model that combines movie-user field interactions with a deep network."""
    return _score_test_samples(spark, data_dir, "deep_fm")


def projected_deep_fm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a DeepFM model that projects all fields, including numeric ones, into a shared interaction space."""
    return _score_test_samples(spark, data_dir, "projected_deep_fm")


def attention_history_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an attention network that weights the user's last five likes by relevance to the candidate."""
    return _score_test_samples(spark, data_dir, "attention_history")


def interest_evolution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent network with negative sampling to model interest evolution over the user's likes."""
    return _score_test_samples(spark, data_dir, "interest_evolution")


def neural_cf_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train neural collaborative filtering on user and movie IDs only, overwriting any model saved in ``output``."""
    return _score_test_samples(
        spark, data_dir, "neural_cf", output or new_scratch_folder(spark, "neural-cf")
    )


def two_tower_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a two-tower model that combines the user and movie tower outputs with a dot product."""
    return _score_test_samples(spark, data_dir, "two_towers")


def learning_rate_experiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the wide-and-deep ranker at three learning rates and compare the test metrics."""
    trials = compare_learning_rates(
        *_read_train_test_samples(spark, data_dir),
        output or new_scratch_folder(spark, "experiments")
    )
    return trials.drop("epochs", "batch_size")


def ranker_gradient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-layer gradient magnitudes during wide-and-deep training, flagging exploding or vanishing gradients."""
    train_df, _ = _read_train_test_samples(spark, data_dir)
    return check_gradients(train_df)


def ranker_learning_curve(
    spark: SparkSession, data_dir: str, epochs: int = 5
) -> DataFrame:
    """Train the wide-and-deep ranker, logging loss, accuracy and both AUCs per epoch; return them with test ROC AUC."""
    return learning_curve(*_read_train_test_samples(spark, data_dir), epochs)


def _read_train_test_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    samples = read_table(spark, data_dir, "ranking_samples")
    return filter_by_split(samples, TRAIN), filter_by_split(samples, TEST)


def _score_test_samples(
    spark: SparkSession, data_dir: str, architecture: str, model_path: str | None = None
) -> DataFrame:
    train_df, test_df = _read_train_test_samples(spark, data_dir)
    model = RankerTrainer(train_df, architecture).fit()
    if model_path:
        model.save(spark, model_path)
    scored_df = checkpoint(model.score(test_df).select("sample_id", "label", "score"))
    report_test_metrics(scored_df)
    return scored_df
