"""Hyperparameter tuning and training diagnostics. Each experiment prepares its examples only once."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat import reporting
from recfeat.functions.draws import DEFAULT_SEED
from recfeat.functions.metrics import classify_gradient
from recfeat.models.architectures import DEFAULT_ARCHITECTURE
from recfeat.models.digits import DigitClassifier, DigitTrainer, format_loss_line
from recfeat.models.ranking import RankerTrainer, format_epoch_line, report_test_metrics
from recfeat.models.training import Quality, Schedule
from recfeat.models.tuning import SearchSpace, suggest_points, random_points
from recfeat.operators.ranking_quality import MODEL, compute_exact_metrics, has_label
from recfeat.operators.trials import TOP_TRIALS
from recfeat.sources.tables import from_records, write_records
from recfeat.workspace import run_concurrently

LEARNING_RATES = (0.001, 0.01, 0.1)
GRADIENT_SCHEMA = "epoch int, weight string, mean_gradient double"
CURVE_SCHEMA = """
    epoch int, train_count bigint, log_loss double, accuracy double, roc_auc double, pr_auc double,
    test_roc_auc double, line string"""
STEP_SCHEMA = (
    "epoch int, step int, image_count int, loss_mse double, loss_ce double, line string"
)
DIGIT_TRIAL_SCHEMA = """
    trial_no int, learning_rate double, epochs int, batch_size int, train_count bigint, validation_count bigint,
    correct_count bigint, accuracy double, rank int"""
RATE_TRIAL_SCHEMA = """
    epochs int, batch_size int, learning_rate double, train_count bigint, test_count bigint, positive_count bigint,
    correct_count bigint, accuracy double, log_loss double, roc_auc double, pr_auc double, is_best boolean"""


@dataclass(frozen=True)
class _Trial:
    point: np.ndarray
    schedule: Schedule
    model: DigitClassifier
    validation: Quality


def tune_digit_classifier(
    train: DataFrame,
    validation: DataFrame,
    output: str,
    bayesian: bool = False,
    trial_count: int = 15,
    parallelism: int = 5,
    search_space: SearchSpace = SearchSpace(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the digit classifier's hyperparameters; write the ranked ``trials`` and the ``best_model`` to ``output``.

    Uses random search by default. With ``bayesian``, only the first round of ``parallelism`` trials is random, and
    each later round is chosen based on all previous results.
    """
    spark = train.sparkSession
    trainer = DigitTrainer(train, validation)
    rng = np.random.default_rng(seed)

    def run_trial(point: np.ndarray) -> _Trial:
        schedule = search_space.schedule(point, seed)
        model = trainer.fit(schedule, log_every=None)
        return _Trial(point, schedule, model, trainer.validate(model))

    trials: list[_Trial] = []
    while remaining := trial_count - len(trials):
        round_size = min(parallelism, remaining) if bayesian else remaining
        if trials:
            observed_points = np.array([trial.point for trial in trials])
            scores = [trial.validation.correct for trial in trials]
            points = suggest_points(observed_points, scores, round_size, rng)
        else:
            points = random_points(round_size, rng)
        trials += run_concurrently(
            spark, *[partial(run_trial, point) for point in points], at_once=parallelism
        )

    ranked = sorted(enumerate(trials, 1), key=lambda item: -item[1].validation.correct)
    records = [
        asdict(trial.schedule)
        | {
            "trial_no": trial_no,
            "train_count": trainer.example_count,
            "validation_count": trial.validation.rows,
            "correct_count": trial.validation.correct,
            "accuracy": trial.validation.accuracy,
            "rank": rank,
        }
        for rank, (trial_no, trial) in enumerate(ranked, 1)
    ]
    _, best_trial = ranked[0]
    best_trial.model.save(spark, f"{output}/best_model")
    trials_df = write_records(spark, records, DIGIT_TRIAL_SCHEMA, f"{output}/trials")
    reporting.show("Best trials", trials_df.orderBy("rank"), TOP_TRIALS)
    return trials_df


def compare_learning_rates(
    train: DataFrame,
    test: DataFrame,
    output: str,
    experiment: str = "learning-rates",
    rates: Sequence[float] = LEARNING_RATES,
    architecture: str = DEFAULT_ARCHITECTURE,
) -> DataFrame:
    """Train a ranker once per learning rate; write the ``trials`` and ``models`` to the ``experiment`` folder.

    The best trial has the highest test accuracy, with ties broken by the smallest learning rate.
    """
    spark = train.sparkSession
    trainer = RankerTrainer(train, architecture)

    def run_trial(rate: float) -> dict:
        schedule = replace(trainer.schedule, learning_rate=rate)
        model = trainer.fit(schedule)
        model.save(spark, f"{output}/{experiment}/models/{rate}")
        metrics = report_test_metrics(model.score(test))
        counts = {
            "train_count": trainer.example_count,
            "test_count": metrics.score_count,
        }
        return asdict(schedule) | asdict(metrics) | counts

    trials = run_concurrently(
        spark, *[partial(run_trial, rate) for rate in sorted(set(rates))]
    )
    best_trial = max(trials, key=lambda trial: trial["correct_count"])
    records = [trial | {"is_best": trial is best_trial} for trial in trials]
    return write_records(
        spark, records, RATE_TRIAL_SCHEMA, f"{output}/{experiment}/trials"
    )


def check_gradients(
    train: DataFrame,
    schedule: Schedule | None = None,
    architecture: str = DEFAULT_ARCHITECTURE,
) -> DataFrame:
    """Train a ranker and measure each weight array's gradient after each epoch, flagging vanishing or exploding ones."""
    trainer = RankerTrainer(train, architecture, schedule=schedule)
    records = [
        {"epoch": epoch.number, "weight": name, "mean_gradient": magnitude}
        for epoch, _ in trainer.epochs()
        for name, magnitude in trainer.gradient_sizes(
            epoch.weights, trainer.schedule.batch_size
        ).items()
    ]
    return from_records(train.sparkSession, records, GRADIENT_SCHEMA).withColumn(
        "alert", classify_gradient()
    )


def learning_curve(
    train: DataFrame,
    test: DataFrame,
    epochs: int,
    architecture: str = DEFAULT_ARCHITECTURE,
) -> DataFrame:
    """Train a ranker once, and return the training metrics, log line and test ROC AUC after each epoch."""
    trainer = RankerTrainer(train, architecture)
    schedule = replace(trainer.schedule, epochs=epochs)
    history = list(trainer.epochs(schedule))
    scores = [
        model.score(test.filter(has_label())).withColumn(MODEL, F.lit(epoch.number))
        for epoch, model in history
    ]
    test_aucs = dict(
        compute_exact_metrics(reduce(DataFrame.union, scores))
        .select(MODEL, "roc_auc")
        .collect()
    )
    records = [
        {
            "epoch": epoch.number + 1,
            "train_count": trainer.example_count,
            "log_loss": epoch.quality.loss,
            "accuracy": epoch.quality.accuracy,
            **dict(zip(("roc_auc", "pr_auc"), epoch.areas)),
            "test_roc_auc": test_aucs.get(epoch.number),
            "line": format_epoch_line(epoch, schedule),
        }
        for epoch, _ in history
    ]
    return from_records(train.sparkSession, records, CURVE_SCHEMA)


def track_digit_losses(
    train: DataFrame, schedule: Schedule, log_every: int
) -> DataFrame:
    """Train the digit classifier, and return the losses of every ``log_every``-th batch before its weight update."""
    records = [
        {
            "epoch": epoch.number,
            "step": step,
            "image_count": batch.rows,
            "loss_mse": batch.squared_error,
            "loss_ce": batch.loss,
            "line": format_loss_line(epoch.number, step, batch),
        }
        for epoch in DigitTrainer(train, schedule=schedule, whole_batches=True).epochs(
            log_every=log_every
        )
        for step, batch in epoch.steps.items()
    ]
    return from_records(train.sparkSession, records, STEP_SCHEMA)
