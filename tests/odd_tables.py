"""Small tables covering the edge cases the jobs must handle. All data, including malformed text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from recfeat.functions.encoding import GENRES
from tests.support import write_table

HOT_USER, HOT_MOVIE, HOT_JOB = 1, 158, 1
USERS = [*range(2, 40), -3, 2**40, 2**63 - 1]
MOVIES = [*range(1, 150), -8, 2**35, 2**63 - 2]
START = datetime(2024, 1, 1)

TITLES = [
    None,
    "",
    "Abc",
    "(1987)",
    "1987)",
    "Plain (1987)",
    " Padded (2001)\t",
    "\u00a0Wide (1999)\u3000",
    "No year here",
    "Span (1990-1995)",
    'A, "quoted" \\ title (1975)',
    "Two\nlines (1980)",
    "Back\r\nslash\\",
    "🎬🎬 (2002)",
    "End (2003🎬",
    "Digits (١٩٨٧)",
    "   ",
    "# hash (1960)",
    '"',
    "lone\rreturn (1970)",
    "Signed (+198)",
]
GENRE_LISTS = [
    None,
    "",
    "|",
    "Drama",
    "drama| Drama",
    "War|War|Crime",
    "Action||Noir|",
    "Crime|Drama|War|Action|IMAX",
]
RATING_LINES = [
    None,
    "",
    "1,2,3.5,4",
    '"1","2","4","5"\r',
    "1,2,,",
    '1,2,"",""',
    "1,2,3.,4",
    "1,2,.5,4",
    " 1,2,3,4",
    "1,2,3",
    "1,2,3,4,5",
    "1,2,3,4\r\r",
    "1,2,3,4\n",
    '""1"",2,3,4',
    '"1,2",3,4',
    "\ufeff1,2,3,4",
    "١,2,3,4",
    "-1,2,3,4",
    f"{'9' * 18},007,99.25,{'9' * 18}",
    f"{'9' * 19},2,3,4",
    "userId,movieId,rating,timestamp",
    "1,2,1e1,4",
]
READINGS = [
    "0.5",
    "0.9",
    "0.91",
    "0.93",
    "1.",
    "1e-1",
    "1e0",
    "-0.2",
    "nan",
    "inf",
    "",
    "0x1",
    ".5",
]
LOG_LINES = [
    "accuracy={};",
    "accuracy={}; accuracy={};",
    "accuracy={}\n; accuracy: {}",
    "val_accuracy: {} Accuracy: {}",
    "9/9 - loss: {} - accuracy: {} - auc: {} - auc_1: {}",
    "accuracy={}; accuracy: {}",
    "précision {}",
    "",
    "Test Loss {}, Test Accuracy 0.8, Test ROC AUC 0.7, Test PR AUC {}",
    "Test Loss {}, Test Accuracy 0.8, Test ROC AUC 0.7, Test PR AUC 0.6\n",
    "epoch:0\t step:100\t loss_mse:{}\t loss_ce:{}\t",
    "epoch:1\t step:0\t loss_mse:{}\t loss_ce:{}\t",
    "epoch:1\t step:200\t loss_mse:{}\t loss_ce:{}\t",
    "epoch:2\t step:0\t loss_mse:{}\t loss_ce:{}\t\n",
]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write edge-case data for every table except the saved network weights."""
    rng = random.Random(0)
    tables = {
        "ratings": _generate_ratings(rng),
        "movies": [
            (key, TITLES[key % len(TITLES)], rng.choice(GENRE_LISTS))
            for key in [*MOVIES[9:], HOT_MOVIE]
        ],
        "rating_lines": [
            (name, n, line)
            for name in "abb"
            for n, line in enumerate(["1,1,1,1", *RATING_LINES], 1)
        ],
        "movie_vectors": [
            (HOT_MOVIE, [1.0] * 10),
            *[(movie_id, generate_vector(rng)) for movie_id in MOVIES[5:]],
        ],
        "user_vectors": [
            (HOT_USER, [0.5] * 10),
            *[(user_id, generate_vector(rng)) for user_id in [*USERS[3:], 999]],
        ],
        "ranking_samples": [
            generate_sample(rng, sample_id) for sample_id in range(300)
        ],
        "ranking_scores": [_generate_ranking_score(rng) for _ in range(1500)]
        + [(0, "one label", START, 0.5)],
        "digit_images": [generate_image(rng, image_id) for image_id in range(120)],
        "digit_scores": [_generate_digit_score(rng) for _ in range(400)],
        "training_jobs": [_generate_job(rng, job_id) for job_id in range(1, 60)],
        "job_logs": _generate_logs(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_table(data_dir, name, rows[part::2], f"part{part}")


def _generate_ratings(rng: random.Random) -> list[tuple]:
    def random_rating(user_id: int) -> tuple:
        movie_id = HOT_MOVIE if rng.random() < 1 / 3 else rng.choice(MOVIES)
        rating = rng.choice([None, -1.0, 10.0, 0.5, 2.0, 3.0, 3.5, 3.5, 4.0, 5.0])
        return (
            user_id,
            movie_id,
            rating,
            None if rng.random() < 0.05 else 10**9 + rng.randint(-200, 200),
        )

    rows = [random_rating(HOT_USER) for _ in range(1500)] + [
        (HOT_USER, 7, 4.0, 10**9)
    ] * 1500
    for user_id in USERS:
        rows += [
            random_rating(user_id)
            for _ in range(rng.choice([1, 2, 3, 20, 100, 101, 102, 140]))
        ]
    stale_like_history = [(50, 1, 5.0, 0)] + [
        (50, 2, 1.0, rated_at) for rated_at in range(1, 104)
    ]
    return rows + rows[::50] + stale_like_history + [(51, 777, None, None)] * 4


def generate_vector(rng: random.Random) -> list[float] | None:
    valid = [rng.gauss(0, 1) for _ in range(10)]
    invalid = [
        None,
        [],
        valid[:9],
        [*valid, 1.0],
        [None, *valid[1:]],
        [*valid[1:], math.nan],
        [math.inf] * 10,
    ]
    return rng.choices(
        [valid, rng.choice(invalid), [0.0] * 10, [1.0] * 10, [2.0] * 10],
        [12, 3, 1, 3, 1],
    )[0]


def generate_sample(rng: random.Random, sample_id: int) -> tuple:
    def pick_movie_id() -> int | None:
        return rng.choice([None, -1, 0, 1, 2, 1000, 1001, 2**32 + 5])

    def pick_genres(count: int) -> list[str | None]:
        return rng.choices(
            [
                None,
                "",
                "0",
                "drama",
                " Drama",
                'Odd, "one"\n',
                GENRES[0],
                GENRES[-1],
                "Drama",
            ],
            k=count,
        )

    def pick_numbers(*values: float) -> list[float | None]:
        return [rng.choice([None, 0 * value, value, 2 * value]) for value in values]

    split = rng.choice(["train", "train", "test", "Other split"])
    user_id = rng.choice([None, -1, 0, 5, 30000, 30001])
    label = rng.choice([0, 0, 1, 1, None, 2]) if sample_id else 1
    return (
        sample_id,
        split,
        pick_movie_id(),
        user_id,
        *pick_numbers(2.5, 10**9),
        label,
        *pick_numbers(995),
        *pick_genres(3),
        *pick_numbers(40, 2.25, 0.5),
        *[pick_movie_id() for _ in range(5)],
        *pick_numbers(20, 990, 4.5, 1.75, 0.25),
        *pick_genres(5),
    )


def _generate_ranking_score(rng: random.Random) -> tuple:
    model = rng.choice(["fine", "fine", "Coarse ", "constant"])
    score = {
        "fine": rng.random(),
        "Coarse ": rng.randint(0, 199) / 199,
        "constant": 0.5,
    }[model]
    edge_case = rng.choice([None, math.nan, 0.0, 1.0, -0.1, 1.1, 0.00125])
    sample_id = 0 if rng.random() < 1 / 3 else rng.randint(0, 320)
    return (
        sample_id,
        model,
        START + timedelta(hours=rng.randint(0, 72)),
        edge_case if rng.random() < 0.15 else score,
    )


def generate_image(rng: random.Random, image_id: int) -> tuple:
    valid = rng.choices([0, 0, 0, 17, 255], k=784)
    invalid = [None, [], valid[:783], [*valid, 9], [300] * 784]
    invalid += [[*prefix, *valid[2:]] for prefix in ([None, 0], [-1, 0], [-1, None])]
    split = rng.choice(["train", "train", "validation", "test", "Train"])
    return (
        image_id,
        split,
        rng.choice([None, -1, 10, *range(10)]),
        rng.choice(invalid) if rng.random() < 0.4 else valid,
    )


def _generate_digit_score(rng: random.Random) -> tuple:
    valid = rng.choices([0.0, 0.1, 0.3, 1.0], k=10)
    invalid = [
        None,
        [],
        valid[:9],
        [*valid, 0.1],
        [None, *valid[1:]],
        [math.nan, *valid[1:]],
    ]
    image_id = 3 if rng.random() < 1 / 3 else rng.randint(0, 130)
    return (
        image_id,
        rng.choice("ab"),
        START,
        rng.choice(invalid) if rng.random() < 0.2 else valid,
    )


def _generate_job(rng: random.Random, job_id: int) -> tuple:
    study_id = rng.choice([None, 1, 1, 2, job_id])
    task = rng.choice(["digits", "ranking"])
    hyperparams = (
        rng.choice([None, 0.01]),
        rng.choice([None, 3]),
        rng.choice([None, 64]),
    )
    return (
        job_id,
        study_id,
        task,
        rng.choice(["Completed", "Completed", "completed", "Failed"]),
        START,
        *hyperparams,
    )


def _generate_logs(rng: random.Random) -> list[tuple]:
    rows = []
    for job_id in [HOT_JOB, *range(12, 70)]:
        for line_no in range(1200 if job_id == HOT_JOB else rng.randint(1, 25)):
            line = (
                rng.choice(LOG_LINES).format(*rng.choices(READINGS, k=4))
                if rng.random() < 0.95
                else None
            )
            rows.append((job_id, line_no, START - timedelta(seconds=line_no), line))
    return rows + rows[::7]
