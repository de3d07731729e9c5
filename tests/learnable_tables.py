"""Small synthetic tables with a learnable signal, mixed with edge-case rows."""

import random
from pathlib import Path

import numpy as np

from recfeat.functions.encoding import GENRES
from tests.odd_tables import (
    GENRE_LISTS,
    TITLES,
    generate_image,
    generate_sample,
    generate_vector,
)
from tests.support import write_table

MOVIES, USERS, TASTES = 300, 400, 8


def write_learnable_tables(output_dir: Path) -> None:
    """Write tables in which ratings depend on movie bias, user bias and the user's genre preference."""
    rng = np.random.default_rng(0)
    edge_case_rng = random.Random(0)
    movie_bias = rng.normal(0, 0.4, MOVIES)
    user_bias = rng.normal(0, 0.6, USERS)

    def make_rating(user: int, movie: int) -> float:
        value = (
            2.5
            + movie_bias[movie]
            + user_bias[user]
            + (user % TASTES == movie % TASTES)
            + rng.normal(0, 0.5)
        )
        return float(np.clip(round(2 * value) / 2, 0.5, 5))

    def make_watch_history(user: int, count: int) -> list[int]:
        preferred_movies = (
            rng.integers(MOVIES // TASTES, size=count) * TASTES + user % TASTES
        )
        return np.where(
            rng.random(count) < 0.6, preferred_movies, rng.integers(MOVIES, size=count)
        ).tolist()

    def make_sample(sample_id: int) -> tuple:
        user = int(rng.integers(USERS // 4))
        movie, *history = make_watch_history(user, 6)
        rating = make_rating(user, movie)
        movie_features = (
            1950 + movie % 50,
            GENRES[movie % TASTES],
            "Drama",
            None,
            movie,
            3 + movie_bias[movie],
            0.8,
        )
        user_features = (
            *history,
            40,
            1975,
            14.0,
            3 + user_bias[user],
            0.7,
            GENRES[user % TASTES],
            *[None] * 4,
        )
        split = "train" if sample_id % 5 else "test"
        return (
            sample_id,
            split,
            movie,
            user,
            rating,
            sample_id,
            int(rating >= 3.5),
            *movie_features,
            *user_features,
        )

    def make_embedding(key: int) -> list[float] | None:
        return (
            (np.eye(10)[key % TASTES] + rng.normal(0, 0.1, 10)).tolist()
            if key % 11
            else generate_vector(edge_case_rng)
        )

    digit_masks = rng.random((10, 784)) < 0.15

    def make_image(image_id: int) -> tuple:
        digit = int(rng.integers(10))
        split = ["train", "train", "train", "validation", "test"][image_id % 5]
        pixel_mask = rng.random(784) < np.where(digit_masks[digit], 0.6, 0.08)
        return (
            image_id,
            split,
            digit,
            (pixel_mask * rng.integers(128, 256, 784)).tolist(),
        )

    ratings = [
        (
            2**33 + user,
            movie,
            make_rating(user, movie) if step % 29 else None,
            step * 1000 + user if step % 31 else None,
        )
        for user in range(USERS)
        for step, movie in enumerate(
            make_watch_history(user, 2500 if user == 0 else 2 if user < 10 else 40)
        )
    ]
    catalog = [
        (movie, f"Movie ({1950 + movie % 50})", f"{GENRES[movie % TASTES]}|Drama")
        for movie in range(MOVIES)
    ]
    tables = {
        "ratings": ratings + ratings[::100],
        "movies": catalog[20:]
        + [
            (movie, edge_case_rng.choice(TITLES), edge_case_rng.choice(GENRE_LISTS))
            for movie in range(15)
        ],
        "movie_vectors": [(movie, make_embedding(movie)) for movie in range(5, MOVIES)],
        "user_vectors": [
            (2**33 + user, make_embedding(user)) for user in range(15, USERS)
        ],
        "ranking_samples": [generate_sample(edge_case_rng, i) for i in range(80)]
        + list(map(make_sample, range(80, 4000))),
        "digit_images": [generate_image(edge_case_rng, i) for i in range(30)]
        + list(map(make_image, range(30, 1000))),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
