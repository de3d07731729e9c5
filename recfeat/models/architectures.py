"""Ranking models that map a batch of encoded samples to the logit of a positive rating.

Inputs are produced by ``SampleEncoder``. An id or genre of 0 denotes a missing value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from recfeat.arrow import Arrays
from recfeat.columns import GENRE_INPUTS
from recfeat.functions.encoding import GENRES
from recfeat.functions.vectors import EMBEDDING_SIZE
from recfeat.models.layers import Layers
from recfeat.models.tensors import (
    Operand,
    Tensor,
    concat,
    cross_entropy,
    dot,
    sigmoid,
    tanh,
)
from recfeat.models.training import Schedule

ID_COLUMNS = ["movie_id", "user_id"]
MAIN_FIELDS = ["movie_id", "movie_genre1", "user_id", "user_genre1"]
GENRE_VOCAB_SIZE = len(GENRES) + 1
# Weight of each step's auxiliary loss (predicting the next liked movie) relative to the main loss.
NEXT_LIKE_WEIGHT = 0.125
TOWER_OFFSET = 0.2


@dataclass
class Fields:
    """A batch of samples with embedding lookups for its categorical columns."""

    layers: Layers
    batch: Arrays
    id_places: dict[str, int]

    def embedding(self, column: str, size: int = EMBEDDING_SIZE) -> Tensor:
        """Look up a column's embedding, using zeros for a missing genre. Size 1 gives a one-hot feature's weight."""
        values = self.batch[column]
        if column in self.id_places:
            return self.layers.embed(
                f"{column}.{size}", values, self.id_places[column], size
            )
        # Genre columns use disjoint ranges of a shared embedding table, so each step needs only one update.
        indices = values + GENRE_VOCAB_SIZE * GENRE_INPUTS.index(column)
        return self.layers.embed(
            f"genres.{size}", indices, GENRE_VOCAB_SIZE * len(GENRE_INPUTS), size
        ) * _is_present(values)

    def embeddings(
        self, columns: Sequence[str], size: int = EMBEDDING_SIZE
    ) -> list[Tensor]:
        """Look up the embedding of each column."""
        return [self.embedding(column, size) for column in columns]

    def movie(self, ids: np.ndarray) -> Tensor:
        """Look up ``ids`` in the ``movie_id`` embedding table, using zeros for a missing id."""
        vocab_size = self.id_places["movie_id"]
        return self.layers.embed(
            f"movie_id.{EMBEDDING_SIZE}", ids, vocab_size, EMBEDDING_SIZE
        ) * _is_present(ids)


def wide_linear(layers: Layers, fields: Fields) -> Tensor:
    """Apply a linear model to the ids, genres, feature-cross bucket and numeric features."""
    categorical_terms = fields.embeddings([*ID_COLUMNS, *GENRE_INPUTS, "cross"], 1)
    return sum(
        categorical_terms,
        layers.dense("output", fields.batch["numbers"], 1, deviation=0.0),
    )


def factorization_machine(layers: Layers, fields: Fields) -> Tensor:
    """Sum linear and factorized pairwise terms over the four main fields and numeric features (Rendle, 2010)."""
    numeric = fields.batch["numbers"]
    factors = fields.embeddings(MAIN_FIELDS)
    for index, values in enumerate(numeric.T):
        indices = np.full(len(values), index)
        factors.append(
            layers.embed("numbers", indices, numeric.shape[1], EMBEDDING_SIZE)
            * values[:, None]
        )
    first_order = sum(
        fields.embeddings(MAIN_FIELDS, 1),
        layers.dense("output", numeric, 1, deviation=0.0),
    )
    return first_order + dot(_pairwise_interaction(factors), 0.5)


def embedding_mlp(layers: Layers, fields: Fields) -> Tensor:
    """Pass both id embeddings, the eight genre embeddings and the numeric features through two 128-unit layers."""
    inputs = concat(
        *fields.embeddings([*ID_COLUMNS, *GENRE_INPUTS]), fields.batch["numbers"]
    )
    return layers.dense("output", layers.hidden("deep", inputs, [128, 128]), 1)


def wide_and_deep(layers: Layers, fields: Fields) -> Tensor:
    """Combine ``embedding_mlp`` with a linear feature cross of movie and last liked movie (Cheng et al., 2016)."""
    return embedding_mlp(layers, fields) + fields.embedding("cross", 1)


def neural_cf(layers: Layers, fields: Fields) -> Tensor:
    """Pass the movie and user embeddings through two 10-unit layers (He et al., 2017)."""
    inputs = concat(*fields.embeddings(ID_COLUMNS))
    return layers.dense("output", layers.hidden("deep", inputs, [10, 10]), 1)


def two_towers(layers: Layers, fields: Fields) -> Tensor:
    """Return the dot product of movie and user towers (two 10-unit layers each), which can be precomputed."""

    def build_tower(column: str) -> Tensor:
        hidden = layers.hidden(f"{column}.tower", fields.embedding(column), [10])
        # Offset the outputs, since the product's gradients vanish if both towers start near zero.
        return layers.dense(f"{column}.top", hidden, 10) + TOWER_OFFSET

    return dot(*map(build_tower, ID_COLUMNS))


def deep_fm(layers: Layers, fields: Fields) -> Tensor:
    """Combine linear terms, dot products of movie and user fields, and two 64-unit layers (Guo et al., 2017)."""
    movie, movie_genre, user, user_genre = fields.embeddings(MAIN_FIELDS)
    products = [
        dot(left, right)
        for left in (movie, movie_genre)
        for right in (user, user_genre)
    ]
    deep = layers.hidden("deep", concat(movie, user, fields.batch["numbers"]), [64, 64])
    return sum(
        fields.embeddings(MAIN_FIELDS, 1),
        layers.dense("output", concat(*products, deep), 1),
    )


def projected_deep_fm(layers: Layers, fields: Fields) -> Tensor:
    """Project the four main fields and numeric features to 64 dimensions each, and model all pairwise interactions."""
    numeric = fields.batch["numbers"]
    inputs = [*fields.embeddings(MAIN_FIELDS), numeric]
    projected = [
        layers.dense(f"projection{index}", field, 64)
        for index, field in enumerate(inputs, 1)
    ]
    deep = layers.hidden("deep", concat(*projected), [32, 16])
    output = layers.dense(
        "output", concat(numeric, _pairwise_interaction(projected), deep), 1
    )
    return sum(fields.embeddings(MAIN_FIELDS, 1), output)


def attention_history(layers: Layers, fields: Fields) -> Tensor:
    """Apply attention pooling to recently liked movies, weighted by relevance to the candidate (Zhou et al., 2018)."""
    candidate = fields.embedding("movie_id")

    def apply_attention(liked: Tensor) -> Tensor:
        attention_input = concat(liked - candidate, liked, candidate, liked * candidate)
        return liked * sigmoid(
            layers.dense(
                "relevance", layers.hidden("attention", attention_input, [32]), 1
            )
        )

    interest = sum(
        apply_attention(fields.movie(movie_ids))
        for movie_ids in fields.batch["history"].T
    )
    return _interest_head(layers, fields, interest)


def interest_evolution(layers: Layers, fields: Fields) -> Tensor:
    """Run two GRU layers over recently liked movies, oldest first (Zhou et al., 2019).

    The first extracts the user's interest, with an auxiliary loss that ranks the next liked movie above a negative
    sample. The second evolves that interest, with updates gated by its relevance to the candidate.
    """
    candidate = fields.embedding("movie_id")
    history = fields.batch["history"]
    interest = evolved = Tensor(np.zeros_like(candidate.value))
    for position in reversed(range(history.shape[1])):
        liked = fields.movie(history[:, position])
        mask = _is_present(history[:, position])
        if "negatives" in fields.batch and position + 1 < history.shape[1]:
            aux_logits = (
                dot(
                    interest,
                    liked - fields.movie(fields.batch["negatives"][:, position]),
                )
                * mask
            )
            layers.extra_losses.append(
                cross_entropy(aux_logits, np.ones(len(history), int)) * NEXT_LIKE_WEIGHT
            )
        interest = _gru_step(layers, "extractor", interest, liked, mask)
        relevance = sigmoid(
            layers.dense(
                "relevance", layers.hidden("attention", interest * candidate, [32]), 1
            )
        )
        evolved = _gru_step(layers, "evolver", evolved, interest, relevance * mask)
    return _interest_head(layers, fields, evolved)


@dataclass(frozen=True)
class Architecture:
    """A model's forward function, inputs, training-only inputs and default training schedule."""

    forward: Callable[[Layers, Fields], Tensor]
    inputs: Sequence[str]
    training_inputs: Sequence[str] = ()
    schedule: Schedule = Schedule(epochs=2, batch_size=128, learning_rate=0.01)
    is_linear: bool = False


# Shallow and id-only models need a higher learning rate.
_LINEAR = {
    "schedule": Schedule(epochs=3, batch_size=64, learning_rate=0.03),
    "is_linear": True,
}
_IDS_ONLY = {"schedule": Schedule(epochs=4, batch_size=64, learning_rate=0.025)}

DEFAULT_ARCHITECTURE = "wide_and_deep"
ARCHITECTURES = {
    "wide_linear": Architecture(
        wide_linear, [*ID_COLUMNS, *GENRE_INPUTS, "numbers", "cross"], **_LINEAR
    ),
    "factorization_machine": Architecture(
        factorization_machine, [*MAIN_FIELDS, "numbers"], **_LINEAR
    ),
    "embedding_mlp": Architecture(
        embedding_mlp, [*ID_COLUMNS, *GENRE_INPUTS, "numbers"]
    ),
    "wide_and_deep": Architecture(
        wide_and_deep, [*ID_COLUMNS, *GENRE_INPUTS, "numbers", "cross"]
    ),
    "neural_cf": Architecture(neural_cf, ID_COLUMNS, **_IDS_ONLY),
    "two_towers": Architecture(two_towers, ID_COLUMNS, **_IDS_ONLY),
    "deep_fm": Architecture(deep_fm, [*MAIN_FIELDS, "numbers"]),
    "projected_deep_fm": Architecture(projected_deep_fm, [*MAIN_FIELDS, "numbers"]),
    "attention_history": Architecture(
        attention_history, [*MAIN_FIELDS, "numbers", "history"]
    ),
    "interest_evolution": Architecture(
        interest_evolution, [*MAIN_FIELDS, "numbers", "history"], ["negatives"]
    ),
}


def _pairwise_interaction(vectors: Sequence[Tensor]) -> Tensor:
    """Sum the element-wise products of all ordered pairs of distinct vectors."""
    total = sum(vectors)
    return total * total - sum(vector * vector for vector in vectors)


def _gru_step(
    layers: Layers, name: str, state: Tensor, inputs: Tensor, update_scale: Operand
) -> Tensor:
    """Run one GRU step with the update gate multiplied by ``update_scale``."""
    gate_input = concat(inputs, state)
    update, reset = (
        sigmoid(layers.dense(f"{name}.{gate}", gate_input, EMBEDDING_SIZE))
        for gate in ("update", "reset")
    )
    candidate_state = tanh(
        layers.dense(f"{name}.proposal", concat(inputs, reset * state), EMBEDDING_SIZE)
    )
    return state + (candidate_state - state) * update * update_scale


def _interest_head(layers: Layers, fields: Fields, interest: Tensor) -> Tensor:
    inputs = concat(interest, *fields.embeddings(MAIN_FIELDS), fields.batch["numbers"])
    return layers.dense("output", layers.hidden("deep", inputs, [128, 64]), 1)


def _is_present(ids: np.ndarray) -> np.ndarray:
    return (ids > 0)[:, None]
