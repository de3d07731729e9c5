"""Tests for the digit classifier's inference batch size."""

import numpy as np

from recfeat.models import digits
from recfeat.models.tensors import Tensor


def test_images_are_scored_in_bounded_batches(spark, monkeypatch):
    def flag_oversized_batch(layers, batch):
        batch_size = len(batch["pixels"])
        return Tensor(np.eye(10)[np.full(batch_size, int(batch_size > 500))])

    monkeypatch.setattr(digits, "_network", lambda *args: flag_oversized_batch)
    images = spark.range(1100, numPartitions=1).selectExpr(
        "id", "array_repeat(0, 784) AS pixels"
    )
    predictions = digits.DigitClassifier({}).classify(images).collect()
    assert [(row.id, row.predicted) for row in predictions] == [
        (image_id, 0) for image_id in range(1100)
    ]
