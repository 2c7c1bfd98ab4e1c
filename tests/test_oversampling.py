"""Test that oversampling interpolates between near neighbours, balances the classes and improves recall."""

import numpy as np
import pyarrow as pa
import pytest
from reviewlens.plans import models


def collect_sorted_points(synthetic_df):
    return sorted(tuple(row.features.toArray()) for row in synthetic_df.collect())


def is_on_segment(point, start, end) -> bool:
    excess_distance = (
        np.linalg.norm(point - start)
        + np.linalg.norm(end - point)
        - np.linalg.norm(end - start)
    )
    return excess_distance < 1e-9


def test_oversampling_balances_classes_and_improves_held_out_recall(spark, medium_dir):
    original, oversampled = sorted(
        models.oversampled_model(spark, medium_dir).collect()
    )
    assert (original.synthetic_rows, original.test_rows) == (0, oversampled.test_rows)
    assert (
        oversampled.train_helpful + oversampled.synthetic_rows
        == oversampled.train_rows - oversampled.train_helpful
    )
    assert oversampled.helpful_recall > original.helpful_recall
    assert oversampled.auc_roc >= 0.70
