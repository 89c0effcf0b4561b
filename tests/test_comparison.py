"""Compare regressor scores on rows grouped by features with scores on the original rows."""

from __future__ import annotations

import pytest

from pricewright.jobs.comparison import compare_models, run_leaderboard
from pricewright.models import batches
from pricewright.models.neighbours import NeighbourModel
from pricewright.models.preprocessing import prepare_dataset


def test_leaderboard_predicts_on_deduplicated_features_and_scores_all_labels(
    spark, output, monkeypatch
):
    input_df = spark.range(0, 900, 1, 1).selectExpr(
        "id", "id % 7 AS x", "3 * x + sin(id) AS y"
    )
    dataset = prepare_dataset(input_df, "id", "y", ["x"], is_test="id % 5 = 0")
    calls, transform = [], NeighbourModel.transform
    monkeypatch.setattr(
        NeighbourModel,
        "transform",
        lambda self, df: calls.append((self, df)) or transform(self, df),
    )
    (result,) = (
        run_leaderboard(dataset, output, ["knn"])
        .drop("model_name", "position", "train_seconds")
        .collect()
    )
    ((model, model_input_df),) = calls
    (baseline,) = compare_models(dataset, {"knn": model.settings})
    assert model_input_df.count() == 2 * 7 and (result.n_train, result.n_test) == (
        720,
        180,
    )
    assert result.asDict() == {
        name: pytest.approx(baseline.scores[name], rel=1e-12)
        for name in result.asDict()
    }


def test_group_labels_by_features_preserves_labels_and_caps_list_size(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "_MERGED_BYTES", 1)
    df = spark.range(0, 25_000, 1, 1).selectExpr(
        "'train' AS split", "array(1D, 2D) AS features", "id + 0D AS label"
    )
    grouped_rows = batches.group_labels_by_features(df).collect()
    assert [len(row.labels) for row in grouped_rows] == [10_000, 10_000, 5_000]
    assert [label for row in grouped_rows for label in row.labels] == list(
        range(25_000)
    )
    assert batches.group_labels_by_features(df.filter("label < 0")).isEmpty()
