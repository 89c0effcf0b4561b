"""Price segmentation using k-means clustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from pricewright.functions.aggregates import mean, sample_std
from pricewright.functions.sql import array, literal, quote, total
from pricewright.models.base import TrainingSet
from pricewright.models.preprocessing import Dataset
from pricewright.models.trees import add_dense_vectors
from pricewright.operators.frames import aggregate
from pricewright.runtime import map_concurrently, create_small_dataframe


@dataclass(frozen=True)
class Segments:
    """Cluster assignments as (key, cluster, cluster_size, cluster_mean), plus one `summary` row per cluster.

    The summary contains label statistics and the centroid, on the same scale as the features.
    """

    members: DataFrame
    summary: DataFrame


def fit_segments(
    dataset: Dataset, k: int = 4, n_starts: int = 3, seed: int = 42
) -> Segments:
    """Cluster the training rows by their features and number the clusters from 1 by ascending mean label."""
    centroids = _fit_best_centroids(dataset.train, k, n_starts, seed)
    distances_expr = array(
        total(
            [
                f"(features[{i}] - {literal(x)}) * (features[{i}] - {literal(x)})"
                for i, x in enumerate(centroid)
            ]
        )
        for centroid in centroids or [[0.0]]
    )
    assignments_df = dataset.train.rows.selectExpr(
        "key", "label", f"{distances_expr} AS distances"
    ).selectExpr(
        "key",
        "label",
        "int(array_position(distances, array_min(distances))) - 1 AS nearest",
    )
    agg_exprs = {
        "cluster_size": "count(1)",
        "cluster_mean": mean("label"),
        "std": sample_std("label"),
        "min": "min(label)",
        "max": "max(label)",
    }
    cluster_stats = aggregate(assignments_df, ["nearest"], agg_exprs).collect()
    centroid_cols = [f"centre_{name}" for name in dataset.preprocessor.feature_names]
    clusters = {
        row.nearest: {
            "cluster": cluster_id,
            **row.asDict(),
            **dict(zip(centroid_cols, centroids[row.nearest])),
        }
        for cluster_id, row in enumerate(
            sorted(
                cluster_stats,
                key=lambda row: (row.cluster_mean, centroids[row.nearest]),
            ),
            1,
        )
    }

    def build_lookup_expr(name: str, dtype: str) -> str:
        values = [clusters.get(index, {}).get(name) for index in range(len(centroids))]
        return f"CAST(get({literal(values)}, nearest) AS {dtype}) AS {name}"

    common_fields = {
        "cluster": "int",
        "cluster_size": "bigint",
        "cluster_mean": "double",
    }
    summary_fields = common_fields | dict.fromkeys(
        ["std", "min", "max", *centroid_cols], "double"
    )
    schema = ", ".join(
        f"{quote(name)} {dtype}" for name, dtype in summary_fields.items()
    )
    return Segments(
        assignments_df.selectExpr(
            "key",
            *(build_lookup_expr(name, dtype) for name, dtype in common_fields.items()),
        ),
        create_small_dataframe(assignments_df.sparkSession, clusters.values(), schema),
    )


def _fit_best_centroids(
    train: TrainingSet, k: int, n_starts: int, seed: int
) -> list[list[float]]:
    """Run k-means `n_starts` times on distinct points weighted by row count and return the lowest-cost centroids."""
    distinct_points = train.points()
    if distinct_points.n_rows <= k:
        return [row.features for row in distinct_points.frame.collect()]
    points_df = add_dense_vectors(distinct_points.frame)

    def fit_kmeans(run_index: int) -> KMeansModel:
        params = {
            "k": k,
            "seed": seed + run_index,
            "initSteps": 3,
            "maxIter": 300,
            "tol": 1e-3,
        }
        return KMeans(featuresCol="_vector", weightCol="weight", **params).fit(
            points_df
        )

    best_model = min(
        map_concurrently(train.spark, fit_kmeans, range(n_starts)),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
