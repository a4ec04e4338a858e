"""Find typical daily load shapes with k-means clustering across all houses."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.concurrency import run_concurrently
from wattloom.functions.times import HOURS_PER_DAY
from wattloom.sources.parquet_files import save_parquet
from wattloom.storage.workspace import materialize

# k-means|| guarantees distinct centroids, but tends to waste some on single outlier days with spikes.
_INIT_MODES = ("random", "random", "k-means||")


def build_hourly_curves(loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's ``load`` into a ``curve`` array sorted by ``hour``, keeping keys with 24 finite values."""
    points = F.sort_array(F.collect_list(F.struct("hour", "load")))
    curves = (
        loads.filter(F.abs("load") < float("inf"))
        .groupBy(*keys)
        .agg(points["load"].alias("curve"))
    )
    return curves.filter(F.size("curve") == HOURS_PER_DAY)


def day_shapes(hourly_df: DataFrame) -> DataFrame:
    """Normalise each complete house-day with a positive total into a ``shape`` array of hourly shares."""
    loads = hourly_df.selectExpr(
        "house", "date(ts) AS date", "hour(ts) AS hour", "ap_total AS load"
    )
    total = F.aggregate("curve", F.lit(0.0), lambda acc, x: acc + x)
    daily_curves = (
        build_hourly_curves(loads, ["house", "date"])
        .withColumn("total", total)
        .filter("total > 0")
    )
    return daily_curves.select(
        "house",
        "date",
        F.transform("curve", lambda load: load / F.col("total")).alias("shape"),
    )


def cluster_days(
    hourly_df: DataFrame, output_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Assign each house-day a ``cluster`` and its Euclidean ``distance`` from the centroid.

    Clusters are numbered by descending size. The centroids are saved under ``output_dir``.
    """
    shapes = materialize(day_shapes(hourly_df), "day-shapes").withColumn(
        "features", array_to_vector("shape")
    )
    if shapes.isEmpty():
        predictions = shapes.withColumn("prediction", F.lit(0))
    else:
        predictions = _fit_best_kmeans(shapes, num_clusters).transform(shapes)
    mean_shape = F.array(
        *(F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY))
    )
    cluster_stats = predictions.groupBy("prediction").agg(
        F.count("*").alias("days"), mean_shape.alias("centre")
    )
    sorted_by_size = F.sort_array(
        F.collect_list(F.struct("days", "centre", "prediction")), asc=False
    )
    ranked_clusters = cluster_stats.agg(
        F.posexplode(sorted_by_size).alias("cluster", "group")
    ).select("cluster", "group.*")
    centroids = save_parquet(ranked_clusters, f"{output_dir}/centres.parquet")
    squared_diffs = F.zip_with(
        "shape", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of days.
    with_centroids = predictions.join(F.broadcast(centroids), "prediction")
    return with_centroids.select("house", "date", "cluster", distance.alias("distance"))


def _fit_best_kmeans(shapes: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit several initialisations and return the model with the most non-empty clusters, then the lowest cost."""

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    estimators = (
        KMeans(k=num_clusters, initMode=mode, seed=seed, maxIter=100, tol=1e-5)
        for seed, mode in enumerate(_INIT_MODES)
    )
    return max(
        run_concurrently(
            shapes.sparkSession,
            *(partial(estimator.fit, shapes) for estimator in estimators),
        ),
        key=score_model,
    )
