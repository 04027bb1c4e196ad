"""Location clusters: nearest supplied centre, k-means fitting, sizes and spread.

Assigning a post to a centre is a literal ``least`` over the (few) centres, so it is
a projection: no join, no shuffle. Fitting uses MLlib's distributed k-means.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrends.functions import geo

FEATURES = "features"


def located(features: DataFrame) -> DataFrame:
    """Rows with both coordinates."""
    return features.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def assign_clusters(df: DataFrame, centres: list[tuple[int, float, float]]) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower id) and ``d2`` (its squared
    distance) to rows with ``lon`` and ``lat``."""
    best = geo.nearest_centre("lon", "lat", centres)
    return (df.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.cluster").cast("int"))
            .withColumn("d2", F.col("_best.d2"))
            .drop("_best"))


def assemble(points: DataFrame) -> DataFrame:
    """Pack ``lon`` and ``lat`` into an unscaled feature vector (rows must be located)."""
    return VectorAssembler(inputCols=["lon", "lat"], outputCol=FEATURES).transform(points)


def fit_kmeans(points: DataFrame, k: int = 16, seed: int = 1, max_iter: int = 20, tol: float = 1e-4) -> KMeansModel:
    """Fit k-means on raw degrees (Euclidean). Runs of the same seed need not agree.

    The assembled points are persisted for the iterations and released after.
    """
    data = assemble(points.select("lon", "lat")).select(FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=FEATURES).fit(data)
    finally:
        data.unpersist()


def model_centres(model: KMeansModel) -> list[tuple[int, float, float]]:
    """The fitted centres as ``(cluster, lon, lat)``; there are at most k of them."""
    return [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]


def label_with_model(points: DataFrame, path: str) -> DataFrame:
    """Add the nearest centre of the model saved at ``path`` to located ``points``:
    ``cluster``, ``centre_lon`` and ``centre_lat``. Nothing is fitted."""
    centres = model_centres(KMeansModel.load(path))
    lons, lats = (F.array(*[F.lit(centre[i]) for centre in centres]) for i in (1, 2))
    return (assign_clusters(points, centres).drop("d2")
            .withColumns({"centre_lon": F.get(lons, F.col("cluster")), "centre_lat": F.get(lats, F.col("cluster"))}))


def centres_frame(spark: SparkSession, centres: list[tuple[int, float, float]]) -> DataFrame:
    """A small table ``(cluster, lon, lat)`` of centres held by the driver."""
    return spark.createDataFrame(centres, "cluster int, lon double, lat double")


def cluster_sizes(points: DataFrame, centres: list[tuple[int, float, float]], spark: SparkSession) -> DataFrame:
    """Per centre: its position, the points nearest to it and the total cost.

    ``cost`` is the sum over all points of the squared distance to the nearest centre,
    repeated on every row. Centres with no points have size 0.
    """
    assigned = assign_clusters(points, centres)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("d2").alias("part"))
    table = centres_frame(spark, centres).join(sizes, "cluster", "left")
    # The table has one row per centre, so a window over all of it is small.
    total = F.coalesce(F.sum("part").over(Window.partitionBy(F.lit(0))), F.lit(0.0))
    return table.select("cluster", "lon", "lat", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                        total.alias("cost"))


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Per cluster: posts, distinct authors, mean position, largest distance to the
    centre and the within-cluster sum of squared distances."""
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("tweet_user_name").alias("distinct_users"),
        F.avg("lon").alias("mean_lon"), F.avg("lat").alias("mean_lat"),
        F.sqrt(F.max("d2")).alias("max_distance"),
        F.sum("d2").alias("sse"))


def centre_outliers(clustered: DataFrame, factor: float = 3.0) -> DataFrame:
    """Posts farther from their centre than ``factor`` times the cluster's root mean
    squared distance. The per-cluster figures have one row per centre, a proven small
    side, so they are broadcast to the posts."""
    rms = clustered.groupBy("cluster").agg(F.sqrt(F.avg("d2")).alias("rms"))
    return (clustered.join(F.broadcast(rms), "cluster")
            .withColumn("distance", F.sqrt("d2"))
            .where(F.col("distance") > F.lit(factor) * F.col("rms"))
            .select("tweet_id", "cluster", "distance", "rms"))


def cost_curve(points: DataFrame, ks: list[int], seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
               spark: SparkSession | None = None, concurrent_fits: int = 4) -> DataFrame:
    """Fit k-means for each ``k`` and report the training cost and the silhouette, to
    choose a region count: cost always falls with k, the silhouette peaks where the
    regions are best separated.

    The points are persisted once and shared by all fits; up to ``concurrent_fits``
    fits run as concurrent Spark jobs, so small fits do not leave the cluster idle.
    MLlib's silhouette is computed from per-cluster aggregates in one distributed pass.
    """
    from pyspark.ml.evaluation import ClusteringEvaluator
    from concurrent.futures import ThreadPoolExecutor

    data = assemble(points.select("lon", "lat")).select(FEATURES).persist(StorageLevel.MEMORY_AND_DISK)

    evaluator = ClusteringEvaluator(featuresCol=FEATURES, predictionCol="prediction",
                                    distanceMeasure="squaredEuclidean")

    def fit(k: int) -> tuple[int, int, float, float | None]:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=FEATURES).fit(data)
        centres = len(model.clusterCenters())
        silhouette = float(evaluator.evaluate(model.transform(data))) if centres > 1 else None
        return int(k), centres, float(model.summary.trainingCost), silhouette

    try:
        with ThreadPoolExecutor(max_workers=max(1, concurrent_fits)) as pool:
            rows = list(pool.map(fit, ks))
    finally:
        data.unpersist()
    spark = spark or points.sparkSession
    curve = spark.createDataFrame(rows, "k int, centres int, cost double, silhouette double")
    prev = F.lag("cost").over(Window.orderBy("k"))
    return curve.select("k", "centres", "cost", (F.lit(1.0) - F.col("cost") / prev).alias("relative_gain"),
                        "silhouette")
