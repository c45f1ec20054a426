"""Cluster vehicles into driving styles with k-means over their speed profiles."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.values import is_plausible_speed, is_stationary
from fleetwake.models.scaling import standardise_columns
from fleetwake.sources.tables import read_table
from fleetwake.workspace import checkpoint_dataframe

PROFILE_FEATURES = ("avg_speed", "speed_stddev", "idle_share")
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def build_speed_profiles(staged_fixes: DataFrame, min_fixes: int = 60) -> DataFrame:
    """Compute speed mean, speed stddev and idle fraction for vehicles with enough fixes."""
    return (
        staged_fixes.filter(is_plausible_speed())
        .groupBy("vehicle_id")
        .agg(
            F.avg("speed").alias("avg_speed"),
            F.stddev_pop("speed").alias("speed_stddev"),
            F.avg(is_stationary().cast("double")).alias("idle_share"),
            F.count("*").alias("fixes"),
        )
        .filter(F.col("fixes") >= min_fixes)
        .drop("fixes")
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    @inheritable_thread_target(features_df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        return KMeans(
            k=num_clusters, maxIter=40, tol=0.01, solver="row", seed=seed
        ).fit(features_df)

    with ThreadPoolExecutor() as pool:
        return min(pool.map(fit, SEEDS), key=lambda model: model.summary.trainingCost)


def assign_styles(profiles: DataFrame, num_styles: int = 3) -> DataFrame:
    """Cluster the standardised profiles and add a ``style`` label, where 0 is the slowest."""
    profiles = checkpoint_dataframe(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("style", F.lit(0))
    feature_vector = array_to_vector(
        F.array(standardise_columns(profiles, PROFILE_FEATURES))
    )
    features_df = profiles.withColumn("features", feature_vector)
    model = _fit_best_kmeans(features_df, num_styles)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    style = F.lit([sorted(centroids).index(centroid) for centroid in centroids])[
        F.col("prediction")
    ]
    return model.transform(features_df).select(*profiles.columns, style.alias("style"))


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into three driving styles by their speed profile."""
    return assign_styles(
        build_speed_profiles(read_table(spark, data_dir, "staged_fixes"))
    )
