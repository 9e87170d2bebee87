"""K-means clustering of sensors by daily traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from gaugeline.functions import clock
from gaugeline.functions.clock import HOUR
from gaugeline.operators.traffic import SENSOR
from gaugeline.workspace import materialize_with_metrics

_HOURS_PER_DAY = 24


def hour_shares(counts: DataFrame) -> DataFrame:
    """Compute each UTC hour's share of volume, for sensors with all hours and a positive total."""
    hourly = counts.groupBy(
        SENSOR, clock.slot_of_day("read_date", HOUR).alias("hour")
    ).agg(F.sum("volume").alias("volume"))
    profiles = hourly.groupBy(SENSOR).agg(
        sort_array(collect_list(struct("hour", "volume"))).alias("hours"),
        F.sum("volume").alias("total"),
    )
    shares = transform("hours", lambda hour: hour["volume"] / col("total"))
    complete_profiles = profiles.filter(
        (size("hours") == _HOURS_PER_DAY) & (col("total") > 0)
    )
    return complete_profiles.select(SENSOR, shares.alias("hour_shares"))


def cluster_sensors(
    counts: DataFrame, clusters: int = 4, attempts: int = 3
) -> DataFrame:
    """Return ``hour_shares`` with a ``cluster_no`` from the lowest-cost of several k-means fits."""
    profiles, metrics = materialize_with_metrics(
        hour_shares(counts), differ="min(hour_shares) < max(hour_shares)"
    )
    if not metrics["differ"]:
        return profiles.withColumn("cluster_no", lit(0))
    features = profiles.withColumn("features", array_to_vector("hour_shares"))
    models = [
        KMeans(k=clusters, seed=seed, predictionCol="cluster_no").fit(features)
        for seed in range(attempts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
