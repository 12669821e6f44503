"""Cluster units by their time-of-day power usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import DAY, period_number
from thermofleet.operators.filters import main_units, timed, filter_any_not_null
from thermofleet.operators.kmeans import with_kmeans_cluster
from thermofleet.plans.workspace import materialize


def build_usage_profiles(reports: DataFrame, n_buckets: int = 8) -> DataFrame:
    """Compute each main unit's mean power per time-of-day bucket.

    Only units with a finite mean in every bucket are kept.
    """
    bucket = F.pmod(period_number("event_time", DAY // n_buckets), F.lit(n_buckets))
    means = (
        F.avg(F.when(F.col("block") == i, F.col("powrwatt"))) for i in range(n_buckets)
    )
    return (
        timed(filter_any_not_null(main_units(reports), ["powrwatt"]))
        .withColumn("block", bucket)
        .groupBy("mac_address")
        .agg(F.array(*means).alias("profile"))
        .filter(F.forall("profile", lambda mean: F.abs(mean) < float("inf")))
    )


def usage_profile_clusters(reports: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each unit's usage profile, k-means cluster and distance from the centroid."""
    profiles = materialize(build_usage_profiles(reports))
    return with_kmeans_cluster(profiles, "mac_address", "profile", n_clusters)
