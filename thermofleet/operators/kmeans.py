"""K-means clustering whose result, unlike MLlib's, does not depend on the input partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = list[float]


def with_kmeans_cluster(
    rows: DataFrame, key: str, vector: str, k: int, tolerance: float = 0.005
) -> DataFrame:
    """Cluster rows by an array column, adding ``cluster_id`` and the ``distance`` to its centroid.

    Produces ``k`` non-empty clusters, or one per distinct vector if there are fewer, numbered in
    order of their minimum ``key``. Lloyd's algorithm runs until the fraction of rows that would be
    reassigned is at most ``tolerance``. Each iteration aggregates the input to ``k`` rows, so
    materialize ``rows`` if it is expensive to compute.
    """
    centres = _seeded(rows, key, vector, [], k)
    prev_assignment, min_keys = None, []
    while centres:
        assignment = _nearest_centroid(vector, centres)
        moved = (
            F.lit(True) if prev_assignment is None else assignment != prev_assignment
        )
        mean = F.array(*(F.avg(F.col(vector)[i]) for i in range(len(centres[0]))))
        summaries = rows.groupBy(assignment).agg(
            mean, F.min(key), F.count("*"), F.count_if(moved)
        )
        _, means, keys, sizes, moved_counts = zip(
            *sorted(summaries.collect()), strict=True
        )
        if prev_assignment is not None and sum(moved_counts) <= tolerance * sum(sizes):
            # Converged. Return the previous assignment, since the current centroids are its means.
            return _with_cluster_labels(
                rows, vector, centres, prev_assignment, min_keys
            )

        has_empty_cluster = len(means) < len(centres)
        prev_assignment = None if has_empty_cluster else assignment
        min_keys = list(keys)
        centres = _seeded(rows, key, vector, list(means), len(centres))
    null = F.lit(None)
    return rows.withColumns(
        {"cluster_id": null.cast("int"), "distance": null.cast("double")}
    )


def _seeded(
    rows: DataFrame, key: str, vector: str, centres: list[Point], k: int
) -> list[Point]:
    """Add centroids up to ``k`` using k-means++, sampling deterministically by hashing the key."""
    while len(centres) < k:
        weight = (
            F.array_min(_squared_distances(vector, centres)) if centres else F.lit(1.0)
        )
        uniform = (
            F.pmod(F.xxhash64(key, F.lit(len(centres))), F.lit(2**52)) + 0.5
        ) / 2**52
        score = F.try_divide(-F.log(uniform), weight)
        sampled = (
            rows.withColumn("_lot", score)
            .dropna(subset="_lot")
            .orderBy("_lot", key)
            .first()
        )
        if sampled is None:
            break
        centres = [*centres, sampled[vector]]
    return centres


def _with_cluster_labels(
    rows: DataFrame, vector: str, means: list[Point], assignment: Column, min_keys: list
) -> DataFrame:
    cluster_ids = [sorted(min_keys).index(min_key) for min_key in min_keys]
    distance = F.sqrt(_squared_distances(vector, means)[assignment])
    return rows.withColumns(
        {"cluster_id": F.lit(cluster_ids)[assignment], "distance": distance}
    )


def _nearest_centroid(vector: str, centres: list[Point]) -> Column:
    distances = _squared_distances(vector, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(vector: str, centres: list[Point]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({vector}[{i}] - double('{x!r}'), 2)" for i, x in enumerate(centre)
        )
        for centre in centres
    )
    return F.expr(f"array({', '.join(distance_exprs)})")
