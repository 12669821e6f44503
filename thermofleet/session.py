"""Default Spark session settings. They affect performance only, never results.

The CLI applies them to the session it creates. No other code modifies a session.
"""

from pyspark.sql import SparkSession

DEFAULTS = {
    # Whole-stage codegen on full-width reports emits one method that runs several times slower for
    # the tens of seconds the JIT takes to optimise it. Without it, the stage starts at full speed.
    "spark.sql.codegen.maxFields": "32",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULTS`` and the shuffle partition count without overriding existing settings."""
    settings = DEFAULTS | {
        "spark.sql.shuffle.partitions": str(_shuffle_partitions(spark))
    }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def _shuffle_partitions(spark: SparkSession) -> int:
    """Return a shuffle partition count based on the available cores.

    Spark's default of 200 is too high for local streaming queries and too low for a large cluster.
    """
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    return cores if sc.master.startswith("local") else max(200, 4 * cores)
