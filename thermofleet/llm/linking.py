"""Group documents or vectors into connected components from their verified links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.operators.components import connected_components
from thermofleet.plans.broadcasts import broadcast_if_small
from thermofleet.plans.workspace import materialize


def compute_link_components(edges: DataFrame) -> DataFrame:
    """Materialize the ``node`` to ``component`` mapping for an edge list (``a``, ``b``)."""
    return materialize(connected_components(edges))


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``; an isolated node is its own component."""
    joined = rows.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
