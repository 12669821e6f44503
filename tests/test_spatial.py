"""Tests for neighbour search, site clustering and connected components.

Grid searches are checked against a brute-force comparison of all pairs.
"""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import frame, series, write_tables
from tests.compare import assert_same_rows, run_sql
from thermofleet.catalogue import sql_definition
from thermofleet.fleet import queries
from thermofleet.fleet.places import device_sites
from thermofleet.operators.components import connected_components

DEGREES_PER_KM = 1 / 111.195


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a spatially skewed dataset in which a third of the modules share one location.

    The rest form clusters of varying extent, including at the antimeridian and near the pole.
    """
    rng = Random(5)
    locations = [(40.0, -74.0)] * 200
    clusters = [
        (40, -74, 0.002),
        (40, -74, 0.5),
        (40, -74, 30),
        (0, 180, 9),
        (89.9, 0, 9),
    ]
    for lat, lon, km in clusters:
        for _ in range(80):
            north, east = (rng.uniform(-km, km) * DEGREES_PER_KM for _ in range(2))
            locations.append(
                (lat + north, (lon + east / np.cos(np.radians(lat)) + 180) % 360 - 180)
            )
    rng.shuffle(locations)
    devices = [
        {"mac_address": f"M{i}", "lat": loc[0], "lon": loc[1]}
        for i, loc in enumerate(locations)
    ]
    reports = [
        row for i in range(len(locations)) for row in series(f"M{i}", ambientt=[i])
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), devices=devices, telemetry=reports
    )


@pytest.mark.parametrize(
    "query", [queries.ambient_versus_neighbours, queries.device_site_clusters]
)
def test_grid_search_matches_brute_force(spark, crowded_dir, query):
    assert_same_rows(
        query(spark, crowded_dir), run_sql(sql_definition(query), crowded_dir)
    )


@pytest.mark.parametrize(("gap_km", "sites"), [(1.999, 1), (2.001, 2)])
def test_site_clustering_uses_single_linkage(spark, gap_km, sites):
    south = [-0.003 * i for i in range(100)]
    north = [gap_km + 0.003 * i for i in range(100)]
    devices = [
        {"mac_address": f"M{km}", "lat": 10 + km * DEGREES_PER_KM, "lon": 20.0}
        for km in south + north
    ]
    sites_df = device_sites(frame(spark, devices, "devices"))
    assert sites_df.select("site_id").distinct().count() == sites


def test_connected_components_finds_chains_and_stars_across_arrow_batches(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    chain = list(range(300))
    star = list(range(1000, 1100))
    Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in star), (2000, 2000)]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == [
        sorted(chain),
        star,
    ]
