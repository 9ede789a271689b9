import pytest
from pyspark.sql import functions as F

from cairn.functions.geo import add_distance, haversine_km
from cairn.plans import geo
from tests.compare import assert_same_rows, duck


def test_known_distances(spark):
    # Pairs made up for the test. The first distance was worked out by the spherical law of cosines,
    # the others are parts of a great circle.
    rows = [(1, 48.2082, 16.3738, 47.0707, 15.4395), (2, 10.0, 20.0, 10.0, 20.0), (3, 0.0, 0.0, 0.0, 1.0),
            (4, 0.0, 179.5, 0.0, -179.5), (5, 0.0, 0.0, 90.0, 0.0), (6, 0.0, 0.0, 0.0, 180.0),
            (7, None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "pair_id long, lat1 double, lng1 double, lat2 double, lng2 double")
    got = {r["pair_id"]: r["km"] for r in add_distance(df).collect()}
    assert got == {1: 144.568, 2: 0.0, 3: 111.202, 4: 111.202, 5: 10008.161, 6: 20016.321, 7: None}


def test_distance_is_symmetric(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/coord_pairs.parquet")
    d = df.select(haversine_km("lat1", "lng1", "lat2", "lng2").alias("a"),
                  haversine_km("lat2", "lng2", "lat1", "lng1").alias("b"))
    assert d.filter(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(geo.coord_pair_distance(spark, base), duck(geo.COORD_PAIR_DISTANCE_SQL, base))
