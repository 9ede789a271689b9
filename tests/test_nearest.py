import math
import random

from cairn.operators.nearest import nearest
from cairn.plans import tasks


def plain_km(lat1, lng1, lat2, lng2):
    a, b, c, d = map(math.radians, (lat1, lng1, lat2, lng2))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return math.floor(2 * 6371.393 * math.asin(math.sqrt(min(h, 1))) * 1000 + 0.5) / 1000


def assert_nearest(spark, points, targets):
    got = {r.point_id: r for r in nearest(spark.createDataFrame(points, "point_id long, lat double, lng double"),
                                          spark.createDataFrame(targets, "target_id long, lat double, lng double")).collect()}
    assert len(got) == len(points)
    where = {i: (lat, lng) for i, lat, lng in targets}
    for i, lat, lng in points:
        want = min(plain_km(lat, lng, a, b) for _, a, b in targets)
        assert abs(got[i].km - want) < 0.0011, (i, lat, lng, got[i], want)
        assert abs(plain_km(lat, lng, *where[got[i].target_id]) - want) < 0.0011


def test_equals_a_search_of_all_targets(spark):
    random.seed(6)
    dense = [(i, 22.5 + random.random() / 1e4, 113.9 + random.random() / 1e4) for i in range(1500)]
    targets = dense + [(2000, 10.0, 179.99), (2001, 89.99, 10.0), (2002, -90.0, 0.0), (2003, 22.5, 113.9), (2004, 22.5, 113.9), (2005, 10.0, 181.0)]
    points = [(0, 10.0, -179.99), (1, 89.99, -170.0), (2, -89.9, 77.0), (3, 22.5, 113.9), (4, -30.0, -60.0), (5, 22.50005, 113.90005), (6, 22.6, 114.0), (7, 90.0, 0.0)]
    points += [(10 + i, random.uniform(-90, 90), random.uniform(-180, 180)) for i in range(40)]
    points += [(100 + i, 22.5 + random.gauss(0, 1e-3), 113.9 + random.gauss(0, 1e-3)) for i in range(40)]
    assert_nearest(spark, points, targets)
    assert_nearest(spark, points[:10], targets[-2:-1])


def test_new_points_and_tasks(spark, sf_small):
    found = tasks.point_nearest_task_job(spark, sf_small).toPandas()
    rows = tasks.task_points_of(spark, sf_small).filter("lat between -90 and 90").toPandas()
    assert found["line_id"].is_unique and len(found) > 0
    for row in found.head(60).itertuples():
        want = min(plain_km(row.lat, row.lng, a, b) for a, b in zip(rows["lat"], rows["lng"]))
        assert abs(row.km - want) < 0.0011
    ids = dict(zip(rows["line_id"], rows["task_id"]))
    assert all(ids[r.task_line_id] == r.task_id for r in found.itertuples())


def test_no_targets(spark):
    empty = spark.createDataFrame([], "target_id long, lat double, lng double")
    assert nearest(spark.createDataFrame([(1, 0.0, 0.0)], "point_id long, lat double, lng double"), empty).count() == 0
