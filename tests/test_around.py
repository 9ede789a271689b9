import random

from cairn.operators import around
from cairn.operators.around import connected_areas, totals_within
from cairn.plans import tasks
from tests.test_nearest import plain_km


def plain_areas(places, km):
    """Smallest id and number of the places that each one can reach."""
    left, found = {i: (lat, lng) for i, lat, lng in places}, {}
    while left:
        first = min(left)
        area, ahead = {first}, [left.pop(first)]
        while ahead:
            here = ahead.pop()
            for i in [i for i, there in left.items() if plain_km(*here, *there) <= km]:
                area.add(i)
                ahead.append(left.pop(i))
        found |= dict.fromkeys(area, (first, len(area)))
    return found


def areas(spark, places, km):
    found = connected_areas(spark.createDataFrame(places, "place_id long, lat double, lng double"), km).collect()
    assert len(found) == len(places)
    return {r.place_id: (r.area_id, r.n_places) for r in found}


EDGES = [(900, 10.0, 179.9995), (901, 10.0, -179.9995), (902, 10.0, 540.0), (903, 90.0, 3.0), (904, 89.9995, -170.0), (905, -90.0, 0.0), (906, -90.0, 90.0), (907, 0.0, 0.0)]


def test_areas_equal_a_walk_over_all_pairs(spark):
    random.seed(3)
    places = [(i, 22.5 + random.uniform(0, 0.05), 113.9 + random.uniform(0, 0.05)) for i in range(600)] + EDGES
    for km in (0.1, 0.25):
        assert areas(spark, places, km) == plain_areas(places, km)


def test_two_dense_places_just_in_and_out_of_reach(spark):
    random.seed(4)
    degree = 1 / 111.2018
    # Two dense strips whose nearest places are 200 m apart, to within a few millimetres.
    for gap, joined in ((0.20040, True), (0.20060, False)):
        places = [(i, 0.0 if i == 0 else -random.random() * degree / 20, random.random() / 1e7) for i in range(300)]
        places += [(300 + i, gap * degree + (0.0 if i == 0 else random.random() * degree / 20), random.random() / 1e7) for i in range(300)]
        found = areas(spark, places, 0.2)
        assert found == plain_areas(places, 0.2) and (len(set(found.values())) == 1) == joined


def test_copies_no_places_and_radius_zero(spark):
    places = [(5, 1.0, 1.0), (3, 1.0, 1.0), (9, 1.0, 1.00001), (1, -0.0, 0.0), (2, 0.0, 0.0)]
    assert areas(spark, places, 0.0) == {5: (3, 2), 3: (3, 2), 9: (9, 1), 1: (1, 2), 2: (1, 2)}
    assert connected_areas(spark.createDataFrame([], "place_id long, lat double, lng double"), 1.0).count() == 0


def test_totals_equal_a_sum_over_all_pairs(spark):
    random.seed(5)
    targets = [(22.5 + random.gauss(0, 0.01), 113.9 + random.gauss(0, 0.01), float(i)) for i in range(700)]
    targets += [(lat, lng, 1.0) for _, lat, lng in EDGES] + targets[:50]
    points = [(i, 22.5 + random.gauss(0, 0.01), 113.9 + random.gauss(0, 0.01)) for i in range(60)] + EDGES + [(80, *targets[0][:2]), (81, *targets[0][:2])]
    for km in (0.05, 1.0, 30.0, 21000.0):
        found = totals_within(spark.createDataFrame(points, "point_id long, lat double, lng double"),
                              spark.createDataFrame(targets, "lat double, lng double, value double"), km).collect()
        got = {r.point_id: (r.n, round(r.total, 6)) for r in found}
        want = {i: [v for a, b, v in targets if plain_km(lat, lng, a, b) <= km] for i, lat, lng in points}
        assert got == {i: (len(v), round(sum(v), 6)) for i, v in want.items() if v}


def written_tables(monkeypatch):
    """Plan and table of whatever the operators write down from now on, by name."""
    found, write = {}, around.staged

    def staged(df, name):
        plan = df._jdf.queryExecution().executedPlan().toString()
        found.setdefault(name, []).append((plan, table := write(df, name)))
        return table

    monkeypatch.setattr(around, "staged", staged)
    return found


def test_points_with_the_cubes_around_them_are_never_broadcast(spark, monkeypatch):
    written = written_tables(monkeypatch)
    totals_within(spark.createDataFrame([(1, 22.5, 113.9)], "point_id long, lat double, lng double"),
                  spark.createDataFrame([(22.5, 113.9, 1.0)], "lat double, lng double, value double"), 1.0)
    assert all("BroadcastHashJoin" not in plan for name in ("around-cubes", "around-totals") for plan, _ in written[name])


def test_cubes_of_one_area_are_not_compared_again(spark, monkeypatch):
    random.seed(6)
    written = written_tables(monkeypatch)
    places = [(i, 22.5 + random.uniform(0, 0.01), 113.9 + random.uniform(0, 0.01)) for i in range(3000)]
    assert set(areas(spark, places, 0.2).values()) == {(0, 3000)}
    assert [table.count() for _, table in written["area-pairs"][1:]] == [0, 0, 0]


def test_jobs_over_task_lines(spark, sf_small):
    rows = tasks.task_points_of(spark, sf_small).filter("lat between -90 and 90").toPandas()
    found = {r.line_id: (r.area_id, r.n_tasks) for r in tasks.task_area_job(spark, sf_small).collect()}
    assert found == plain_areas(list(zip(rows["line_id"], rows["lat"], rows["lng"])), 0.2)
    prices = tasks.task_line_typed_scan(spark, sf_small).filter("valid and lat between -90 and 90 and price is not null").toPandas()
    estimates = tasks.point_price_estimate_job(spark, sf_small).toPandas()
    assert estimates["line_id"].is_unique and len(estimates)
    for row in estimates.head(80).itertuples():
        near = [p for a, b, p in zip(prices["lat"], prices["lng"], prices["price"]) if plain_km(row.lat, row.lng, a, b) <= 1]
        assert row.n_tasks == len(near) and (not near or abs(row.avg_price - sum(near) / len(near)) < 1e-9)
