import os

import numpy as np
import pytest

from cairn.plans import tasks as t
from cairn.sources.lines import task_points
from tests.compare import assert_same_rows, duck


def _valid_points(base):
    return duck("SELECT line_id, f[1] AS task_id, lat, lng FROM (" + t._DUCK_TASK_FIELDS +
                ") WHERE nf >= 3 AND lat IS NOT NULL AND lng IS NOT NULL", base)


def _assert_stable(points, centres, assignment):
    pts = points[["lat", "lng"]].to_numpy()
    cs = np.array(centres)
    d = ((pts[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2)
    chosen = d[np.arange(len(pts)), assignment]
    assert np.all(chosen <= d.min(axis=1) + 1e-6)
    for i, c in enumerate(cs):
        members = pts[assignment == i]
        assert len(members) > 0
        assert np.all(np.abs(members.mean(axis=0) - c) <= 1e-3)
    assert [tuple(c) for c in cs] == sorted(tuple(c) for c in cs)


def test_quarantine_and_typed_scan(spark, sf_mid):
    assert_same_rows(t.task_line_quarantine(spark, sf_mid), duck(t.TASK_LINE_QUARANTINE_SQL, sf_mid))
    assert_same_rows(t.task_line_typed_scan(spark, sf_mid), duck(t.TASK_LINE_TYPED_SCAN_SQL, sf_mid))


def test_lat_frequency(spark, sf_mid):
    assert_same_rows(t.task_lat_frequency(spark, sf_mid), duck(t.TASK_LAT_FREQUENCY_SQL, sf_mid))
    assert_same_rows(t.task_lat_by_frequency(spark, sf_mid), duck(t.TASK_LAT_BY_FREQUENCY_SQL, sf_mid))


def test_vector_parse(spark, sf_mid):
    assert_same_rows(t.vector_line_parse(spark, sf_mid), duck(t.VECTOR_LINE_PARSE_SQL, sf_mid))


def test_odd_task_lines(spark):
    # Lines made up for the test: short, padded, comma decimal, NaN, CR ending, empty.
    rows = [(1, "T1|22.5|113.0|a"), (2, "T2| 22.5 |\t113.0\t|x\r"), (3, "T3|22,61|113"), (4, "T4|NaN|1"),
            (5, "T5|1"), (6, ""), (7, "T7|1e1|2|"), (8, "T8|22.5|N/A")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = {r["line_id"]: (r["valid"], r["reason"], r["lat"], r["lng"]) for r in task_points(df).collect()}
    assert got[1] == (True, None, 22.5, 113.0)
    assert got[2] == (True, None, 22.5, 113.0)
    assert got[3][1] == "bad_latitude" and got[4][1] == "bad_latitude"
    assert got[5][1] == "too_few_fields" and got[6][1] == "too_few_fields"
    assert got[7][:2] == (True, None) and got[8][1] == "bad_longitude"


def test_clustering_job_is_stable_and_consistent(spark, sf_mid, scratch):
    points = _valid_points(sf_mid)
    labelled, model, out = t.run_task_clustering(spark, sf_mid, labelled_out=f"{scratch}/labelled",
                                                 model_path=f"{scratch}/model", report=False)
    rows = labelled.toPandas().merge(points, on="line_id")
    assert len(rows) == len(points)
    _assert_stable(rows, model.centres, rows["cluster"].to_numpy())
    text = spark.read.text(f"{scratch}/labelled").count()
    assert text == len(points)

    centres = t.task_cluster_centers(spark, sf_mid).toPandas().sort_values("cluster")
    assert centres["n_points"].sum() == len(points)
    cost = t.task_cluster_cost(spark, sf_mid).first()
    pts = points[["lat", "lng"]].to_numpy()
    cs = centres[["center_lat", "center_lng"]].to_numpy()
    want = ((pts[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
    assert cost["n_points"] == len(points) and cost["cost"] == pytest.approx(want, rel=1e-9)

    members = t.task_cluster_members_job(spark, sf_mid, 2, labelled_dir=f"{scratch}/labelled",
                                         out=f"{scratch}/members", files=3).toPandas()
    want_ids = sorted(rows.loc[rows["cluster"] == 2, "line_id"])
    assert sorted(members["line_id"]) == want_ids
    assert len([f for f in os.listdir(f"{scratch}/members") if f.startswith("part-")]) == 3

    numbered = t.task_cluster_positions(spark, sf_mid).toPandas().sort_values(["cluster", "position"])
    assert len(numbered) == len(points)
    for _, g in numbered.groupby("cluster"):
        assert list(g["position"]) == list(range(1, len(g) + 1)) and list(g["task_id"]) == sorted(g["task_id"])


def test_summary_and_distance(spark, sf_mid):
    dist = t.task_center_distance(spark, sf_mid).toPandas()
    summary = t.task_cluster_summary(spark, sf_mid).toPandas().set_index("cluster")
    means = dist.groupby("cluster")["km"].mean()
    for c, row in summary.iterrows():
        assert row["avg_km"] == pytest.approx(means[c], rel=1e-12)
        assert row["n_tasks"] == (dist["cluster"] == c).sum()


def test_k_sweep_costs_fall(spark, sf_small):
    sweep = t.task_kmeans_k_sweep(spark, sf_small).toPandas().sort_values("k")
    assert list(sweep["k"]) == list(range(2, 9))
    assert sweep["cost"].iloc[0] >= sweep["cost"].iloc[-1]


def test_point_predict_and_stream_agree(spark, sf_small):
    batch = t.point_cluster_predict(spark, sf_small).toPandas().sort_values("line_id").reset_index(drop=True)
    stream = t.point_stream_cluster_assign(spark, sf_small).toPandas().sort_values("line_id").reset_index(drop=True)
    assert len(batch) > 0
    assert batch.equals(stream)


def test_status_mix_adds_up(spark, sf_small):
    mix = t.task_cluster_status_mix(spark, sf_small).toPandas().sort_values("cluster")
    centres = t.task_cluster_centers(spark, sf_small).toPandas().sort_values("cluster")
    assert list(mix["n_tasks"]) == list(centres["n_points"])
    assert (mix["n_status_0"] + mix["n_status_1"] <= mix["n_tasks"]).all()


def test_reports_reuse_saved_model(spark, sf_small, scratch):
    _, model, _ = t.run_task_clustering(spark, sf_small, labelled_out=f"{scratch}/lab", model_path=f"{scratch}/m",
                                        report=False)
    fresh = t.task_cluster_summary(spark, sf_small).toPandas().sort_values("cluster").reset_index(drop=True)
    saved = t.task_cluster_summary(spark, sf_small, model_path=f"{scratch}/m").toPandas().sort_values(
        "cluster").reset_index(drop=True)
    assert list(fresh["n_tasks"]) == list(saved["n_tasks"])
    for col in ("center_lat", "center_lng", "avg_km"):
        assert saved[col].tolist() == pytest.approx(fresh[col].tolist(), rel=1e-12)
    assert t.task_cluster_cost(spark, sf_small, model_path=f"{scratch}/m").first()["n_points"] > 0
