import os

import pandas as pd
from pyspark.sql import functions as F

from cairn.plans import regression, tasks
from cairn.sources.messages import landed_stream
from tests.compare import assert_same_rows, duck


def written(path):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_cross_validation(spark, sf_mid):
    assert_same_rows(regression.regression_cross_validation_job(spark, sf_mid), duck(regression.REGRESSION_CROSS_VALIDATION_SQL, sf_mid), rel=1e-7)


def test_streamed_centres(spark, sf_mid, scratch):
    lines = spark.read.parquet(f"{sf_mid}/task_lines.parquet")
    lines.orderBy(F.xxhash64("line_id")).repartition(4).write.parquet(f"{scratch}/lines")
    for limit in (3, None):
        # The first run stops early; the second goes on from what it saved.
        stream = landed_stream(spark, f"{scratch}/lines", tasks.VECTOR_SCHEMA, 1)
        if limit:
            query = tasks.summarise_stream(stream, f"{scratch}/centres", f"{scratch}/checkpoint", trigger="1 second")
            while not query.lastProgress or query.lastProgress["batchId"] < 1:
                query.awaitTermination(1)
            query.stop()
        else:
            tasks.summarise_stream(stream, f"{scratch}/centres", f"{scratch}/checkpoint", trigger=None)
    points = tasks.task_points_of(spark, sf_mid)
    assert round(sum(r.weight for r in tasks.saved_groups(spark, f"{scratch}/centres").collect())) == points.count()
    model = tasks.stream_model(spark, f"{scratch}/centres")
    assert model.cost(points).first()["cost"] <= 1.05 * tasks.task_cluster_cost(spark, sf_mid).first()["cost"]
