"""Task-location jobs: parse pipe-delimited task lines, cluster their coordinates with
k-means, label every line with its cluster, and report clusters, costs and distances.

A task line is valid when, after dropping one trailing carriage return and splitting
on '|', it has 3 or more fields and fields 1 and 2 (latitude, longitude), trimmed, are
finite decimal numbers. Clustering is Euclidean on raw degrees; clusters are numbered
by ascending centre latitude, then longitude.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.geo import rounded_haversine_km
from cairn.operators.around import connected_areas, totals_within
from cairn.operators.clustering import ClusterModel, cluster_groups, fit_kmeans, group_means
from cairn.operators.nearest import nearest
from cairn.operators.relational import number_in_order, rank_by_frequency, value_frequency
from cairn.operators.sinks import quarantine_sink, text_sink
from cairn.session import run_dir, staged
from cairn.sources.lines import task_points, task_records, vectors
from cairn.sources.tables import read_table
from cairn.sources.messages import landed_stream, table_files
from cairn.streaming.runner import batch_folder, foreach_batch, places

# The clustering the task jobs are defined with: three clusters, at most 300 rounds.
TASK_K = 3
TASK_MAX_ITER = 300
TASK_SEED = 7


def parsed_task_lines(spark: SparkSession, base: str) -> DataFrame:
    return task_points(read_table(spark, base, "task_lines"))


def task_points_of(spark: SparkSession, base: str) -> DataFrame:
    """Valid task lines as points: line_id, value, task_id, lat, lng."""
    return parsed_task_lines(spark, base).filter("valid").select("line_id", "value", "task_id", "lat", "lng")


def fit_task_model(points: DataFrame, k: int = TASK_K, max_iter: int = TASK_MAX_ITER,
                   seed: int = TASK_SEED) -> ClusterModel:
    return fit_kmeans(points, ("lat", "lng"), k=k, max_iter=max_iter, seed=seed)


def labelled_lines(points: DataFrame, model: ClusterModel) -> DataFrame:
    """Every valid line prefixed with its cluster number: 'cluster|line as stored'."""
    assigned = model.assign(points)
    return assigned.withColumn(
        "labelled_line", F.concat(F.col("cluster").cast("string"), F.lit("|"), F.col("value")))


# ---------------------------------------------------------------- parsing and quarantine

_DUCK_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DUCK_NUMBER = ("CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
                "AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END")
_DUCK_TASK_FIELDS = """
  SELECT line_id, value, f, len(f) AS nf,
         """ + _DUCK_NUMBER.format(x=_DUCK_TRIM.format(x="f[2]")) + """ AS lat,
         """ + _DUCK_NUMBER.format(x=_DUCK_TRIM.format(x="f[3]")) + """ AS lng
  FROM (SELECT line_id, value, string_split(regexp_replace(value, '\\r$', ''), '|') AS f FROM task_lines)
"""


def task_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Task lines the clustering job cannot use, with the reason."""
    return parsed_task_lines(spark, base).filter(~F.col("valid")).select("line_id", "value", "reason")


TASK_LINE_QUARANTINE_SQL = """
SELECT line_id, value, reason FROM (
  SELECT line_id, value, CASE WHEN nf < 3 THEN 'too_few_fields' WHEN lat IS NULL THEN 'bad_latitude'
                              WHEN lng IS NULL THEN 'bad_longitude' END AS reason
  FROM (""" + _DUCK_TASK_FIELDS + """)
) WHERE reason IS NOT NULL
"""


def task_line_typed_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every task line as nine named, typed fields plus whether it can be clustered."""
    return task_records(read_table(spark, base, "task_lines"))


TASK_LINE_TYPED_SCAN_SQL = """
SELECT line_id, f[1] AS task_id, lat, lng,
       """ + _DUCK_NUMBER.format(x=_DUCK_TRIM.format(x="f[4]")) + """ AS price,
       CASE WHEN regexp_matches(""" + _DUCK_TRIM.format(x="f[5]") + """, '^[+-]?[0-9]+$')
            THEN TRY_CAST(""" + _DUCK_TRIM.format(x="f[5]") + """ AS INTEGER) END AS status,
       f[6] AS district, f[7] AS area,
       TRY_STRPTIME(""" + _DUCK_TRIM.format(x="f[8]") + """ || '+00:00', '%Y-%m-%d %H:%M:%S%z') AS created_at,
       f[9] AS note,
       lat IS NOT NULL AND lng IS NOT NULL AS valid
FROM (""" + _DUCK_TASK_FIELDS + ")"


def task_lat_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Valid task lines per distinct latitude value (equal doubles are one value)."""
    return value_frequency(task_points_of(spark, base), "lat")


TASK_LAT_FREQUENCY_SQL = """
SELECT lat, count(*) AS n FROM (""" + _DUCK_TASK_FIELDS + """) WHERE nf >= 3 AND lat IS NOT NULL AND lng IS NOT NULL
GROUP BY lat
"""


def task_lat_by_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Distinct task latitudes from most to least frequent, ties by latitude ascending."""
    ranked = rank_by_frequency(value_frequency(task_points_of(spark, base), "lat"), "lat")
    return ranked.select("rank", "lat", "n")


TASK_LAT_BY_FREQUENCY_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, lat ASC) AS rank, lat, n FROM (""" + TASK_LAT_FREQUENCY_SQL + ")"


# ---------------------------------------------------------------- clustering jobs

def run_task_clustering(spark: SparkSession, base: str, labelled_out: str | None = None,
                        model_path: str | None = None, k: int = TASK_K, max_iter: int = TASK_MAX_ITER,
                        seed: int = TASK_SEED, report: bool = True,
                        quarantine_out: str | None = None) -> tuple[DataFrame, ClusterModel, str]:
    """Validate lines, fit the task clustering, write the labelled-lines folder (replacing
    it), keep unusable lines in a quarantine folder and save the model.

    Returns the labelled rows, the model and the labelled folder. With `report`, the
    centres and the cost are printed.
    """
    work = run_dir(spark, "task-clustering")
    labelled_out = labelled_out or f"{work}/labelled"
    model_path = model_path or f"{work}/model"
    parsed = parsed_task_lines(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = parsed.filter(~F.col("valid")).select("line_id", "value", "reason")
        quarantine_sink(rejected, quarantine_out or f"{work}/quarantine")
        points = parsed.filter("valid").select("line_id", "value", "task_id", "lat", "lng")
        model = fit_task_model(points, k, max_iter, seed)
        model.save(spark, model_path)
        text_sink(labelled_lines(points, model), labelled_out, "labelled_line")
        if report:
            cost = model.cost(points).first()
            print("cluster centres:", [list(c) for c in model.centres])
            print("sum of squared distances:", cost["cost"], "over", cost["n_points"], "points")
    finally:
        parsed.unpersist()
    labelled = labelled_lines(task_points_of(spark, base), model)
    return labelled.select("line_id", "cluster", "labelled_line"), model, labelled_out


def task_clustering_job(spark: SparkSession, base: str, labelled_out: str | None = None,
                        model_path: str | None = None) -> DataFrame:
    """Cluster task coordinates into three groups and write every valid line with its cluster."""
    labelled, _, _ = run_task_clustering(spark, base, labelled_out, model_path)
    return labelled


def cluster_members(labelled_dir: str, lines: DataFrame, cluster: int = 2) -> DataFrame:
    """Lines of one cluster read back from a labelled-lines folder (all part files).

    The labelled text holds 'cluster|line'; the line id is recovered by matching the
    line text with the source lines. Identical lines have identical coordinates and
    so the same cluster, so the match is many-to-one on the distinct labelled texts.
    """
    spark = lines.sparkSession
    text = spark.read.option("lineSep", "\n").text(labelled_dir)
    head = F.substring_index("value", "|", 1)
    tagged = text.select(head.try_cast("int").alias("cluster"),
                         F.expr("substring(value, length(substring_index(value, '|', 1)) + 2)").alias("line"))
    wanted = tagged.filter(F.col("cluster") == cluster).select("line").distinct()
    matched = lines.join(wanted, lines["value"] == wanted["line"], "left_semi")
    return matched.select("line_id", F.get(F.split("value", r"\|", -1), 0).alias("task_id"))


def task_cluster_members_job(spark: SparkSession, base: str, cluster: int = 2, labelled_dir: str | None = None,
                             out: str | None = None, files: int | None = None) -> DataFrame:
    """List the task ids of one cluster from the labelled lines and write them as text.

    Every task writes a file, unless `files` sets their number.
    """
    if labelled_dir is None:
        _, _, labelled_dir = run_task_clustering(spark, base, report=False)
    members = cluster_members(labelled_dir, read_table(spark, base, "task_lines"), cluster)
    written = members.repartition(files) if files else members
    text_sink(written, out or f"{run_dir(spark, 'task-members')}/members", "task_id")
    return members


def _model(spark: SparkSession, points: DataFrame, model_path: str | None) -> ClusterModel:
    """The saved model at `model_path` (as written by the clustering job), else a fresh fit."""
    return ClusterModel.load(spark, model_path) if model_path else fit_task_model(points)


def _assigned(spark: SparkSession, base: str, model_path: str | None = None) -> tuple[DataFrame, ClusterModel]:
    points = task_points_of(spark, base)
    model = _model(spark, points, model_path)
    return model.assign(points), model


def task_cluster_centers(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Centre and size of each of the three task clusters."""
    assigned, model = _assigned(spark, base, model_path)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))
    return sizes.select("cluster", model.centre_coordinate("cluster", 0).alias("center_lat"),
                        model.centre_coordinate("cluster", 1).alias("center_lng"), "n_points")


def task_cluster_cost(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Number of valid points and their summed squared distance to the nearest centre."""
    points = task_points_of(spark, base)
    return _model(spark, points, model_path).cost(points)


def task_cluster_positions(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Task ids of each cluster in order of code points: cluster, position (from 1) and task_id."""
    assigned, _ = _assigned(spark, base, model_path)
    return number_in_order(assigned.select("cluster", "task_id"), "cluster", "task_id", "position").select(
        "cluster", "position", "task_id")


def _with_centre_km(assigned: DataFrame, model: ClusterModel) -> DataFrame:
    km = rounded_haversine_km("lat", "lng", model.centre_coordinate("cluster", 0),
                              model.centre_coordinate("cluster", 1))
    return assigned.withColumn("km", km)


def task_center_distance(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Each valid task with its cluster and its great-circle distance to the cluster centre."""
    assigned, model = _assigned(spark, base, model_path)
    return _with_centre_km(assigned, model).select("line_id", "cluster", "km")


def task_cluster_summary(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Per cluster: size, centre and mean great-circle distance of its tasks to the centre."""
    assigned, model = _assigned(spark, base, model_path)
    agg = _with_centre_km(assigned, model).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.avg("km").alias("avg_km"))
    return agg.select("cluster", "n_tasks", model.centre_coordinate("cluster", 0).alias("center_lat"),
                      model.centre_coordinate("cluster", 1).alias("center_lng"), "avg_km")


def task_kmeans_k_sweep(spark: SparkSession, base: str, ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)) -> DataFrame:
    """Cost of the task clustering for each k, to choose k.

    The valid points are written once to the shared folder and read back for every
    fit, so the parsing is not repeated and a lost executor costs only a re-read;
    the costs of all fits are then computed in one pass.
    """
    points = task_points_of(spark, base).select("lat", "lng")
    staged = f"{run_dir(spark, 'task-k-sweep')}/points"
    points.write.parquet(staged)
    points = spark.read.parquet(staged)
    models = {k: fit_task_model(points, k=k) for k in ks}
    costs = points.agg(F.count(F.lit(1)).alias("n_points"),
                       *[F.sum(m.nearest_squared_distance()).alias(f"cost_{k}") for k, m in models.items()])
    return costs.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col("n_points"), F.col(f"cost_{k}").alias("cost")) for k in ks
    ])).alias("r")).select("r.k", "r.n_points", "r.cost")


# ---------------------------------------------------------------- scoring new points

def valid_vector_points(vector_lines: DataFrame) -> DataFrame:
    """Vector lines holding exactly two finite numbers, as line_id, lat, lng."""
    parsed = vectors(vector_lines)
    ok = parsed.filter(F.col("valid") & (F.size("features") == 2))
    return ok.select("line_id", F.col("features")[0].alias("lat"), F.col("features")[1].alias("lng"))


def point_cluster_predict(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Assign new points to the nearest centre of the task clustering model."""
    model = _model(spark, task_points_of(spark, base), model_path)
    return model.assign(valid_vector_points(read_table(spark, base, "vector_lines"))) \
                .select("line_id", "lat", "lng", "cluster")


def vector_line_parse(spark: SparkSession, base: str) -> DataFrame:
    """Space-separated numeric vectors of any length, with a validity flag."""
    return vectors(read_table(spark, base, "vector_lines")).select("line_id", "features", "valid")


VECTOR_LINE_PARSE_SQL = """
SELECT line_id, CASE WHEN valid THEN nums END AS features, valid FROM (
  SELECT line_id, nums, list_bool_and(list_transform(nums, lambda x: x IS NOT NULL)) AS valid FROM (
    SELECT line_id, list_transform(string_split(""" + _DUCK_TRIM.format(x="value") + """, ' '),
             lambda p: """ + _DUCK_NUMBER.format(x="p") + """) AS nums
    FROM vector_lines))
"""


VECTOR_SCHEMA = "line_id bigint, value string"


def score_point_stream(stream: DataFrame, model: ClusterModel, out: str, checkpoint: str,
                       trigger: str | None = "1 second"):
    """Score a stream of vector lines with a loaded model.

    Valid points go to `out/valid`, unusable lines to `out/quarantine`; each batch
    replaces its own folders, so a retried batch is not doubled.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = vectors(batch).persist()
        good = parsed.filter(F.col("valid") & (F.size("features") == 2))
        scored = model.assign(good.select("line_id", F.col("features")[0].alias("lat"),
                                          F.col("features")[1].alias("lng")))
        scored.select("line_id", "lat", "lng", "cluster").write.mode("overwrite").parquet(
            batch_folder(f"{out}/valid", batch_id))
        bad = parsed.filter(~(F.col("valid") & (F.size("features") == 2))).select("line_id", "value")
        bad.write.mode("overwrite").parquet(batch_folder(f"{out}/quarantine", batch_id))
        parsed.unpersist()
    return foreach_batch(stream, handle, checkpoint, trigger=trigger)


def point_stream_cluster_assign(spark: SparkSession, base: str, model_path: str | None = None,
                                out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Score a stream of new points with the saved task clustering model.

    Without `model_path` the task clustering job runs first and its saved model is
    used; the stream loads the model once.
    """
    out, checkpoint = places(spark, "point-stream", out, checkpoint)
    if model_path is None:
        model_path = f"{run_dir(spark, 'point-model')}/model"
        run_task_clustering(spark, base, model_path=model_path, report=False)
    model = ClusterModel.load(spark, model_path)
    stream = landed_stream(spark, table_files(base, "vector_lines"), VECTOR_SCHEMA)
    score_point_stream(stream, model, out, checkpoint, trigger=None)
    return spark.read.parquet(f"{out}/valid").select("line_id", "lat", "lng", "cluster")


def task_cluster_status_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per task cluster: tasks, how many are status 0 and 1, and their mean price.

    Profiles what each location group holds; status and price come from the typed
    fields of the same lines (NULL when unparsable, and then not counted).
    """
    records = task_records(read_table(spark, base, "task_lines")).filter("valid")
    model = fit_task_model(records.select("lat", "lng"))
    assigned = model.assign(records)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count(F.when(F.col("status") == 0, 1)).alias("n_status_0"),
        F.count(F.when(F.col("status") == 1, 1)).alias("n_status_1"),
        F.avg("price").alias("avg_price"))


def point_nearest_task_job(spark: SparkSession, base: str) -> DataFrame:
    """The nearest task of every new point, with its distance in kilometres.

    Points and tasks with a latitude beyond the poles are left out. Without any task, the columns
    of the task are NULL.
    """
    on_earth = F.col("lat").between(-90, 90)
    tasks = staged(task_points_of(spark, base).filter(on_earth).select("line_id", "task_id", "lat", "lng"), "task-places")
    points = valid_vector_points(read_table(spark, base, "vector_lines")).filter(on_earth)
    found = nearest(points.withColumnRenamed("line_id", "point_id"), tasks.select(F.col("line_id").alias("target_id"), "lat", "lng"))
    named = found.join(tasks.select(F.col("line_id").alias("target_id"), "task_id"), "target_id")
    return (points.join(named, points["line_id"] == named["point_id"], "left")
            .select("line_id", "lat", "lng", "km", F.col("target_id").alias("task_line_id"), "task_id"))


def point_price_estimate_job(spark: SparkSession, base: str, radius_km: float = 1.0) -> DataFrame:
    """For every new point, how many tasks with a price lie within the radius, and their mean price.

    Points and tasks with a latitude beyond the poles are left out. Every task line counts, copies too;
    without a task in reach the mean is NULL.
    """
    on_earth = F.col("lat").between(-90, 90)
    priced = task_records(read_table(spark, base, "task_lines")).filter(F.col("valid") & on_earth & F.col("price").isNotNull())
    points = staged(valid_vector_points(read_table(spark, base, "vector_lines")).filter(on_earth), "new-points")
    around = totals_within(points.withColumnRenamed("line_id", "point_id"), priced.select("lat", "lng", F.col("price").alias("value")), radius_km)
    return (points.join(around, points["line_id"] == around["point_id"], "left")
            .select("line_id", "lat", "lng", F.coalesce("n", F.lit(0)).alias("n_tasks"), (F.col("total") / F.col("n")).alias("avg_price")))


def task_area_job(spark: SparkSession, base: str, radius_km: float = 0.2) -> DataFrame:
    """The connected area of every task: line_id, area_id (the smallest line_id in it) and n_tasks.

    Tasks within the radius of each other share an area, in any number of steps; areas have any shape and size, and a task
    apart from all others is one of its own. Tasks with a latitude beyond the poles are left out.
    """
    places = staged(task_points_of(spark, base).filter(F.col("lat").between(-90, 90)).select(F.col("line_id").alias("place_id"), "lat", "lng"), "task-places")
    return connected_areas(places, radius_km).toDF("line_id", "area_id", "n_tasks")


# ---------------------------------------------------------------- centres of a stream

GROUP_SCHEMA = "lat double, lng double, weight double"
#: Small groups that each batch is summed up in, and how many are kept before they are summed up again.
BATCH_GROUPS, KEPT_GROUPS = 50, 1000


def summarise_stream(stream: DataFrame, path: str, checkpoint: str, decay: float = 1.0, trigger: str | None = "1 second"):
    """Keep at `path` what is needed to place the centres of task clusters while task lines arrive.

    Each batch is summed up as weighted centres of small groups, which join those of earlier batches; `decay` lessens the
    weights of the earlier ones at every batch. So clusters can change as a whole, which centres moved a little at
    a time can't. A batch saves a version of its own and starts from the version before, so a retried batch counts once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        groups = saved_groups(batch.sparkSession, path, batch_id).withColumn("weight", F.col("weight") * decay) if batch_id else None
        points = task_points(batch).filter("valid").select("lat", "lng", F.lit(1.0).alias("weight")).persist()
        new = points if points.isEmpty() else group_means(points, ("lat", "lng"), BATCH_GROUPS, "weight")
        groups = groups.unionByName(new) if groups else new
        if groups.count() > KEPT_GROUPS:
            groups = group_means(groups, ("lat", "lng"), BATCH_GROUPS, "weight")
        groups.coalesce(1).write.mode("overwrite").parquet(f"{path}/version={batch_id}")
        points.unpersist()
    return foreach_batch(stream, handle, checkpoint, trigger=trigger)


def saved_groups(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The last saved weighted groups, or those saved before a batch."""
    versions = spark.read.schema(f"{GROUP_SCHEMA}, version bigint").parquet(path)
    if before is not None:
        versions = versions.filter(F.col("version") < before)
    last = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(last)).drop("version")


def stream_model(spark: SparkSession, path: str, k: int = TASK_K) -> ClusterModel | None:
    """The cluster centres that the saved groups give; None without any points."""
    groups = saved_groups(spark, path)
    return None if groups.isEmpty() else cluster_groups(groups, ("lat", "lng"), k, "weight")


def task_stream_centers_job(spark: SparkSession, base: str, decay: float = 1.0, out: str | None = None,
                            checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Centres of the task clusters kept over a stream of task lines, with size and cost over the whole table.

    One row per centre, by latitude, then longitude: n_points, the valid lines nearest to it, and
    cost, their summed squared distance in degrees.
    """
    out, checkpoint = places(spark, "task-centres", out, checkpoint)
    stream = landed_stream(spark, table_files(base, "task_lines"), VECTOR_SCHEMA, max_files)
    summarise_stream(stream, out, checkpoint, decay, trigger=None)
    model = stream_model(spark, out)
    if model is None:
        return spark.createDataFrame([], "cluster int, center_lat double, center_lng double, n_points bigint, cost double")
    sizes = model.assign(task_points_of(spark, base)).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum(model.nearest_squared_distance()).alias("cost"))
    return model.centres_frame(spark).join(sizes, "cluster", "left").select(
        "cluster", F.col("center")[0].alias("center_lat"), F.col("center")[1].alias("center_lng"),
        F.coalesce("n_points", F.lit(0)).alias("n_points"), F.coalesce("cost", F.lit(0.0)).alias("cost"))
