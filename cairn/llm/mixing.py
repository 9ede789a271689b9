"""Mix sources to target weights: whole epochs of each source, then a weighted sample of it.

The sample follows Efraimidis and Spirakis: each document draws an exponential key, divided by
its quality weight, and the smallest keys are taken until the source's budget of words is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.staging import stage

SHARE = 1.5
MAX_EPOCHS = 2
WEIGHTS = (3, 1, 2)
#: Parts into which the keys of a source are cut, so that no task sorts a whole source.
BUCKETS = 4096


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: str, size: Column) -> Column:
    """From 0.5 to 1: near 1 where the mean length of a word is that of prose, about six characters."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.5), F.exp(-F.abs(F.log(F.greatest(mean, F.lit(0.1)) / 6.5)))), F.lit(1.0))


def sampling_key(weight: Column, seed: int, *identity: str) -> Column:
    """An exponential draw from a hash of the identity, divided by the weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 1) / F.lit(float(2**53 + 1))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source.

    `sizes` has `source, source_size`, a row each. Sources in order of code points, null last,
    get the weights in turn and divide `share` of all words by them. No source gives more than
    `max_epochs` times its size; what it can't give goes to the others by weight. Adds `target`.
    The windows run over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumns({"weight": F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")),
                                 "most": F.col("source_size") * F.lit(float(max_epochs))})
    # Sources fill up in order of most / weight. `level` is what a unit of weight gets if the
    # sources before this one are full; those whose own ratio is below it are full themselves.
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.lit(float(share)) * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = weighed.withColumn("level", level).withColumn("open", F.col("most") >= F.col("weight") * F.col("level"))
    shared = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)
    return leveled.select("source", "source_size", F.coalesce(F.least("most", F.col("weight") * shared["level"]), "most").alias("target"))


def plan_mix(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source the whole epochs to take and the largest key of the sampled rest.

    `docs` has `source, size, key`. Returns the columns of `targets` with `epochs` and `cutoff`
    (-1 if no rest is needed). A document in the middle of which the budget ends is taken if
    more than half of it fits. Bucket sums find the bucket where the budget ends; only that one
    is sorted.
    """
    plan = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    # The name stands in an array, which unlike a null equals itself in joins.
    keyed = docs.select(F.array("source").alias("of"), "size", "key", _bucket(F.col("key")).alias("bucket"))
    sums = keyed.groupBy("of", "bucket").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("of").orderBy("bucket")
    edges = (sums.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
             .join(plan.select(F.array("source").alias("of"), "rest"), "of")
             .filter("before < rest and rest <= before + words"))
    inside = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (keyed.join(edges.select("of", "bucket", "before", "rest"), ["of", "bucket"])
            .withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
            .groupBy("of").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("found"),
                               F.min("bucket").alias("edge")))
    # If not even the first document of the edge bucket fits, all earlier buckets do.
    cutoff = F.when(F.col("rest") <= 0, -1.0).otherwise(F.coalesce("found", _bucket_start(F.col("edge")), F.lit(-1.0)))
    return (plan.withColumn("of", F.array("source")).join(last, "of", "left")
            .select(*plan.columns, cutoff.alias("cutoff")).drop("rest"))


def _bucket(key: Column) -> Column:
    """Even for weights of 0.5, and at most twice as full as the mean for weights up to 1."""
    return F.least(F.floor((1 - F.exp(-key / 2)) * BUCKETS), F.lit(BUCKETS - 1)).cast("int")


def _bucket_start(bucket: Column) -> Column:
    """A key that is at or above those of all earlier buckets and below this one's."""
    return -2 * F.log(1 - bucket / F.lit(float(BUCKETS))) - 1e-12


def sized(docs: DataFrame, seed: int = 0) -> DataFrame:
    """`doc_id, source, size, key` of every document with `doc_id, source, text`."""
    rows = docs.select("doc_id", "source", "text", word_count("text").alias("size"))
    return rows.select("doc_id", "source", "size", sampling_key(quality_weight("text", F.col("size")), seed, "doc_id", "text").alias("key"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    `docs` has `doc_id, source, text`. Returns `doc_id, source, size, key, source_size, target,
    copies`. The same rows and seed give the same mix. Null texts and texts without words have
    size 0; rows that repeat id and text are taken alike.
    """
    return _copies(stage(sized(docs, seed), "document-sizes"), weights, share, max_epochs)


def _copies(rows: DataFrame, weights: tuple, share: float, max_epochs: float) -> DataFrame:
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    plan = stage(plan_mix(rows, stage(targets, "source-targets")), "mix-plan")
    taken = F.col("epochs") + F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0)
    return (rows.join(plan.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
            .withColumn("copies", taken).drop("named", "epochs", "cutoff"))


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS,
                    seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with the columns of `docs`."""
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id", "text", word_count("text").alias("size"))
    rows = stage(rows.select("row", "source", "size", sampling_key(quality_weight("text", F.col("size")), seed, "doc_id", "text").alias("key")), "sized")
    taken = _copies(rows, weights, share, max_epochs).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
