"""Assign documents to shards by a hierarchical weighted hash tree.

Shards stand in racks and racks in regions. From the top down, every child draws an exponential
number from a hash of the document and its own name, divided by its weight, the sum of the shards
below it; the smallest draw wins. A subtree whose weight grows only takes documents in, and one
whose weight and siblings stay the same passes on just what reaches it, so a change moves no
document between subtrees that it doesn't touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.staging import stage

RACK_SHARDS = 4
REGION_RACKS = 2

#: A tree: regions by name, each with racks by name, each with weights by shard number.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int) -> Tree:
    """Shards of equal weight, four to a rack and two racks to a region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // RACK_SHARDS
        tree.setdefault(f"region-{rack // REGION_RACKS}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_own_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, which takes documents only into that shard."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def draw(tree: Tree, key: Column) -> Column:
    """Column of the shard that the tree gives a key. Null keys all go to one shard."""
    return _descend(tree, key, "")


def _descend(node: dict, key: Column, path: str) -> Column:
    children = {name: child for name, child in node.items() if _weight(child) > 0}
    if not children:
        raise ValueError(f"no shard with a weight above zero under {path or 'the tree'!r}")

    def lot(name: str | int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + 1) / F.lit(float(2**53 + 1))
        return -F.log(uniform) / _weight(children[name])

    lots = [F.struct(lot(name).alias("lot"), F.lit(i).alias("child")) for i, name in enumerate(children)]
    won = F.array_min(F.array(*lots))["child"]
    below = [_descend(child, key, f"{path}/{name}") if isinstance(child, dict) else F.lit(name).cast("int") for name, child in children.items()]
    return F.element_at(F.array(*below), won + 1) if not isinstance(next(iter(children.values())), dict) else _chosen(won, below)


def _chosen(won: Column, below: list[Column]) -> Column:
    """Only the winner's subtree is evaluated."""
    column = F.when(won == 0, below[0])
    for i, child in enumerate(below[1:], 1):
        column = column.when(won == i, child)
    return column


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Shard, place in the shard and shard after growth of every document.

    `docs` has `doc_id` and `text`. Returns `doc_id, size` (UTF-8 bytes of the text plus one),
    `text_crc32` (0 for null texts), `shard`, `slot` (from 0 without gaps in each shard) and
    `grown_shard`, which the tree `grown` gives. Repeated ids share a shard but not a slot.
    """
    rows = stage(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), draw(tree, F.col("doc_id")).alias("shard"),
        draw(grown, F.col("doc_id")).alias("grown_shard")), "shards")
    # Rows are numbered within the part of the input that they were read from; a part begins
    # where the earlier ones end. So no task has to sort a whole shard.
    rows = rows.withColumn("part", F.shiftright("row_id", 33))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    begins = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("begin"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row_id"))
    return (rows.join(begins, ["shard", "part"]).withColumn("slot", (F.col("begin") + number - 1).cast("long"))
            .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"))
