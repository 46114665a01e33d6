"""Place rows in shards by a weighted hash tree.

A row descends from the top of the tree (regions, their racks, their shards). At
each level every child draws a number from a hash of the row's key and the
child's name, and the smallest one, divided by the child's weight, wins. A
child's weight is the sum of its shards' weights. So if weights change, rows
move only into subtrees that gained weight and out of those that lost some. All
work is done by SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import new_work_dir

Tree = Mapping[str, Mapping[str, Mapping[int, float]]]  # weight of each shard by region, rack and number
LEVELS = ("region", "rack", "shard")


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight, in regions of ``racks`` full racks; the last ones may be smaller."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for n in range(shards):
        rack = n // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[n] = 1.0
    return tree


def with_own_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    Only this region is new at the top, so rows move into the new shard and
    nowhere else. In a rack that has others, it would raise the weight of its
    rack and region, and some of the rows that these attract would go to the others.
    """
    return {**tree, f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def drawn(key: Column, children: Mapping[str, float]) -> Column:
    """Name of the child that wins the row: shares follow the weights, whatever the other children are."""
    def draw(name: str, weight: float) -> Column:
        # 53 bits of the hash, moved off zero, are an even number between 0 and 1.
        even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(even) / weight).alias("draw"), F.lit(name).alias("name"))

    return F.array_min(F.array(*(draw(n, w) for n, w in sorted(children.items()) if w > 0)))["name"]


def descend(key: Column, tree: Tree) -> tuple[Column, Column, Column]:
    """Region, rack and shard of a key. Keys equal as text share a shard; null is a key like any other."""
    key = key.cast("string")
    racks = {g: {r: sum(own.values()) for r, own in inner.items()} for g, inner in tree.items()}
    region = drawn(key, {g: sum(r.values()) for g, r in racks.items()})

    def among(parent: Column, choices: Mapping[str, Mapping[str, float]]) -> Column:
        out = F.lit(None).cast("string")
        for name, children in choices.items():
            if any(w > 0 for w in children.values()):
                out = F.when(parent == name, drawn(key, children)).otherwise(out)
        return out

    rack = among(F.col("_region"), racks)
    shard = among(F.concat_ws("/", "_region", "_rack"),
                  {f"{g}/{r}": {str(s): w for s, w in own.items()} for g, inner in tree.items() for r, own in inner.items()})
    return region, rack, shard.cast("int")


def place(rows: DataFrame, tree: Tree, key: str = "doc_id", names: tuple[str, str, str] = LEVELS) -> DataFrame:
    """``rows`` with the region, rack and shard of each; columns of these names are replaced. Nothing is moved."""
    region, rack, shard = descend(F.col("_key"), tree)
    kept = [c for c in rows.columns if c not in names]
    return (rows.select(F.struct(*kept).alias("_row"), F.col(key).alias("_key"))
            .withColumn("_region", region).withColumn("_rack", rack).withColumn("_shard", shard)
            .select("_row.*", *(F.col(f"_{level}").alias(name) for level, name in zip(LEVELS, names, strict=True))))


def number_slots(placed: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``placed`` with the place of each row in its shard, from 0 without gaps.

    The rows are stored once and keep the order in which they were stored. Each
    stored part is numbered on its own, after the rows of the parts before it, so no task
    holds a shard, and neither a repeated key nor a large shard is a burden.
    A column of the name ``slot`` is replaced.
    """
    spark = placed.sparkSession
    path = new_work_dir(spark, "shards")
    kept = [c for c in placed.columns if c != slot]
    (placed.select(F.struct(*kept).alias("_row"), F.col(shard).alias("_shard"), F.monotonically_increasing_id().alias("_at"))
     .write.parquet(path))
    part = F.shiftright("_at", 33)  # the number of the task that stored the row
    rows = spark.read.parquet(path).withColumn("_part", part)
    earlier = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_shard", "_part").agg(F.count("*").alias("_n"))
              .select("_shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    own = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy("_at"))
    return (rows.withColumn("_own", own).join(starts, ["_shard", "_part"])
            .select("_row.*", (F.col("_start") + F.col("_own") - 1).alias(slot)))


def write_shards(rows: DataFrame, tree: Tree, path: str, key: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write ``rows`` as Parquet into one folder per region, rack and shard under the new folder ``path``.

    Large shards are written by as many tasks as there are input partitions; files hold at most ``rows_per_file`` rows.
    """
    place(rows, tree, key).write.option("maxRecordsPerFile", rows_per_file).partitionBy(*LEVELS).parquet(path)
