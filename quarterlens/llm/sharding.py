"""Move a sharded corpus to a new number of equal shards, moving as few bytes as possible."""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterlens.llm.scratch import stored
from quarterlens.sources.tables import new_folder

ROW_BYTES = 16
# Transfers move whole blocks; the corpus is cut into about this many, over all its shards.
BLOCKS = 8192
# A shard is written by one task for each so many bytes.
TASK_BYTES = 256 << 20


def with_old_shard(docs: DataFrame) -> DataFrame:
    """``docs`` with ``old_shard``: the number of the input file that holds the row, by file name."""
    path = F.col("_metadata.file_path")
    files = sorted(r[0] for r in docs.select(path).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "old_shard int, _file string")
    return docs.withColumn("_file", path).join(F.broadcast(numbers), "_file").drop("_file")


def plan_transfers(blocks: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """New shard of each block (id, old shard, bytes): a minimum-cost flow of bytes.

    Old shard i feeds new shard i at no cost and any other at its bytes. A
    flow that first fills the free arcs, up to an equal capacity, and sends
    only what is left over into the shards with room has the least cost:
    no flow can keep more in place. Blocks are whole, so shards end up within
    about one block of their capacity.
    """
    capacity = sum(size for *_, size in blocks) / shards
    room = [capacity] * shards
    target: dict[int, int] = {}
    moving = []
    by_old = defaultdict(list)
    for block, old, size in blocks:
        by_old[old].append((-size, block))
    for old, own in by_old.items():
        for size, block in sorted(own):
            if old < shards and -size <= room[old]:
                room[old] += size
                target[block] = old
            else:
                moving.append((size, block))
    free = [(-space, shard) for shard, space in enumerate(room)]
    heapq.heapify(free)
    for size, block in sorted(moving):
        space, shard = free[0]
        target[block] = shard
        heapq.heapreplace(free, (space - size, shard))
    return target


def reshard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes; return the rows as stored.

    ``docs`` names each row's present shard in ``old_shard`` (null: in none yet). A row counts its
    text's UTF-8 bytes (a null text none) and ``ROW_BYTES``. Blocks group rows
    of a shard by text, so equal texts stay together; a block that is too large, such
    as many copies of one text, is divided by id. Shards that gain or lose a
    row are written anew, as ``shard=N`` folders; the others stay as they are.
    Added columns, in place of any of that name: ``shard`` and ``slot``, a row's place in its shard from 0.
    """
    docs = docs.drop("shard", "slot").withColumn("old_shard", F.coalesce("old_shard", F.lit(-1)))
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long")
    text_hash, id_hash = F.xxhash64(F.coalesce(text_col, F.lit(""))), F.xxhash64(id_col, F.lit(1))
    keys = ["old_shard", "_block", "_part"]
    sizes = stored(docs.select("old_shard", size.alias("size"), text_hash.alias("text"), id_hash.alias("id")),
                   "row-sizes")
    old = sizes.agg(F.count_distinct("old_shard"), F.sum("size")).first()
    per_shard = -(-BLOCKS // max(1, old[0]))
    largest = max(1, (old[1] or 0) // BLOCKS * 2)

    def block(column):
        return F.pmod(column, F.lit(per_shard)).cast("int")

    crowded = (sizes.groupBy("old_shard", block(F.col("text")).alias("_block")).agg(F.sum("size").alias("size"))
               .where(F.col("size") > largest)
               .select("old_shard", "_block", F.ceil(F.col("size") / largest).alias("_parts")))
    crowded = stored(crowded, "crowded-blocks")  # at most half as many rows as blocks

    def placed(rows: DataFrame, text, ident) -> DataFrame:
        rows = rows.withColumn("_block", block(text)).join(
            F.broadcast(crowded), ["old_shard", "_block"], "left")
        return rows.withColumn("_part", F.pmod(ident, F.coalesce("_parts", F.lit(1))).cast("int"))

    found = placed(sizes, F.col("text"), F.col("id")).groupBy(*keys).agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).orderBy(*keys).collect()
    target = plan_transfers([(i, r["old_shard"], r["size"]) for i, r in enumerate(found)], shards)
    filled, plan, changed = [0] * shards, [], set()
    for i, r in enumerate(found):
        plan.append((r["old_shard"], r["_block"], r["_part"], i, target[i], filled[target[i]]))
        filled[target[i]] += r["n"]
        if target[i] != r["old_shard"]:
            changed |= {target[i], r["old_shard"]}
    moves = docs.sparkSession.createDataFrame(
        plan, "old_shard int, _block int, _part int, _unit int, shard int, _first long")
    tasks = 1 + (old[1] or 0) // shards // TASK_BYTES
    order = Window.partitionBy("shard", "_task", "_unit").orderBy(id_col, text_hash)

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("slot", F.col("_first") + F.row_number().over(order) - 1).select(
            *docs.columns, "shard", "slot")

    rows = (placed(docs, text_hash, id_hash).join(F.broadcast(moves), keys)
            .withColumn("_task", F.col("_unit") % tasks))
    touched = F.col("shard").isin(*changed) if changed else F.lit(False)
    path = new_folder(docs.sparkSession, "shards")
    written = numbered(rows.where(touched).repartition("shard", "_task"))
    written.write.partitionBy("shard").parquet(path)
    moved = docs.sparkSession.read.schema(written.schema).parquet(path).select(written.columns)
    return moved if len(changed) >= shards else moved.unionByName(numbered(rows.where(~touched)))
