"""Dealing documents into shards with a consistent-hash ring of bounded loads.

Every shard stands at many places of a ring (virtual nodes), and every document at the place its id
hashes to. A document goes to the next shard clockwise; where that shard is full, it continues to the
one after. With capacities that add up to the number of documents, shards differ by one document at
most, and a changed number of shards moves few documents beyond those that must move.

The ring has a fixed number of cells. Documents are counted per cell in one aggregation, the walk around
the ring is done on those counts, and each document finds its shard by its rank within its cell. Cells
are split further by a hash of the whole row, so that a key that many rows share is spread over tasks.
Only DataFrame functions run on the documents.

Odd rows: a null text has size 1 and no checksum. Null ids share one place of the ring. Repeated rows
are dealt out each. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatile.session import materialize

CELLS = 512
SLICES = 8
VIRTUAL_NODES = 32


def ring(shards: int, cells: int = CELLS, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Places of all virtual nodes as (cell, shard), clockwise."""
    def place(shard: int, copy: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{copy}".encode()).digest()[:8], "big")

    nodes = sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))
    return [(p * cells >> 64, s) for p, s in nodes]


def deal(counts: dict[tuple[int, int], int], shards: int, cells: int = CELLS) -> list[tuple[int, int, int, int, int, int]]:
    """Walk the ring: which ranks of each (cell, slice) go to which shard, and to which slots.

    Rows are (cell, slice, first rank, end rank, shard, first slot). In each turn, every cell that still
    has documents asks the next virtual node clockwise.
    """
    total = sum(counts.values())
    free = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    nodes = ring(shards, cells)
    at, first = {}, 0
    for cell in range(cells):
        while first < len(nodes) and nodes[first][0] < cell:
            first += 1
        at[cell] = first
    waiting = [(cell, part, 0, n) for (cell, part), n in sorted(counts.items()) if n]
    dealt, turn = [], 0
    while waiting:
        still = []
        for cell, part, done, n in waiting:
            shard = nodes[(at[cell] + turn) % len(nodes)][1]
            take = min(n - done, free[shard])
            if take:
                dealt.append((cell, part, done, done + take, shard, used[shard]))
                free[shard] -= take
                used[shard] += take
            if done + take < n:
                still.append((cell, part, done + take, n))
        waiting, turn = still, turn + 1
    return dealt


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
    cells: int = CELLS, slices: int = SLICES,
) -> DataFrame:
    """Per document: size in bytes plus one, checksum of the text, shard, and gapless slot within the shard."""
    text = F.col(text_col)
    row = F.xxhash64("doc_id", "size", "text_crc32")
    placed = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
        .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells)).cast("int"))
        .withColumn("slice", F.pmod(row, F.lit(slices)).cast("int"))
    )
    # At most cells x slices rows.
    counts = {(r.cell, r.slice): r["count"] for r in placed.groupBy("cell", "slice").count().collect()}
    dealt = docs.sparkSession.createDataFrame(
        deal(counts, shards, cells), "cell int, slice int, first long, end long, shard int, slot long"
    )
    order = Window.partitionBy("cell", "slice").orderBy(row, "doc_id", "size", "text_crc32")
    ranked = placed.withColumn("rank", F.row_number().over(order) - 1)
    return (
        ranked.join(F.broadcast(dealt), ["cell", "slice"])
        .where("rank >= first and rank < end")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
    )
