"""Token matrices for training: whole documents packed into rows of fixed width, with little padding.

Best fit, longest first: each piece goes to the row whose free space fits it most closely. A segment tree
over the possible amounts of free space finds that row in a few steps. Documents longer than a row are
split into full rows and a rest; nothing is cut off. Each task packs its own documents in groups, so rows
never wait for other tasks and memory stays bounded.

A row comes with the cumulative lengths of its segments and with positions that start again at 0 in each
segment, so attention can be kept within documents.

Odd rows: null and empty texts consist of the end id alone. Repeated rows are packed each. Columns other
than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.llm.tokens import encoder

# Tokens packed together. More would hardly reduce the padding.
GROUP_TOKENS = 8_000_000
ROWS = (
    "sequence_id bigint, ids binary, n_tokens int, cumulative_lengths array<int>, positions binary, "
    "doc_ids array<bigint>, starts array<bigint>"
)


class FreeSpace:
    """Rows by free space: finds the least free space that still holds a piece."""

    def __init__(self, width: int) -> None:
        self.leaves = 1 << width.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, space: int, row: int) -> None:
        self.rows.setdefault(space, []).append(row)
        self._count(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(free space, row) of the closest fit for ``size``, removed from the tree; none if none fits."""
        node = size + self.leaves
        if not self.tree[node]:
            # Up to the first right neighbour that holds a row, then down its left side.
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.tree[2 * node])
        space = node - self.leaves
        self._count(space, -1)
        return space, self.rows[space].pop()

    def _count(self, space: int, change: int) -> None:
        node = space + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1


def best_fit(sizes: list[int], width: int) -> list[list[int]]:
    """Rows of piece numbers; every size is between 1 and ``width``."""
    free, rows = FreeSpace(width), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[piece]
        if found := free.take(size):
            space, row = found
            rows[row].append(piece)
        else:
            space, row = width, len(rows)
            rows.append([piece])
        if space > size:
            free.add(space - size, row)
    return rows


def pack_matrices(
    docs: DataFrame, tokenizer: str, width: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows of ``width`` token ids, padded with ``end_id``.

    ``ids`` and ``positions`` are little-endian unsigned 32-bit values. Segment k of a row is document
    ``doc_ids[k]`` from its token ``starts[k]`` on, and ends before ``cumulative_lengths[k + 1]``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows = best_fit([len(p[2]) for p in pieces], width)
            for first in range(0, len(rows), 1000):
                part = [[pieces[i] for i in row] for row in rows[first : first + 1000]]
                ids = np.full((len(part), width), end_id, "<u4")
                positions = np.zeros((len(part), width), "<u4")
                ends = []
                for k, row in enumerate(part):
                    at, bounds = 0, [0]
                    for _, _, tokens in row:
                        ids[k, at : at + len(tokens)] = tokens
                        positions[k, at : at + len(tokens)] = np.arange(len(tokens))
                        at += len(tokens)
                        bounds.append(at)
                    ends.append(bounds)
                yield pa.record_batch({
                    "sequence_id": pa.array(range(next_id, next_id + len(part)), pa.int64()),
                    "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                    "n_tokens": pa.array([e[-1] for e in ends], pa.int32()),
                    "cumulative_lengths": pa.array(ends, pa.list_(pa.int32())),
                    "positions": pa.array([x.tobytes() for x in positions], pa.binary()),
                    "doc_ids": pa.array([[p[0] for p in row] for row in part], pa.list_(pa.int64())),
                    "starts": pa.array([[p[1] for p in row] for row in part], pa.list_(pa.int64())),
                })
                next_id += len(part)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.append(np.frombuffer(encode.encode(text.as_py()), encode.type), encode.type.type(end_id))
                pieces += [(doc, start, tokens[start : start + width]) for start in range(0, len(tokens), width)]
                held += len(tokens)
                if held >= GROUP_TOKENS:
                    yield from flush()
                    pieces, held = [], 0
        yield from flush()

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(pack, ROWS)
