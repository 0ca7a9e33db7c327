"""Compressing vectors to short codes: each part of a vector is replaced by its nearest codebook entry.

Vectors become whole numbers and are cut into equal parts. Every part position has a codebook of its own,
refined by a few rounds of assigning all parts and averaging them. Everything is counted in whole numbers, so
any partitioning gives the same codes.

The nearest entry is found through a grid. A part's coarse cell is hashed; the first part in a cell compares
the cell's box with the codebook and remembers the entries that can be nearest to some point of it. An entry
is left out when even its least distance to the box exceeds another's greatest distance, so it never wins.
Only the remembered entries are then measured exactly, and results equal an exhaustive search.

Tasks add up parts per codebook entry before anything is shuffled; only the codebooks, whose size is set by
parameters, pass through the driver.

Odd rows: vectors that are null, hold null or non-finite numbers, or differ in length from most others are
left out. A length that the parts don't divide is filled up with zeros, which changes no distance. Components
beyond 2**24 steps count as 2**24. Repeated rows are coded each. With fewer vectors than entries the codebook
is shorter; without vectors there are no rows. Further columns are only returned if named in ``keep``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.llm.vectors import common_length, finite_rows, is_finite

CELLS_PER_AXIS = 8
# Cells whose entries one task remembers per part position; beyond that it starts anew.
CACHED_CELLS = 200_000
_LARGEST = 1 << 24


@dataclass(frozen=True)
class Codebooks:
    """Entries by part position: ``entries[part, entry]`` is a vector part in whole steps of ``1 / steps``."""

    entries: np.ndarray
    length: int
    steps: int

    @property
    def code_type(self) -> str:
        return "u1" if self.entries.shape[1] <= 256 else ">u2"

    def sha256(self) -> str:
        """Digest of all numbers in order, as decimal text joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _parts(matrix: np.ndarray, parts: int, steps: int) -> np.ndarray:
    """Whole-number parts of every vector: rows x parts x components."""
    whole = np.clip(np.floor(matrix * steps), -_LARGEST, _LARGEST).astype(np.int64)
    size = -(-whole.shape[1] // parts)
    return np.pad(whole, ((0, 0), (0, parts * size - whole.shape[1]))).reshape(len(whole), parts, size)


class CellSearch:
    """Finds the nearest entry of one codebook, remembering per grid cell which entries can win there."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.width = max(1, int(np.ptp(entries, axis=0).max()) // CELLS_PER_AXIS)
        self.known: dict[bytes, np.ndarray] = {}

    def _contenders(self, cells: np.ndarray) -> list[np.ndarray]:
        low = (cells * self.width)[:, None]
        high = low + self.width - 1
        least = (np.maximum(0, np.maximum(low - self.entries, self.entries - high)) ** 2).sum(axis=2)
        greatest = (np.maximum(abs(self.entries - low), abs(high - self.entries)) ** 2).sum(axis=2)
        return [np.flatnonzero(row) for row in least <= greatest.min(axis=1, keepdims=True)]

    def _remembered(self, cells: np.ndarray) -> list[np.ndarray]:
        if len(self.known) > CACHED_CELLS:
            self.known.clear()
        keys = [cell.tobytes() for cell in cells]
        new = [i for i, key in enumerate(keys) if key not in self.known]
        for start in range(0, len(new), 1_000):
            some = new[start : start + 1_000]
            self.known.update(zip((keys[i] for i in some), self._contenders(cells[some])))
        return [self.known[key] for key in keys]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of every point's nearest entry, the lowest on ties, and the squared distance to it."""
        cells, cell = np.unique(points // self.width, axis=0, return_inverse=True)
        lists = self._remembered(cells)
        sizes = np.array([len(found) for found in lists])
        counts = sizes[cell]
        first = np.cumsum(counts) - counts
        within = np.arange(counts.sum()) - np.repeat(first, counts)
        entry = np.concatenate(lists)[np.repeat((np.cumsum(sizes) - sizes)[cell], counts) + within]
        distance = ((np.repeat(points, counts, axis=0) - self.entries[entry]) ** 2).sum(axis=1)
        # Distance and index in one number: the least has the lowest index among equal distances.
        best = np.minimum.reduceat(distance * len(self.entries) + entry, first)
        return best % len(self.entries), best // len(self.entries)


def _totals(books: Codebooks):
    """Per task, the number and sum of the parts nearest to each entry."""
    parts, entries, size = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [CellSearch(book) for book in books.entries]
        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros((parts, entries, size), np.int64)
        for _, matrix in finite_rows(batches, books.length):
            whole = _parts(matrix, parts, books.steps)
            for part, search in enumerate(searches):
                nearest, _ = search.nearest(whole[:, part])
                counts[part] += np.bincount(nearest, minlength=entries)
                np.add.at(sums[part], nearest, whole[:, part])
        part, entry, place = (axis.ravel() for axis in np.indices(sums.shape))
        used = counts[part, entry] > 0
        yield pa.record_batch({
            "part": pa.array(part[used], pa.int32()),
            "entry": pa.array(entry[used], pa.int32()),
            "place": pa.array(place[used], pa.int32()),
            "parts": counts[part, entry][used],
            "total": sums.ravel()[used],
        })

    return add_up


def fit_codebooks(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    steps: int = 256,
) -> Codebooks:
    """Codebooks of all vectors, starting from the parts of the ``entries`` vectors with the lowest ids."""
    length = common_length(vectors, vector_col)
    column = F.col(vector_col)
    first = (
        vectors.where(is_finite(column, length))
        .select(F.col(id_col).alias("id"), column.cast("array<double>").alias("vector"))
        .orderBy("id", "vector").limit(entries).collect()
    )
    start = np.array([row.vector for row in first], np.float64).reshape(len(first), length)
    books = Codebooks(_parts(start, parts, steps).transpose(1, 0, 2).copy(), length, steps)
    for _ in range(rounds if first else 0):
        totals = (
            vectors.select(column)
            .mapInArrow(_totals(books), "part int, entry int, place int, parts bigint, total bigint")
            .groupBy("part", "entry", "place").agg(F.sum("parts").alias("parts"), F.sum("total").alias("total"))
        )
        refined = books.entries.copy()
        for row in totals.collect():
            refined[row.part, row.entry, row.place] = row.total // row.parts
        books = Codebooks(refined, length, steps)
    return books


def encode_vectors(
    vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """The columns of ``keep``, each vector's ``code`` (two hex digits a part, four beyond 256 entries) and its squared ``error`` in steps."""
    kind, parts = books.code_type, len(books.entries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [CellSearch(book) for book in books.entries if len(book)]
        for rows, matrix in finite_rows(batches, books.length):
            whole = _parts(matrix, parts, books.steps)
            found = [search.nearest(whole[:, part]) for part, search in enumerate(searches)]
            codes = np.stack([index for index, _ in found], axis=1).astype(kind)
            yield pa.record_batch(
                [*rows.columns[:-1], pa.array([code.tobytes().hex() for code in codes]), sum(error for _, error in found)],
                names=[*keep, "code", "error"],
            )

    kept = vectors.select(*keep)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema)
    return vectors.select(*keep, vector_col).mapInArrow(encode, f"{schema}, code string, error bigint")


def decode_vectors(codes: DataFrame, books: Codebooks, id_col: str = "vec_id") -> DataFrame:
    """The vectors that codes stand for: ``id_col`` and ``vector``."""
    parts = np.arange(len(books.entries))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = bytes.fromhex("".join(batch.column(1).to_pylist()))
            index = np.frombuffer(raw, books.code_type).reshape(-1, len(parts))
            found = books.entries[parts, index].reshape(len(index), -1)[:, : books.length] / books.steps
            yield pa.record_batch([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], names=[id_col, "vector"])

    kind = codes.schema[id_col].dataType.simpleString()
    return codes.select(id_col, "code").mapInArrow(decode, f"`{id_col}` {kind}, vector array<double>")
