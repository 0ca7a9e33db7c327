"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is the set of its ``shingle_words``-word shingles; two documents are linked when the Jaccard
similarity of their sets is at least ``threshold``. Signatures need two permutations only: the first
scatters the shingles over 2**32 places, and the second, shifted by k places, gives coordinate k. Equal
runs of coordinates (bands) put documents into shared buckets.

Documents with equal sets are merged before anything else, so exact copies cost one row each. Within a
bucket no list of pairs is made: one member (the centre) is compared with the others, and linked members
become one component, which settles most groups of near copies. In the buckets that still hold several
components, every member outside the largest one is compared with all others of the bucket, in cells of
bounded size that give only the links found. So no link is lost whatever a bucket's size. All links are
confirmed on full shingle sets.

Odd rows: a null or blank text has an empty set and is linked with nothing; a text of fewer words than a
shingle has its whole word sequence as its only shingle. Repeated rows are exact copies of each other, and
one of them is kept; rows that share an id but not their text are compared like any others.
Rows with a null id are reported as documents of their own. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.llm.components import connected_components
from seatile.llm.words import BETWEEN_SPACES, hashed_words, mix
from seatile.session import materialize

# A pair at similarity 0.8 misses all of 25 bands of 5 coordinates once in 20,000 times.
BANDS, ROWS = 25, 5
_PER_WORD = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
# Documents, and shingles of all of them, on each side of a cell.
CELL_DOCS, CELL_SHINGLES = 256, 2_000_000
# Shingles of a cell that are counted at a time.
_COLUMNS = 4_096
# Shingles whose permuted places are worked on together, so that they stay in the processor's cache.
_CHUNK = 32_768


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct hashed shingles of each text: (first text, bounds, hashes), ascending within a text."""
    for part in hashed_words(texts, BETWEEN_SPACES):
        n_words = np.diff(part.bounds)
        total = len(part.hashes)
        rolled = np.zeros(total, np.uint64)
        for k in range(size):
            rolled[: total - k] += part.hashes[k:] * _PER_WORD[k % 64]
        counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
        for i in np.flatnonzero((n_words > 0) & (n_words < size)).tolist():
            words = part.hashes[part.bounds[i] : part.bounds[i + 1]]
            rolled[part.bounds[i]] = (words * _PER_WORD[: len(words)]).sum() + np.uint64(len(words))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        place = np.arange(bounds[-1]) + np.repeat(part.bounds[:-1] - bounds[:-1], counts)
        shingles = mix(rolled[place])
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[bounds[:-1][counts > 0]] = True
        kept = np.concatenate([[0], np.cumsum(new)])
        yield part.first, kept[bounds], shingles[new]


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit values, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(bounds: np.ndarray, shingles: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """Bucket keys (texts x bands) of non-empty shingle sets."""
    n = len(bounds) - 1
    least = np.full((bands * rows, n), 0xFFFFFFFF, np.uint32)
    scattered = _permute((shingles >> np.uint64(32)).astype(np.uint32))
    for start in range(0, len(scattered), _CHUNK):
        part = scattered[start : start + _CHUNK]
        first = int(np.searchsorted(bounds, start, "right")) - 1
        last = int(np.searchsorted(bounds, start + len(part), "left"))
        heads = np.maximum(bounds[first:last] - start, 0)
        for k in range(bands * rows):
            row = least[k, first:last]
            np.minimum(row, np.minimum.reduceat(_permute(part + np.uint32(k)), heads), out=row)
    keys = np.zeros((n, bands), np.uint64)
    for k in range(bands * rows):
        keys[:, k // rows] = mix(keys[:, k // rows] * np.uint64(0x9E3779B97F4A7C15) + least[k] + np.uint64(k + 1))
    return keys


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, shingles in shingle_sets(batch.column(1), size):
                n = len(bounds) - 1
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                sums = np.zeros((2, n), np.uint64)
                keys = np.zeros((n, BANDS), np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    sums[0, full] = np.add.reduceat(mix(shingles), starts)
                    sums[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
                    keys[full] = band_keys(np.append(starts, bounds[-1]), shingles)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))
                )
                yield pa.record_batch({
                    "id": batch.column(0).slice(first, n),
                    "doc_id": batch.column(2).slice(first, n),
                    "n_shingles": pa.array(counts.astype(np.int64)),
                    "set_1": pa.array(sums[0].view(np.int64)),
                    "set_2": pa.array(sums[1].view(np.int64)),
                    "bands": lists,
                })

    return sign


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, shingles in shingle_sets(batch.column(1), size):
                yield pa.record_batch({
                    "id": batch.column(0).slice(first, len(bounds) - 1),
                    "shingles": pa.ListArray.from_arrays(
                        pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64))
                    ),
                })

    return sets


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * common >= F.lit(round(100 * threshold)) * (F.size("x") + F.size("y") - common))
        .select("a", "b")
    )


def _cell_links(threshold: float):
    percent = round(100 * threshold)

    def links(cell: pa.Table) -> pa.Table:
        """Pairs of components with a link between the two sides of a cell."""
        cell = cell.combine_chunks()
        outer = cell["outer"].to_numpy(zero_copy_only=False)
        component = cell["component"].to_numpy()
        size = pc.list_value_length(cell["shingles"]).to_numpy().astype(np.int64)
        _, column = np.unique(pc.list_flatten(cell["shingles"]).to_numpy(), return_inverse=True)
        row = np.repeat(np.arange(len(size)), size)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        place = np.where(outer, np.cumsum(outer), np.cumsum(~outer)) - 1
        common = np.zeros((int(outer.sum()), int((~outer).sum())))
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            start, end = np.searchsorted(column, [first, first + _COLUMNS])
            rows, columns = row[start:end], column[start:end] - first
            sides = []
            for side, n in zip((outer, ~outer), common.shape):
                has = np.zeros((n, _COLUMNS), np.float32)
                mine = side[rows]
                has[place[rows[mine]], columns[mine]] = 1
                sides.append(has)
            common += sides[0] @ sides[1].T
        union = size[outer][:, None] + size[~outer][None, :] - common
        linked = (100 * common >= percent * union) & (component[outer][:, None] != component[~outer][None, :])
        x, y = np.nonzero(linked)
        pairs = np.unique(np.stack([component[outer][x], component[~outer][y]], axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return links


def _remaining_links(named: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between the components that share a bucket in ``named`` (bucket, id, component)."""
    sized = named.join(sets.select("id", F.size("shingles").alias("n")), "id")
    counts = sized.groupBy("bucket", "component").agg(F.count("*").alias("docs"), F.sum("n").alias("n"))
    largest = counts.groupBy("bucket").agg(
        F.max(F.struct("docs", "n", "component")).alias("top"), F.sum("docs").alias("docs"), F.sum("n").alias("n")
    )

    def cells(docs, shingles):
        return F.ceil(F.greatest(docs / CELL_DOCS, shingles / CELL_SHINGLES, F.lit(1))).cast("int")

    split = largest.select(
        "bucket", F.col("top.component").alias("largest"), cells(F.col("docs"), F.col("n")).alias("inner_parts"),
        cells(F.col("docs") - F.col("top.docs"), F.col("n") - F.col("top.n")).alias("outer_parts"),
    )
    placed = named.join(split, "bucket")

    def own(parts: str):
        return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")

    def every(parts: str):
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    outer = placed.where("component <> largest").select(
        "bucket", "id", "component", F.lit(True).alias("outer"), own("outer_parts").alias("i"), every("inner_parts").alias("j")
    )
    inner = placed.select(
        "bucket", "id", "component", F.lit(False).alias("outer"), every("outer_parts").alias("i"), own("inner_parts").alias("j")
    )
    return (
        outer.unionByName(inner).join(sets, "id").groupBy("bucket", "i", "j")
        .applyInArrow(_cell_links(threshold), "a bigint, b bigint").distinct()
    )


def _merged(component: DataFrame, links: DataFrame) -> DataFrame:
    """``component`` (id, component) after joining the components that ``links`` (a, b) connects."""
    merged = connected_components(materialize(links)).select(F.col("id").alias("component"), F.col("component").alias("into"))
    return materialize(
        component.join(merged, "component", "left").select("id", F.coalesce("into", "component").alias("component"))
    )


def _unsettled(members: DataFrame, component: DataFrame) -> DataFrame:
    """Members (bucket, id, component) of the buckets that hold several components."""
    named = members.join(component, "id")
    several = named.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    return materialize(named.join(several.where("lo < hi").select("bucket"), "bucket", "left_semi"))


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own in every row, written so that it stays the same, and its column."""
    name, taken = "row_number", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return materialize(docs.withColumn(name, F.monotonically_increasing_id())), name


def _grouped_rows(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Groups of the rows ``texts`` (id, text, doc_id), where ``id`` is the row's own number."""
    signed = materialize(
        texts.mapInArrow(
            _signatures(shingle_words),
            "id bigint, doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, bands array<bigint>",
        )
    )
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    same_set = ["set_1", "set_2", "n_shingles"]
    # Equal sets have equal bands, so any row's bands will do.
    distinct = materialize(
        filled.groupBy(*same_set).agg(F.min(F.struct("doc_id", "id")).alias("first")).select(*same_set, "first.id", "first")
    )
    members = filled.join(distinct, [*same_set, "id"], "left_semi").select(F.explode("bands").alias("bucket"), "id")
    shared = members.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    open_ = materialize(members.join(shared.select("bucket"), "bucket", "left_semi").distinct())
    sets = materialize(
        texts.join(open_.select("id").distinct(), "id", "left_semi").select("id", "text")
        .mapInArrow(_sets(shingle_words), "id bigint, shingles array<bigint>")
    )

    component = materialize(sets.select("id", F.col("id").alias("component")))
    centres = open_.groupBy("bucket").agg(F.min("id").alias("centre"))
    component = _merged(component, _verified(
        open_.join(centres, "bucket").where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(),
        sets, threshold,
    ))
    component = _merged(component, _remaining_links(_unsettled(open_, component), sets, threshold))

    # The row with the smallest document id stands for its component.
    heads = component.join(distinct, "id").groupBy("component").agg(F.min("first").alias("head"))
    headed = component.join(heads, "component").select("id", "head")
    distinct = distinct.join(headed, "id", "left").select(*same_set, F.coalesce("head", "first").alias("head"))
    head = F.when(F.col("doc_id").isNotNull(), F.col("head"))
    return signed.drop("bands").join(distinct, same_set, "left").select(
        "id", "doc_id", "n_shingles", F.coalesce(head["doc_id"], "doc_id").alias("component_id"),
        F.coalesce(head["id"] == F.col("id"), F.lit(True)).alias("kept"),
    )


def _texts(numbered: DataFrame, row_col: str, id_col: str, text_col: str) -> DataFrame:
    return numbered.select(
        F.col(row_col).alias("id"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: size of its shingle set, smallest document id it is linked to, and whether it is the one to keep."""
    texts = _texts(*_numbered(docs.select(id_col, text_col)), id_col, text_col)
    return _grouped_rows(texts, shingle_words, threshold).drop("id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns."""
    numbered, row = _numbered(docs)
    groups = _grouped_rows(_texts(numbered, row, id_col, text_col), shingle_words, threshold)
    dropped = groups.where(~F.col("kept")).select(F.col("id").alias(row))
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)
