"""Packing documents into training sequences of fixed length: concatenate and cut.

All token ids stand in one line, each document followed by an end id, and the line is cut every
``length`` ids; only the last sequence can be short. Two passes find each document's place in the line:
the first writes token ids with their offset within the task's partition, the second adds the total of
all partitions before it. Only those totals, one number per partition, pass through the driver, and no
token is shuffled. A document longer than a sequence gives as many pieces as it needs.

Odd rows: null and empty texts consist of the end id alone. Repeated rows are packed each. Rows with a
null id are packed like others. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.llm.tokens import encoder
from seatile.session import materialize

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _tokenized(tokenizer: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.type).tobytes()
        place, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            # Small steps keep a batch of long documents from being held twice.
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                ids = [encode.encode(t.as_py()) + end for t in rows.column(1)]
                sizes = np.array([len(x) // encode.type.itemsize for x in ids], np.int64)
                places = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.record_batch({
                    "doc_id": rows.column(0),
                    "part": pa.array(np.full(len(ids), part, np.int32)),
                    "place": pa.array(places),
                    "n": pa.array(sizes),
                    "ids": pa.array(ids, pa.binary()),
                })

    return tokenize


def pack_sequences(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents with their place in the packed sequences.

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all its ids; ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit values. Pieces of one ``sequence_id``, by ``offset``,
    make the sequence.
    """
    tokens = materialize(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
            _tokenized(tokenizer, end_id), "doc_id bigint, part int, place bigint, n bigint, ids binary"
        )
    )
    totals = tokens.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    before, base = 0, {}
    for row in totals:
        base[row.part] = before
        before += row.n

    id_type = encoder(tokenizer).type

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                n = rows.column("n").to_numpy()
                at = rows.column("place").to_numpy() + np.array([base[p] for p in rows.column("part").to_pylist()], np.int64)
                pieces = np.where(n > 0, (at + n - 1) // length - at // length + 1, 0)
                doc = np.repeat(np.arange(len(n)), pieces)
                sequence = at[doc] // length + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = np.maximum(at[doc], sequence * length)
                end = np.minimum(at[doc] + n[doc], (sequence + 1) * length)
                wide = np.frombuffer(b"".join(rows.column("ids").to_pylist()), id_type).astype("<u4")
                # Pieces follow one another without gaps, so their ends are the offsets of a binary column.
                bounds = np.concatenate([[0], np.cumsum(end - begin)]) * 4
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id").take(pa.array(doc)),
                    "start": pa.array(begin - at[doc]),
                    "length": pa.array(end - begin),
                    "doc_tokens": pa.array(n[doc]),
                    "sequence_id": pa.array(sequence),
                    "offset": pa.array(begin - sequence * length),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(wide)]
                    ),
                })

    return tokens.mapInArrow(cut, PIECES)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its ids, and the lengths of the document pieces in it."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        pieces.groupBy("sequence_id").agg(ordered.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate("pieces.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )
