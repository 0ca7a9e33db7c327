"""Language-model scores of documents: stupid backoff over n-grams, counted on the corpus itself.

The probability of a word after the words before it is how often they occur together per occurrence of
those before. Where that was never seen, one word less of context is used, at a discount, down to the
word's own frequency. What a document says itself doesn't count: its own occurrences are taken off every
count, so copied boilerplate scores high and private noise scores low.

Counts are a join in packed form. Documents are held in blocks; a block sends each of its distinct n-grams
once, to the partition that their hash belongs to. There the blocks' counts are added up, and what other
blocks counted goes back to the blocks that asked. So a word that stands in every document moves once per
block and no table of counts is ever held in one place. N-grams travel as their partition and 40
more bits of their hash: of the million or so that meet there, about one in a million shares its count with
another.

Odd rows: null and blank texts have no words and a null score. Repeated rows are scored each, and count as
other documents for each other. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.llm.words import ALPHANUMERIC, hashed_words, mix, slices, text_bytes
from seatile.session import shared_folder

DISCOUNT = 0.4
# Text per block; counts that one partition adds up at a time.
BLOCK_BYTES = 5_000_000
BUCKET_KEYS = 1_500_000
# Bits of an n-gram's hash that tell it from others in its bucket.
KEY_BITS = 40

SCORES = "doc_id bigint, n_words bigint, log_probability double, unseen_pairs bigint, score double"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        offsets, _ = text_bytes(batch.column(1))
        for first, last in slices(offsets, BLOCK_BYTES):
            rows = batch.slice(first, last - first)
            n_words = sum(len(part.hashes) for part in hashed_words(rows.column(1), ALPHANUMERIC))
            yield pa.record_batch({
                "block": pa.array([number], pa.int64()),
                "ids": pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                "texts": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(1)),
                "n_words": pa.array([n_words], pa.int64()),
            })
            number += 1


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The document of every word, and hashes of the n-grams of 1 to ``order`` words that end with it.

    Where a document has too few words before, the hash is 0.
    """
    docs, grams = [], [[] for _ in range(order)]
    for part in hashed_words(texts, ALPHANUMERIC):
        sizes = np.diff(part.bounds)
        place = np.arange(len(part.hashes)) - np.repeat(part.bounds[:-1], sizes)
        docs.append(np.repeat(np.arange(part.first, part.first + len(part)), sizes))
        longer = part.hashes
        grams[0].append(longer)
        for before in range(1, order):
            previous = np.concatenate([longer[:1], longer[:-1]])
            longer = np.where(place >= before, mix(previous * np.uint64(0x9E3779B97F4A7C15) + part.hashes), np.uint64(0))
            grams[before].append(longer)
    return np.concatenate(docs), [np.concatenate(g) for g in grams]


def _bucket_ends(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys start and end in the sorted ``keys``."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))


def _packed_keys(keys: np.ndarray, buckets: int) -> bytes:
    """The sorted keys of one bucket as steps from each to the next, in as few bytes as the greatest needs.

    The first byte tells how many; the first step is the lowest key itself. Keys are cut to ``KEY_BITS``
    beyond those that all keys of the bucket share.
    """
    shared = buckets.bit_length() - 1
    cut = (keys << np.uint64(shared)) >> np.uint64(64 - KEY_BITS)
    # The range of a bucket may pass a power of two once, where the cut keys start again from 0.
    steps = np.diff(cut, prepend=np.uint64(0)) & np.uint64((1 << KEY_BITS) - 1)
    width = max(1, (int(steps.max()).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpacked_keys(packed: bytes) -> np.ndarray:
    width = packed[0]
    steps = np.zeros(((len(packed) - 1) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(packed, np.uint8, len(steps) * width, offset=1).reshape(-1, width)
    return np.cumsum(steps.view(np.uint64).ravel()) & np.uint64((1 << KEY_BITS) - 1)


def _packed(numbers: np.ndarray) -> bytes:
    """Counts as one byte each, followed by eight bytes for every count that needs more."""
    return np.minimum(numbers, 255).astype(np.uint8).tobytes() + numbers[numbers >= 255].astype("<i8").tobytes()


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    numbers = np.frombuffer(packed, np.uint8, n).astype(np.int64)
    numbers[numbers == 255] = np.frombuffer(packed, "<i8", offset=n)
    return numbers


def _requests(buckets: int, order: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block"), batch.column("texts")):
                keys, counts = np.unique(np.concatenate(_grams(texts.values, order)[1]), return_counts=True)
                ends = _bucket_ends(keys, buckets)
                spans = [(b, ends[b], ends[b + 1]) for b in range(buckets) if ends[b] < ends[b + 1]]
                yield pa.record_batch({
                    "bucket": pa.array([b for b, _, _ in spans], pa.int32()),
                    "block": pa.array([block.as_py()] * len(spans), pa.int64()),
                    "keys": pa.array([_packed_keys(keys[i:j], buckets) for _, i, j in spans], pa.binary()),
                    "counts": pa.array([_packed(counts[i:j]) for _, i, j in spans], pa.binary()),
                })

    return ask


def _add_up(table: pa.Table) -> pa.Table:
    """What other blocks counted, per block that asked: a bit for each key they have, and these keys' counts."""
    keys = [_unpacked_keys(packed) for packed in table.column("keys").to_pylist()]
    sizes = [len(part) for part in keys]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpacked(c, n) for c, n in zip(table.column("counts").to_pylist(), sizes)])
    others = np.bincount(place, counts)[place].astype(np.int64) - counts
    ends = np.cumsum([0, *sizes])
    parts = [others[i:j] for i, j in zip(ends[:-1], ends[1:])]
    return pa.table({
        "block": table.column("block"),
        "bucket": table.column("bucket"),
        "size": pa.array(sizes, pa.int32()),
        "known": pa.array([np.packbits(part > 0).tobytes() for part in parts], pa.binary()),
        "others": pa.array([_packed(part[part > 0]) for part in parts], pa.binary()),
    })


def _answered(answers: list[dict], counts: np.ndarray) -> np.ndarray:
    """The total of each of a block's keys: its own ``counts`` plus what other blocks answered."""
    totals, start = counts.astype(np.float64), 0
    for answer in sorted(answers, key=lambda a: a["bucket"]):
        known = np.flatnonzero(np.unpackbits(np.frombuffer(answer["known"], np.uint8), count=answer["size"]))
        totals[start + known] += _unpacked(answer["others"], len(known))
        start += answer["size"]
    return totals


def _own(docs: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How often each gram occurs in its own document."""
    _, place, counts = np.unique(docs * (int(grams.max(initial=0)) + 1) + grams, return_inverse=True, return_counts=True)
    return counts[place]


def _stored_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents, written once in buckets of their number, so that answers come to them.

    Joining answers to a bucketed table shuffles only the answers; the texts stay where they are.
    """
    spark = docs.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    (
        docs.mapInArrow(_blocks, "block bigint, ids array<bigint>, texts array<string>, n_words bigint")
        .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
        .option("path", shared_folder(spark, "stage")).saveAsTable(name)
    )
    blocks = spark.table(name)
    # Only the catalog's entry goes; the frame keeps reading the files.
    spark.sql(f"DROP TABLE {name}")
    return blocks


def _scores(total_words: int, order: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, answers in zip(*(batch.column(c) for c in ("ids", "texts", "answers"))):
                docs, grams = _grams(texts.values, order)
                _, place, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
                totals = _answered(answers.as_py() or [], counts)
                sizes = np.bincount(docs, minlength=len(texts.values))
                shorter = likely = unseen_pairs = None
                for gram, at in zip(grams, np.split(place, order)):
                    others = np.maximum(totals[at] - _own(docs, at), 0)
                    if shorter is None:
                        # A word that no other document has counts as seen once.
                        likely = np.minimum(np.maximum(others, 1) / np.maximum(total_words - sizes[docs], 1), 1)
                    else:
                        context = np.concatenate([[0.0], shorter[:-1]])[: len(others)]
                        seen = (gram != 0) & (others > 0) & (context > 0)
                        backed_off = np.where(gram != 0, DISCOUNT, 1.0) * likely
                        likely = np.where(seen, np.minimum(others / np.maximum(context, 1), 1), backed_off)
                        if unseen_pairs is None:
                            unseen_pairs = np.bincount(docs, ~seen & (gram != 0), minlength=len(sizes))
                    shorter = others
                logs = np.bincount(docs, np.log10(likely), minlength=len(sizes))
                yield pa.record_batch({
                    "doc_id": ids.values,
                    "n_words": pa.array(sizes.astype(np.int64)),
                    "log_probability": pa.array(logs),
                    "unseen_pairs": pa.array(unseen_pairs.astype(np.int64)),
                    "score": pa.array(logs / np.maximum(sizes, 1), mask=sizes == 0),
                })

    return score


def backoff_scores(docs: DataFrame, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: words, log10 probability, unseen word pairs, and log10 probability per word.

    ``order`` is the number of words in the longest n-grams, at least 2. Each word more adds about one and a
    half times the size of the corpus to what is shuffled.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    blocks = _stored_blocks(docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit(""))))
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    buckets = order * total // BUCKET_KEYS + 1
    answers = (
        blocks.select("block", "texts")
        .mapInArrow(_requests(buckets, order), "bucket int, block bigint, keys binary, counts binary")
        .groupBy("bucket").applyInArrow(_add_up, "block bigint, bucket int, size int, known binary, others binary")
        .groupBy("block").agg(F.collect_list(F.struct("bucket", "size", "known", "others")).alias("answers"))
    )
    return blocks.join(answers.hint("shuffle_hash"), "block", "left").select("ids", "texts", "answers").mapInArrow(_scores(total, order), SCORES)
