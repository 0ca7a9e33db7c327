from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seatile.llm.jobs import tokenizer_path
from seatile.llm.matrices import best_fit, pack_matrices
from seatile.llm.packing import assemble_sequences, pack_sequences
from seatile.llm.sharding import assign_shards
from seatile.llm.tokens import encoder

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")


@pytest.fixture(scope="module")
def ids(texts):
    reference = Tokenizer.from_file(tokenizer_path())
    return {i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}


@needs_tokenizer
def test_ids_equal_those_of_the_tokenizers_library():
    reference, fast, rng = Tokenizer.from_file(tokenizer_path()), encoder(tokenizer_path()), random.Random(1)
    parts = ["a", "the", " ", " ", "\n", "\t", ".", "'s", "1", "é", "²", "\x1c", "漢", "<|endoftext|>", "\r", "😀", "-"]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(fast.encode(text), fast.type).tolist() == reference.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_cut_sequences_restore_every_document(documents, texts, ids):
    pieces = pack_sequences(documents, tokenizer_path(), length=64)
    rows = pieces.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert {i: [x for _, part in sorted(p) for x in part] for i, p in by_doc.items()} == ids
    for number, parts in by_sequence.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or number == max(by_sequence)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    whole = assemble_sequences(pieces).orderBy("sequence_id").collect()
    assert sum(len(r.ids) // 4 for r in whole) == sum(map(len, ids.values()))


@needs_tokenizer
def test_matrix_rows_restore_every_document(documents, ids):
    found = defaultdict(list)
    for r in pack_matrices(documents, tokenizer_path(), width=64).collect():
        row, positions, ends = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4"), r.cumulative_lengths
        assert len(row) == 64 and ends[-1] == r.n_tokens and not row[r.n_tokens :].any()
        for k, (doc, start) in enumerate(zip(r.doc_ids, r.starts)):
            found[doc].append((start, row[ends[k] : ends[k + 1]].tolist()))
            assert positions[ends[k] : ends[k + 1]].tolist() == list(range(ends[k + 1] - ends[k]))
    assert {i: [x for _, part in sorted(p) for x in part] for i, p in found.items()} == ids


@needs_tokenizer
def test_no_documents_give_no_tokens(no_documents):
    assert pack_sequences(no_documents, tokenizer_path()).count() == 0
    assert pack_matrices(no_documents, tokenizer_path()).count() == 0


def test_best_fit_equals_a_search_of_all_rows():
    rng = random.Random(5)
    for _ in range(200):
        width = rng.choice([1, 7, 8, 16, 100])
        sizes = [rng.randint(1, width) for _ in range(rng.randint(0, 50))]
        free: list[int] = []
        for size in sorted(sizes, reverse=True):
            space = min((f for f in free if f >= size), default=None)
            if space is not None:
                free.remove(space)
            free.append((width if space is None else space) - size)
        rows = best_fit(sizes, width)
        assert sorted(width - sum(sizes[i] for i in row) for row in rows) == sorted(free)
        assert sorted(i for row in rows for i in row) == list(range(len(sizes)))


def test_shards_are_even_and_slots_gapless(spark, documents, no_documents):
    many = documents.unionByName(spark.createDataFrame([(None, "same", None, None, None, None)] * 40, documents.schema))
    dealt = assign_shards(many, 7).collect()
    slots = defaultdict(list)
    for r in dealt:
        slots[r.shard].append(r.slot)
    assert len(dealt) == many.count() and len(slots) == 7
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(no_documents, 7).count() == 0


def test_one_more_shard_moves_few_documents(spark):
    docs = spark.range(5_000).selectExpr("id as doc_id", "cast(id as string) as text")
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.3 * len(before)
