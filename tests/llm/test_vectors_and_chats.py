from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from seatile.llm.chat_format import format_conversations, formatted_text, read_turns
from seatile.llm.jobs import conversation_digests
from seatile.llm.vector_codes import CellSearch, decode_vectors, encode_vectors, fit_codebooks
from seatile.llm.whitening import fit_whitening, identity_error, solve_rows, whiten

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, error string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in clusters, with repeats, nulls, infinities and wrong lengths."""
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (9, 10))
    made = [[float(x) for x in np.float32(centres[i % 9] + rng.normal(0, 0.05, 10))] for i in range(400)]
    made += made[:20] + [[0.0] * 10] * 5 + [[-1e9] * 10]
    made += [None, [], [1.0], [math.nan] * 10, [math.inf] + [0.0] * 9, [None] + [0.0] * 9]
    return [(i, v, None if i % 7 == 0 else i % 3, "x", None) for i, v in enumerate(made, start=5)]


def usable(rows):
    return [r for r in rows if r[1] and len(r[1]) == 10 and all(x is not None and math.isfinite(x) for x in r[1])]


def exhaustive_codes(rows, parts, entries, rounds):
    size = -(-10 // parts)
    whole = {}
    for r in rows:
        steps = [max(-(1 << 24), min(1 << 24, math.floor(x * 256))) for x in r[1]] + [0] * (parts * size - 10)
        whole[r[0]] = [tuple(steps[p * size : (p + 1) * size]) for p in range(parts)]
    books = [[whole[i][p] for i in sorted(whole)[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for cut in whole.values():
                members[nearest(book, cut[p])[1]].append(cut[p])
            for k, found in members.items():
                book[k] = tuple(sum(c) // len(found) for c in zip(*found))
    coded = {i: [nearest(books[p], cut[p]) for p in range(parts)] for i, cut in whole.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in c), sum(d for d, _ in c)) for i, c in coded.items()}


@pytest.mark.parametrize("parts", [5, 4])
def test_codes_equal_those_of_an_exhaustive_search(spark, vectors, parts):
    df = spark.createDataFrame(vectors, VECTORS).repartition(5)
    books = fit_codebooks(df, parts=parts, entries=16)
    expected_books, expected = exhaustive_codes(usable(vectors), parts, entries=16, rounds=2)
    assert books.entries.tolist() == [[list(e) for e in book] for book in expected_books]
    numbers = ",".join(str(x) for book in expected_books for e in book for x in e)
    assert books.sha256() == hashlib.sha256(numbers.encode()).hexdigest()
    codes = encode_vectors(df, books, keep=("vec_id", "label"))
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    given = {r[0]: np.floor(np.clip(np.array(r[1]) * 256, -(2**24), 2**24)) for r in usable(vectors)}
    for r in decode_vectors(codes, books).collect():
        assert ((np.array(r.vector) * 256 - given[r.vec_id]) ** 2).sum() == expected[r.vec_id][1]


def test_cells_keep_every_entry_that_can_be_nearest():
    rng = np.random.default_rng(8)
    entries = rng.integers(-60, 60, (40, 3))
    entries[30:] = entries[:10]
    search = CellSearch(entries)
    points = rng.integers(-90, 90, (5_000, 3))
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    index, distance = search.nearest(points)
    assert (index == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
    assert max(len(found) for found in search.known.values()) < len(entries)


def test_tables_without_usable_vectors_give_no_rows(spark):
    for rows in ([], [(1, None, 1, "", ""), (2, [], 1, "", ""), (3, [math.nan], 1, "", "")]):
        df = spark.createDataFrame(rows, VECTORS)
        assert encode_vectors(df, fit_codebooks(df)).collect() == []
        assert whiten(df, fit_whitening(df)).collect() == []


def test_whitened_vectors_agree_with_the_covariance_matrix(spark, vectors):
    rows = [r for r in vectors if not r[1] or r[1][0] != -1e9]
    df = spark.createDataFrame(rows, VECTORS).repartition(4)
    model = fit_whitening(df, components=6, offset=100_000)
    kept = usable(rows)
    whole = np.floor(np.array([r[1] for r in kept]) * 1024) + 100_000
    centred = whole - whole.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(whole))
    variances, directions = variances[::-1], directions.T[::-1]
    assert np.allclose(model.variances, variances[:6], rtol=1e-9)
    assert np.allclose(model.explained, variances[:6] / variances.sum(), rtol=1e-9)
    assert identity_error(df, model) < 1e-9
    found = {(r.vec_id, r.component): r for r in whiten(df, model).collect()}
    assert len(found) == 6 * len(kept)
    for component in range(6):
        expected = centred @ directions[component] / np.sqrt(variances[component])
        got = np.array([found[r[0], component + 1].whitened for r in kept])
        assert np.allclose(got, expected, atol=1e-8) or np.allclose(got, -expected, atol=1e-8)
    sums = [int(x) for x in whole.sum(axis=0)]
    for r, x in zip(kept, whole.tolist()):
        assert int(found[r[0], 1].deviation) == sum((len(kept) * int(a) - s) ** 2 for a, s in zip(x, sums))


def test_directions_without_variance_are_no_components(spark):
    rng = np.random.default_rng(5)
    flat = rng.normal(0, 1, (200, 3)) @ rng.normal(0, 1, (3, 3))
    rows = [(i, [float(a), float(b), float(c), 1.0, float(round(a * 64) / 64), 0.0], 0, "", "") for i, (a, b, c) in enumerate(flat)]
    df = spark.createDataFrame(rows, VECTORS)
    model = fit_whitening(df, steps=64)
    assert 3 <= len(model.variances) <= 4 and identity_error(df, model) < 1e-6
    same = spark.createDataFrame([(i, [0.5, 0.25], 0, "", "") for i in range(9)], VECTORS)
    assert whiten(same, fit_whitening(same)).count() == 0


def test_triangular_solve_undoes_the_factor():
    rng = np.random.default_rng(2)
    factor = np.triu(rng.normal(0, 1, (7, 7))) + 5 * np.eye(7)
    rows = rng.normal(0, 1, (30, 7))
    assert np.allclose(solve_rows(rows @ factor, factor), rows)


MARKS = ["[INST]", "[/INST]", " [/INST]", "[INST] ", "</s>", "<s>", "[SYS] ", " [/SYS]", "[TURN]", "[TEXT]", "[/TURN]", "\\", "[", "<", "/s>",
         "[\\INST]", "<\\/s>", "<\\\\/s>", " ", "\n", "é", "😀", "$1", "ok"]


@pytest.fixture(scope="module")
def chats():
    """Made-up conversations whose texts and roles are full of the template's own marks."""
    rng = random.Random(6)
    roles = ["user", "assistant", "system", "tool", None, "", "[TEXT]x", "a[/TURN]"]
    rows = []
    for chat in range(300):
        for turn in range(rng.randint(1, 6)):
            text = None if rng.random() < 0.05 else "".join(rng.choices(MARKS, k=rng.randint(0, 7)))
            rows.append((chat, turn, rng.choice(roles), text, "x"))
    return rows + [(300, 0, "user", "long " * 200_000 + "</s>", "x"), (301, None, "assistant", "last", "x"), (301, 5, "user", "first", "x")]


def test_formatted_conversations_read_back_as_they_were(spark, chats):
    turns = spark.createDataFrame(chats, "conv_id bigint, turn bigint, role string, text string, segments string").repartition(6)
    formatted = format_conversations(turns)
    expected = defaultdict(list)
    for chat, turn, role, text, _ in sorted(chats, key=lambda r: (r[0], r[1] is None, r[1] or 0)):
        expected[chat].append((role or "", text or ""))
    rows = formatted.select("conv_id", "segments", read_turns(formatted_text(formatted.segments)).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in rows} == expected
    for r in rows:
        said = [s.text for s in r.segments if s.loss]
        assert [re.sub(r"([\[<])\\(\\*/?(?:INST|SYS|TURN|TEXT|s)[\]>])", r"\1\2", s) for s in said] == [
            text for role, text in expected[r.conv_id] if role == "assistant"
        ]


def test_digests_of_conversations(spark, chats):
    turns = spark.createDataFrame(chats, "conv_id bigint, turn bigint, role string, text string, segments string")
    expected = defaultdict(lambda: ["", "", 0])
    for chat, turn, role, text, _ in sorted(chats, key=lambda r: (r[0], r[1] is None, r[1] or 0)):
        expected[chat][0] += f"{role or ''}\n{text or ''}\n"
        expected[chat][1] += (text or "") if role == "assistant" else ""
        expected[chat][2] += 1

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(turns).collect()} == {
        chat: (n, digest(all_), len(said), digest(said)) for chat, (all_, said, n) in expected.items()
    }
    assert conversation_digests(turns.limit(0)).collect() == []
