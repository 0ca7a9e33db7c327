from __future__ import annotations

import hashlib
import random
from itertools import combinations

from pyspark.sql import functions as F

from seatile.llm import near_duplicates
from seatile.llm.components import connected_components
from seatile.llm.decontaminate import contamination_report, drop_contaminated
from seatile.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.conftest import alphanumeric, spaced


def groups_by_brute_force(texts, size, threshold):
    sets = {}
    for i, text in texts:
        words = spaced(text)
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(sets, 2):
            common = len(sets[a] & sets[b])
            linked = common and common >= threshold * len(sets[a] | sets[b])
            if linked and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def test_groups_equal_those_of_all_pairs(documents, texts):
    for size, threshold in ((4, 0.8), (2, 0.9)):
        found = near_duplicate_groups(documents, size, threshold).collect()
        assert {tuple(r) for r in found} == groups_by_brute_force(texts, size, threshold)
        assert len(found) == len(texts)


def test_large_group_of_copies_close_to_the_threshold(spark, monkeypatch):
    """Most pairs share buckets, and about half of them are just too different to be linked."""
    monkeypatch.setattr(near_duplicates, "CELL_DOCS", 60)
    rng = random.Random(8)
    base = [f"w{k}" for k in range(90)]
    copies = []
    for i in range(300):
        words = list(base)
        for at in rng.sample(range(90), rng.choice([1, 2, 3, 4])):
            words[at] = f"new{i}x{at}"
        copies.append((i, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(copies, "doc_id bigint, text string"), 4, 0.8).collect()
    expected = groups_by_brute_force(copies, 4, 0.8)
    assert len({row[2] for row in expected}) > 20
    assert {tuple(r) for r in found} == expected


def test_one_of_each_group_stays_with_all_columns(documents, texts):
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    expected = {i for i, _, _, first in groups_by_brute_force(texts, 5, 0.8) if first}
    assert {r.doc_id for r in kept.collect()} == expected


def test_rows_that_share_an_id(spark):
    """A document loaded twice stays once, and a text of its own stays whatever its id."""
    twice, other, own = "a b c d e f g", "p q r s t u v", "one text that no other row has"
    rows = [(5, twice), (5, twice), (3, other), (7, other), (7, own)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert sorted(tuple(r) for r in drop_near_duplicates(docs).collect()) == [(3, other), (5, twice), (7, own)]
    found = sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect())
    assert found == [(3, 3, True), (5, 5, False), (5, 5, True), (7, 3, False), (7, 7, True)]


def test_empty_table_and_null_ids(spark, no_documents):
    assert near_duplicate_groups(no_documents).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")], "doc_id bigint, text string")
    found = near_duplicate_groups(rows).collect()
    assert [(r.doc_id, r.component_id, r.kept) for r in sorted(found, key=str)] == [(1, 1, True), (None, None, True), (None, None, True)]


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    others = [(100, i) for i in range(90, 100)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = connected_components(spark.createDataFrame(chain + others, "a bigint, b bigint"))
    expected = {i: 1 for i in range(2, 41)} | {i: 90 for i in range(91, 101)} | {201: 200, 202: 200}
    assert {r.id: r.component for r in found.collect()} == expected


def passages(spark):
    long = "river stone light market water glass north under over after the of and 42 x1 river light"
    rows = [(1, long), (2, long), (3, "short passage"), (4, None), (5, ""), (None, "rare thing here")]
    return spark.createDataFrame(rows, "item_id bigint, text string"), [(i, t) for i, t in rows]


def hits_by_brute_force(text, items, window):
    words, hit, found = alphanumeric(text), set(), set()
    for item, passage in items:
        of_item = alphanumeric(passage)
        size = min(window, len(of_item))
        for k in range(len(of_item) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == of_item[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_passages_are_found_wherever_they_stand(spark, documents, texts):
    items, rows = passages(spark)
    planted = [(900, "Before. " + rows[0][1].upper() + ", after!"), (901, "a SHORT passage " + "filler " * 60), (902, "a rare thing here")]
    extra = spark.createDataFrame([(i, t, None, None, None, None) for i, t in planted], documents.schema)
    found = {r.doc_id: r for r in contamination_report(documents.unionByName(extra), items).collect()}
    assert len(found) == len(texts) + len(planted)
    for i, text in [*texts, *planted]:
        n_words, n_hit, ids = hits_by_brute_force(text[:3_000] if text and len(text) > 40_000 else text, rows, 13)
        if text is None or len(text) <= 40_000:
            assert (found[i].n_words, found[i].n_hit) == (n_words, n_hit)
        assert found[i].n_items == len(ids)
        assert found[i].items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert found[900].contaminated and found[900].longest_match == 17
    assert not found[901].contaminated and found[901].n_hit == 2
    kept = drop_contaminated(documents.unionByName(extra), items)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.contaminated}


def test_long_copies_are_measured_and_placed_in_every_document(spark):
    passage = " ".join(f"w{k * k % 9973}" for k in range(3_000))
    docs = spark.createDataFrame(
        [(1, "x y " + passage), (2, passage + " z"), (3, "a b c " + " ".join(passage.split()[100:150]) + " d " + " ".join(passage.split()[:20])), (4, "clean")],
        "doc_id bigint, text string",
    )
    items = spark.createDataFrame([("long", passage), ("other", "some other words")], "item_id string, text string")
    found = {r.doc_id: (r.longest_match, r.match_start, r.match_item) for r in contamination_report(docs, items).collect()}
    assert found == {1: (3_000, 2, "long"), 2: (3_000, 0, "long"), 3: (50, 3, "long"), 4: (0, None, None)}


def test_nothing_to_look_for(documents, no_documents, spark):
    items, _ = passages(spark)
    assert contamination_report(no_documents, items).count() == 0
    assert drop_contaminated(documents, items.where(F.lit(False))).count() == documents.count()
