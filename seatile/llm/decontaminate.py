"""Finding passages of test sets in training documents with suffix arrays.

Each task sorts the word suffixes of its own documents (a shard) and binary-searches every suffix of
the test items in them, which gives all places where a window of it occurs. Windows that follow each other
in both texts are one verbatim match, so its whole length and place are known. Documents stay in their partitions: nothing is shuffled, and a copied passage costs the
same however many documents hold it.

A word is a run of ASCII letters and digits and non-ASCII characters, A-Z lower-cased. A window is
``window`` consecutive words of an item, or all words of a shorter item. A document is contaminated when
windows cover at least ``min_share`` of its words.

Odd rows: a null or empty text has no words, so such documents are clean and such items match nothing.
Repeated documents and items are each reported. Null item ids are left out of the list of items, though
their windows count as hits. Columns other than the id and the text are ignored or passed through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.llm.words import ALPHANUMERIC, hashed_words

# Words sorted together; three ranks below 2**21 fit one 64-bit sort key.
SHARD_WORDS = 1_000_000
# Bytes of item text that one broadcast block may hold. Larger test sets take several blocks.
BLOCK_BYTES = 32_000_000

REPORT = (
    "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean, "
    "longest_match bigint, match_start bigint, match_item string"
)


def suffix_array(ranks: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` ranks; ranks are 1 or more."""
    n, known = len(ranks), 1
    padded = np.zeros(n + 2 * max(depth, 1) + 2, np.int64)
    padded[:n] = ranks
    while True:
        key = (padded[:n] << 42) | (padded[known : known + n] << 21) | padded[2 * known : 2 * known + n]
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[0], rank[1:] = 1, key[1:] != key[:-1]
        np.cumsum(rank, out=rank)
        known *= 3
        if known >= depth or rank[-1] == n:
            return order
        padded[order] = rank


def is_contaminated(n_hit: int, n_words: int, min_share: float) -> bool:
    return n_hit > 0 and n_hit / n_words >= min_share


class ItemSuffixes:
    """All suffixes of one block of test items, in the form in which shards are searched."""

    def __init__(self, item_ids: list, texts: list[str | None], window: int) -> None:
        self.item_ids = item_ids
        words, items, length = [], [], []
        for part in hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC):
            for i in range(len(part)):
                n = int(part.bounds[i + 1] - part.bounds[i])
                words.append(part.hashes[part.bounds[i] : part.bounds[i + 1]])
                items.append(np.full(n, part.first + i))
                length.append(np.arange(n, 0, -1))
        self.words = np.concatenate([*words, np.zeros(0, np.uint64)]).astype(np.uint64)
        self.item = np.concatenate([*items, np.zeros(0, np.int64)]).astype(np.int64)
        # Words from here to the item's end, and the words of the window that starts here (0: none does).
        left = np.concatenate([*length, np.zeros(0, np.int64)]).astype(np.int64)
        whole = np.concatenate([*(np.full(len(x), len(x)) for x in length), np.zeros(0, np.int64)]).astype(np.int64)
        size = np.minimum(window, whole)
        self.window = np.where(left >= size, size, 0)
        self.left = np.minimum(left, window)
        self.depth = int(self.left.max(initial=0))

    def search(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place in ``shard`` where a window starts, and the suffix whose window it is.

        Hash 0 in ``shard`` ends a document.
        """
        names, ranks = np.unique(shard, return_inverse=True)
        ranks = ranks.astype(np.int64) + 1
        places = suffix_array(ranks, self.depth)
        at = np.searchsorted(names, self.words)
        own = np.where(names[np.minimum(at, len(names) - 1)] == self.words, at + 1, -1)
        heads = ranks[places]
        low, high = np.searchsorted(heads, own, "left"), np.searchsorted(heads, own, "right")
        n = len(shard)
        padded = np.concatenate([ranks, np.zeros(self.depth + 1, np.int64)])
        first, last = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        active, depth = np.flatnonzero(high > low), 1
        while len(active):
            full = active[self.window[active] == depth]
            first[full], last[full] = low[full], high[full]
            active = active[self.left[active] > depth]
            want = own[active + depth]
            lo, hi = low[active], high[active]
            low[active] = _bound(padded, places, depth, want, lo, hi, n)
            high[active] = _bound(padded, places, depth, want + 1, low[active], hi, n)
            active = active[(high[active] > low[active]) & (want > 0)]
            depth += 1
        found = np.flatnonzero(last > first)
        many = last[found] - first[found]
        steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return places[np.repeat(first[found], many) + steps], np.repeat(found, many)

    def matches(self, where: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unbroken matches that the windows at ``where`` make up: start, length in words and item of each."""
        order = np.lexsort((where, where - suffix))
        where, suffix = where[order], suffix[order]
        item = self.item[suffix]
        broken = (np.diff(where) != 1) | (np.diff(suffix) != 1) | (np.diff(item) != 0)
        firsts = np.flatnonzero(np.concatenate([[True], broken]))
        lasts = np.concatenate([firsts[1:], [len(where)]]) - 1
        return where[firsts], where[lasts] + self.window[suffix[lasts]] - where[firsts], item[firsts]


def _bound(ranks, places, depth, want, low, high, n):
    """First position in each [low, high) of the suffix array whose word at ``depth`` is ``want`` or more."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = low < high
        if not open_.any():
            return low
        middle = (low + high) // 2
        less = ranks[places[np.minimum(middle, n - 1)] + depth] < want
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)


def _scan(texts: pa.Array, blocks: list) -> Iterator[dict]:
    """Match figures of each text, in order."""
    for part in hashed_words(texts, ALPHANUMERIC):
        n_texts = len(part)
        counts = np.diff(part.bounds)
        # A zero between documents keeps matches inside them.
        owner = np.repeat(np.arange(n_texts), counts)
        spread = np.zeros(len(part.hashes) + n_texts, np.uint64)
        spread[np.arange(len(part.hashes)) + owner] = part.hashes
        text_of = np.repeat(np.arange(n_texts), counts + 1)
        cover = np.zeros(len(spread) + 1, np.int64)
        longest: dict[int, tuple] = {}
        items: dict[int, set] = {}
        for block in blocks:
            tests: ItemSuffixes = block.value
            if not len(tests.words):
                continue
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for start in range(0, len(spread), SHARD_WORDS):
                # Shards overlap by the longest suffix, so no match is cut; a place counts in one shard.
                shard = spread[start : start + SHARD_WORDS + tests.depth]
                where, suffix = tests.search(shard)
                suffix, where = suffix[where < SHARD_WORDS], where[where < SHARD_WORDS] + start
                found.append((where, suffix))
            where, suffix = (np.concatenate(parts) for parts in zip(*found))
            if not len(where):
                continue
            np.add.at(cover, where, 1)
            np.add.at(cover, where + tests.window[suffix], -1)
            pairs = np.unique(text_of[where] * len(tests.item_ids) + tests.item[suffix])
            for pair in pairs.tolist():
                text, item = divmod(pair, len(tests.item_ids))
                items.setdefault(text, set()).add(tests.item_ids[item])
            begin, length, item = tests.matches(where, suffix)
            # One match per text, the longest; of equally long ones the first.
            order = np.lexsort((begin, -length, text_of[begin]))
            texts_hit, best = np.unique(text_of[begin[order]], return_index=True)
            for text, k in zip(texts_hit.tolist(), order[best].tolist()):
                if length[k] > longest.get(text, (0,))[0]:
                    longest[text] = (int(length[k]), int(begin[k] - part.bounds[text] - text), tests.item_ids[item[k]])
        covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
        ends = part.bounds + np.arange(n_texts + 1)
        hits = covered[ends[1:]] - covered[ends[:-1]]
        for i in range(n_texts):
            yield {
                "n_words": int(counts[i]),
                "n_hit": int(hits[i]),
                "items": sorted(str(x) for x in items.get(i, ()) if x is not None),
                "longest": longest.get(i, (0, None, None)),
            }


def _broadcast_items(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> list:
    """The test items as broadcast blocks of bounded size."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = int(size // BLOCK_BYTES) + 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
    sent = []
    for k in range(n_blocks):
        rows = items.where(block == k).collect()
        tests = ItemSuffixes([r.id for r in rows], [r.text for r in rows], window)
        sent.append(benchmark.sparkSession.sparkContext.broadcast(tests))
    return sent


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """Per document: words, words inside test windows, items with occurring windows, and the longest match.

    ``longest_match`` counts the words of the longest passage shared with an item, 0 where no window occurs;
    ``match_start`` is the number of words before it in the document.
    """
    blocks = _broadcast_items(benchmark, window, item_col, "text")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_scan(batch.column(1), blocks))
            hits, words = [r["n_hit"] for r in rows], [r["n_words"] for r in rows]
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_words": pa.array(words, pa.int64()),
                "n_hit": pa.array(hits, pa.int64()),
                "n_items": pa.array([len(r["items"]) for r in rows], pa.int64()),
                "items_sha256": pa.array([hashlib.sha256(",".join(r["items"]).encode()).hexdigest() for r in rows]),
                "contaminated": pa.array([is_contaminated(h, w, min_share) for h, w in zip(hits, words)], pa.bool_()),
                "longest_match": pa.array([r["longest"][0] for r in rows], pa.int64()),
                "match_start": pa.array([r["longest"][1] for r in rows], pa.int64()),
                "match_item": pa.array([None if r["longest"][2] is None else str(r["longest"][2]) for r in rows], pa.string()),
            })

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(report, REPORT)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05,
    text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    blocks = _broadcast_items(benchmark, window, item_col, "text")
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _scan(batch.column(at), blocks)
            keep = [not is_contaminated(r["n_hit"], r["n_words"], min_share) for r in found]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
