"""Toxicity scores from a weighted finite-state pattern grammar.

Words are read as symbols (insult, threat, target, negation, reported speech, end of clause, other) and
run through four small transducers at once. Each follows one pattern and says how much an abusive word
counts in its present state: more when it is aimed at someone or announced as a threat, less when it is
negated or reported. A clause scores the sum of its weighted abusive words, so a listed word means
nothing outside the clause it stands in.

Which words and word beginnings are abusive, and how strongly, is learned from labelled documents, and
so is the step from clause scores to a probability. The fit uses at most ``max_rows`` labelled documents
of either class; scoring reads every document whole.

Odd rows: null and empty texts score as texts without a match. Labels that are null, or whose document
is missing, are ignored. Without toxic labels, or without clean ones, nothing is learned and every score
is 0. Repeated rows are scored each. Only the id, the text and the label are read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, INTENT, END = range(8)

# Words that steer the grammar, in English, French, German and Spanish.
THREATS = "kill hurt beat destroy tuer frapper töten schlagen matar pegar"
TARGETS = "you your they them he she tu toi vous du dich euch ihr sie tú te usted ustedes ellos"
NEGATIONS = "not no never nobody isn't pas jamais aucun nicht nie kein keine nunca jamás ningún"
REPORTS = "said says called wrote quoted claimed dit appelé écrit sagte nannte schrieb dijo llamó escribió"
INTENTS = "will gonna shall must vais va werde wird voy vas"
_SYMBOL = {
    word: symbol
    for symbol, words in (
        (THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (INTENT, INTENTS)
    )
    for word in words.split()
} | {mark: END for mark in ".!?;\n"}

_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
# Lengths of the word beginnings that can enter the lexicon.
STEM_LENGTHS = (4, 5, 6)


def _recent(symbol: int, on: int, factor: float, reach: int) -> dict:
    """A transducer that weighs symbol ``on`` by ``factor`` for ``reach`` words after ``symbol``."""
    table = {}
    for state in range(reach + 1):
        for read in range(8):
            following = reach if read == symbol else 0 if read == END else max(0, state - 1)
            table[state, read] = following, factor if state and read == on else 1.0
    return table


def _compose(machines: list[dict]) -> dict[int, list[tuple[int, float]]]:
    """One transducer that runs all ``machines`` side by side and multiplies their weights."""
    states = list(product(*(sorted({s for s, _ in m}) for m in machines)))
    number = {state: k for k, state in enumerate(states)}
    table = {}
    for state in states:
        row = []
        for read in range(8):
            steps = [m[s, read] for m, s in zip(machines, state)]
            row.append((number[tuple(n for n, _ in steps)], math.prod(w for _, w in steps)))
        table[number[state]] = row
    return table


GRAMMAR = _compose([
    _recent(TARGET, INSULT, 1.5, 3),
    _recent(INTENT, THREAT, 3.0, 2),
    _recent(NEGATION, INSULT, 0.6, 2),
    _recent(REPORT, INSULT, 0.7, 4),
])
THREAT_WEIGHT = 0.5


@dataclass
class ToxicityModel:
    """Learned abusive words and beginnings (ending in ``*``) with weights, and the final logistic step."""

    lexicon: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = ()

    def weight(self, word: str) -> float:
        """The weight of ``word`` as an insult: its own or that of its heaviest listed beginning."""
        found = [self.lexicon.get(word, 0.0)]
        found += [self.lexicon.get(word[:n] + "*", 0.0) for n in STEM_LENGTHS if len(word) >= n]
        return max(found)


class _Symbols(dict):
    """Word to (symbol, weight), filled as words appear and emptied when it grows large."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> tuple[int, float] | None:
        if len(self) > 300_000:
            self.clear()
        weight = self.model.weight(word)
        symbol = INSULT if weight else _SYMBOL.get(word, OTHER)
        self[word] = found = (symbol, weight or THREAT_WEIGHT) if symbol else None
        return found


def clause_scores(text: str | None, symbols: _Symbols) -> tuple[list[float], int]:
    """Scores of the clauses with abusive words, and the number of tokens."""
    read = [symbols[t] for t in _TOKEN.findall((text or "").lower())]
    if not any(s is not None and s[0] in (INSULT, THREAT) for s in read):
        return [], len(read)
    scores, state, clause = [], 0, 0.0
    for step in read:
        symbol, weight = step or (OTHER, 0.0)
        state, factor = GRAMMAR[state][symbol]
        if symbol in (INSULT, THREAT):
            clause += weight * factor
        elif symbol == END and clause:
            scores.append(clause)
            clause = 0.0
    return [*scores, clause] if clause else scores, len(read)


def _features(text: str | None, symbols: _Symbols) -> tuple[float, float, float]:
    """Heaviest clause, all clauses together, and weight per hundred words."""
    scores, n = clause_scores(text, symbols)
    if not scores:
        return 0.0, 0.0, 0.0
    return math.log1p(max(scores)), math.log1p(sum(scores)), math.log1p(100 * sum(scores) / (n + 20))


def _pattern_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents hold each word and beginning, summed up as far as memory allows."""
    counts: tuple[Counter, Counter] = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        batch = pa.record_batch({
            "pattern": pa.array(names, pa.string()),
            "toxic": pa.array([counts[1][x] for x in names], pa.int64()),
            "clean": pa.array([counts[0][x] for x in names], pa.int64()),
        })
        counts[0].clear()
        counts[1].clear()
        return batch

    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = set(_TOKEN.findall((text.as_py() or "").lower()))
            stems = {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) >= n}
            counts[label].update(words | stems)
            if len(counts[0]) + len(counts[1]) > 400_000:
                yield flush()
    yield flush()


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Ridge logistic regression by Newton steps; classes weigh the same."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - y)) + ridge * np.r_[0, w[1:]] * 0.01
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * ridge * 0.01
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, lexicon_size: int = 2_000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of those documents.

    At most ``max_rows`` documents of either class are used, drawn by a hash of their id. Two thirds give
    the lexicon, the rest the final logistic step, so words that only fit the sample don't count there. The
    lexicon holds the ``lexicon_size`` patterns that tell the classes apart best.
    """
    order = F.xxhash64(F.col("doc_id"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null").distinct()
    drawn = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(max_rows) for k in (0, 1)]
    drawn = F.broadcast(drawn[0].unionByName(drawn[1]))  # bounded by max_rows
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").persist()
    for_words = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.lit(3)) > 0
    sizes = {r.toxic: r.n for r in sample.where(for_words).groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        sample.unpersist()
        return ToxicityModel()
    share = n_toxic / (n_toxic + n_clean)
    patterns = (
        sample.where(for_words).select("text", "toxic")
        .mapInArrow(_pattern_counts, "pattern string, toxic bigint, clean bigint")
        .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (n_clean + 1.0))
    # Twice the log-likelihood gained by telling the classes apart; 20 is far beyond chance for one pattern.
    total = F.col("toxic") + F.col("clean")
    gain = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / total / share)
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / total / (1 - share))).otherwise(0.0)
    )
    chosen = (
        patterns.where("toxic > 0").select("pattern", weight.alias("weight"), gain.alias("gain"))
        .where("gain > least(20.0, 4.0 * %d) and weight > 2.5" % n_toxic)
        .orderBy(F.desc("gain"), "pattern").limit(lexicon_size)
    )
    model = ToxicityModel({r.pattern: r.weight for r in chosen.collect() if r.pattern not in _SYMBOL})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _Symbols(model)
        for batch in batches:
            rows = [_features(t.as_py(), symbols) for t in batch.column("text")]
            columns = dict(zip("abc", map(list, zip(*rows)))) if rows else dict.fromkeys("abc", [])
            yield pa.record_batch(
                {k: pa.array(v, pa.float64()) for k, v in columns.items()} | {"toxic": batch.column("toxic")}
            )

    held = sample.where(~for_words).select("text", "toxic").mapInArrow(measure, "a double, b double, c double, toxic int")
    rows = np.array([tuple(r) for r in held.collect()], float).reshape(-1, 4)
    sample.unpersist()
    if len(set(rows[:, 3])) < 2:  # too few labels for a separate fit: any heavy clause counts
        rows = np.array([[0, 0, 0, 0], [2, 2, 2, 1]], float)
    model.coefficients = tuple(_logistic(rows[:, :3], rows[:, 3]).tolist())
    return model


def toxicity_score(text: str | None, model: ToxicityModel, symbols: _Symbols) -> float:
    if not model.coefficients:
        return 0.0
    z = model.coefficients[0] + sum(w * x for w, x in zip(model.coefficients[1:], _features(text, symbols)))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its probability of being toxic."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _Symbols(model)
        for batch in batches:
            scores = [toxicity_score(t.as_py(), model, symbols) for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(score, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _Symbols(model)
        for batch in batches:
            keep = [toxicity_score(t.as_py(), model, symbols) < threshold for t in batch.column(at)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
