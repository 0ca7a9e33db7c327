"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

Fixed patterns (e-mail addresses, IPv4 addresses, card numbers passing the Luhn check, international
phone numbers) always count. Many ways of writing personal data escape them: ``name [at] host [dot] org``,
phone numbers without a country code, card numbers with a mistyped digit. Such candidates are judged by
several labelers, each reliable to an unknown degree: the fixed patterns, the shape of the number,
gazetteers (domain endings, card issuers) and the words around the candidate. Expectation-maximisation
over the whole corpus estimates how far each labeler can be trusted, and the resulting probabilities
train the classifier that decides on the final spans.

Candidates are counted by their votes and features, so what reaches the driver is a table of vote
patterns, bounded by their number and not by the corpus. Texts are read once to learn and once to decide;
nothing else moves.

Odd rows: null and empty texts have no spans. Repeated rows are each reported. Other columns are passed
through or ignored. A corpus without candidates gives a classifier that adds nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# IP, card and phone numbers lie within runs of these characters.
_NUMERIC = re.compile(r"[0-9][\x20().0-9-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELT = re.compile(
    r"([A-Za-z0-9._%+-]{1,64})\s?[\[(](?:at|AT|@)[\])]\s?([A-Za-z0-9-]{1,63}"
    r"(?:(?:\.|\s?[\[(](?:dot|DOT|\.)[\])]\s?)[A-Za-z0-9-]{1,63})+)"
)
_NATIONAL = re.compile(r"\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])")

ENDINGS = frozenset("com org net edu gov io co info uk de fr es it eu ch at us ca".split())
CUES = {
    "email": re.compile(r"mail|contact|write|reach|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|adresse", re.I),
    "card": re.compile(r"card|visa|karte|carte|tarjeta|credit|payment", re.I),
    "phone": re.compile(r"phone|tel\b|call|mobile|fax|number|telefon|téléphone|teléfono", re.I),
}
COUNTER_CUES = re.compile(r"version|section|figure|page|isbn|order|invoice|item|id\b|no\.|[=#$€£/]\s?$", re.I)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    span: Span
    fixed: bool
    votes: tuple[int, ...]


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield Span("email", start, domain.end())
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind. Patterns of different kinds may overlap."""
    found = list(_emails(text))
    for run in _NUMERIC.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        for m in _IP.finditer(text, start, end):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append(Span("ip", *m.span()))
        for m in _CARD.finditer(text, start, end):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append(Span("card", *m.span()))
        if start and text[start - 1] == "+" and (m := _PHONE.match(text, start - 1)):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append(Span("phone", *m.span()))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _votes(text: str, span: Span, fixed: bool) -> tuple[int, ...]:
    """What each labeler says of a candidate: 1 personal, -1 not, 0 nothing.

    In order: fixed pattern, shape, gazetteer, cue words before it, counter-cues before it.
    """
    inside, before = text[span.start : span.end], text[max(0, span.start - 40) : span.start]
    digits = _digits(inside)
    if span.kind == "email":
        shape = 1 if re.match(r"[A-Za-z0-9]", inside) else -1
        known = 1 if re.split(r"[^A-Za-z0-9]+", inside.rstrip("])"))[-1].lower() in ENDINGS else -1
    elif span.kind == "ip":
        shape = -1 if digits.startswith("0") else 1
        known = 1 if inside.split(".")[0] not in ("0", "1", "2", "127") else -1
    elif span.kind == "card":
        shape = 1 if passes_luhn(digits) else -1
        known = 1 if digits[0] in "3456" else -1
    else:
        shape = 1 if 9 <= len(digits) <= 13 else -1
        known = 1 if inside[0] in "+(" else 0
    cue = 1 if CUES[span.kind].search(before) else 0
    counter = -1 if COUNTER_CUES.search(before[-12:]) else 0
    return (1 if fixed else -1, shape, known, cue, counter)


def candidates(text: str | None) -> list[Candidate]:
    """Fixed spans and, where none of them lies, looser candidates."""
    if not text:
        return []
    fixed = fixed_spans(text)
    found = [Candidate(s, True, _votes(text, s, True)) for s in fixed]
    loose = []
    if "[" in text or "(" in text:
        loose += [Span("email", *m.span()) for m in _SPELT.finditer(text)]
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 9:
            continue
        loose += [Span("phone", *m.span()) for m in _NATIONAL.finditer(text, *run.span())]
        loose += [
            Span("card", *m.span()) for m in _CARD.finditer(text, *run.span())
            if 15 <= m.end() - m.start() <= 23 and 15 <= len(_digits(m[0])) <= 16
        ]
    taken = [(s.start, s.end) for s in fixed]
    first = 0
    for span in sorted(loose, key=lambda s: (s.start, -s.end)):
        while first < len(taken) and taken[first][1] <= span.start:
            first += 1
        if first < len(taken) and taken[first][0] < span.end:
            continue
        if loose_end := (found[-1].span.end if found and not found[-1].fixed else 0):
            if span.start < loose_end:
                continue
        found.append(Candidate(span, False, _votes(text, span, False)))
    return found


@dataclass
class SpanClassifier:
    """Logistic weights over a candidate's votes, per kind; ``reliability`` holds each labeler's accuracy."""

    weights: dict[str, tuple[float, ...]] = field(default_factory=dict)
    reliability: dict[str, tuple[float, ...]] = field(default_factory=dict)

    def probability(self, kind: str, votes: tuple[int, ...]) -> float:
        if kind not in self.weights:
            return 0.0
        bias, *weights = self.weights[kind]
        return float(1 / (1 + np.exp(-np.clip(bias + np.dot(weights, votes), -30, 30))))

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """The fixed spans, and all spans including those the classifier adds."""
        found = candidates(text)
        fixed = [c.span for c in found if c.fixed]
        added = [c.span for c in found if not c.fixed and self.probability(c.span.kind, c.votes) >= 0.5]
        return fixed, sorted(fixed + added, key=lambda s: (s.start, KINDS.index(s.kind)))


def _estimate(votes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: labeler accuracies and, per vote pattern, the probability of personal data.

    A labeler that says nothing gives no evidence. One pseudo-count per labeler keeps accuracies off 0 and 1.
    """
    accuracy, prior = np.full(votes.shape[1], 0.75), 0.5
    for _ in range(100):
        odds = np.log(accuracy / (1 - accuracy))
        truth = 1 / (1 + np.exp(-np.clip(votes @ odds + np.log(prior / (1 - prior)), -30, 30)))
        right = np.where(votes > 0, truth[:, None], 1 - truth[:, None]) * (votes != 0) * counts[:, None]
        said = ((votes != 0) * counts[:, None]).sum(0)
        new = (right.sum(0) + 3) / (said + 4)
        prior = np.clip((truth @ counts + 1) / (counts.sum() + 2), 0.05, 0.95)
        if np.abs(new - accuracy).max() < 1e-7:
            break
        accuracy = np.clip(new, 0.5, 0.99)
    return accuracy, truth


def _train(votes: np.ndarray, truth: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression on probabilities instead of labels, by Newton steps."""
    x = np.column_stack([np.ones(len(votes)), votes])
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - truth)) + 1e-3 * w
        w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), slope)
    return w


def learn_spans(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Estimate labelers and train the span classifier on the candidates of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update((c.span.kind, c.votes) for c in candidates(text.as_py()))
        yield pa.record_batch({
            "kind": pa.array([k for k, _ in seen], pa.string()),
            "votes": pa.array([v for _, v in seen], pa.list_(pa.int32())),
            "n": pa.array(list(seen.values()), pa.int64()),
        })

    patterns = (
        docs.select(text_col).mapInArrow(count, "kind string, votes array<int>, n bigint")
        .groupBy("kind", "votes").agg(F.sum("n").alias("n")).orderBy("kind", "votes").collect()
    )
    learned = SpanClassifier()
    for kind in KINDS:
        rows = [r for r in patterns if r.kind == kind]
        if rows:
            votes, counts = np.array([r.votes for r in rows], float), np.array([r.n for r in rows], float)
            accuracy, truth = _estimate(votes, counts)
            learned.reliability[kind] = tuple(accuracy.tolist())
            learned.weights[kind] = tuple(_train(votes, truth, counts).tolist())
    return learned


def _written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find_personal_data(
    docs: DataFrame, learned: SpanClassifier, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: counts of fixed spans by kind, a digest of them, and all spans as kind:start:end."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [learned.spans(t.as_py()) for t in batch.column(1)]
            counts = [Counter(s.kind for s in fixed) for fixed, _ in rows]
            yield pa.record_batch(
                {"doc_id": batch.column(0)}
                | {f"n_{kind}": pa.array([c[kind] for c in counts], pa.int64()) for kind in KINDS}
                | {
                    "base_sha256": pa.array([hashlib.sha256(_written(f).encode()).hexdigest() for f, _ in rows]),
                    "spans": pa.array([_written(s) for _, s in rows]),
                }
            )

    columns = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        find, f"doc_id bigint, {columns}, base_sha256 string, spans string"
    )


def mask(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, learned: SpanClassifier, text_col: str = "text") -> DataFrame:
    """All documents with all their columns, personal data in the text replaced by its kind."""
    at = docs.columns.index(text_col)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [mask(t, learned.spans(t)[1]) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(masked, docs.schema)
