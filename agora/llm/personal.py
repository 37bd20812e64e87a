"""Personal data in text: weak labels, their estimated reliabilities, and a span classifier.

Certain forms (a well-formed address, a card number with a valid check digit, ...)
are always reported. Other candidates are voted on by labelers that look at form,
at lists of known values and at the words around. Expectation-maximisation
estimates how far each labeler can be trusted, and a logistic classifier learns
from the resulting probabilities which candidates to report as well.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.tables import appended

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, certain: boolean>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it; looking back keeps long digit runs linear.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looser forms, candidates only.
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{2,63}){1,4}")
_LOCAL_PHONE = re.compile(r"\(?[0-9](?<![0-9][0-9])[0-9]{1,4}\)?[ .-][0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9])")
_DIGIT = re.compile(r"[0-9]")

# Words that announce a kind of personal data in English, German, French and Spanish.
CONTEXT = {
    "email": ("email", "e-mail", "mail", "correo", "courriel", "contact", "kontakt"),
    "ip": ("ip", "address", "host", "server", "adresse"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta", "credit"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
}
# Words before a number that is something else.
OTHER_NUMBER = ("isbn", "order", "no.", "number", "id", "version", "invoice", "date", "page", "token", "total")
# Gazetteer of common top-level domains, and of first digits of card issuers by number length.
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "uk")
ISSUERS = {"4": (13, 16, 19), "5": (16,), "2": (16,), "34": (15,), "37": (15,), "36": (14,), "6": (16, 19)}


def luhn(digits: str) -> bool:
    """Whether the last digit is the valid check digit of the others."""
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def certain_spans(text: str) -> list[tuple[int, int, str]]:
    """Well-formed personal data as ``(start, kind number, end)``, leftmost first, per kind without overlap."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_small(p) for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def candidates(text: str, certain: list[tuple[int, int, str]]) -> list[tuple[int, int, int]]:
    """Loosely formed spans that touch no certain one and not each other."""
    loose = [(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)] if "at" in text and ("(at" in text or "[at" in text) else []
    if _DIGIT.search(text):
        for m in _CARD.finditer(text):
            if 12 <= sum(c.isdigit() for c in m[0]) <= 19:
                loose.append((m.start(), 2, m.end()))
        loose += [(m.start(), 3, m.end()) for m in _LOCAL_PHONE.finditer(text) if 7 <= len(_DIGIT.findall(m[0])) <= 15]
    kept: list[tuple[int, int, int]] = []
    taken = sorted((a, b) for a, _, b in certain)
    i = 0
    for a, kind, b in sorted(loose):
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if (i == len(taken) or taken[i][0] >= b) and (not kept or kept[-1][2] <= a):
            kept.append((a, kind, b))
    return kept


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, ...]:
    """The kind, then each labeler's vote: 1 personal, -1 not, 0 no opinion."""
    span, name = text[start:end], KINDS[kind]
    digits = "".join(_DIGIT.findall(span))
    before = text[max(0, start - 32) : start].lower()
    form = gazetteer = 0
    if name == "card":
        form = 1 if luhn(digits) else -1
        gazetteer = 1 if any(digits.startswith(p) and len(digits) in n for p, n in ISSUERS.items()) else -1
    elif name == "phone":
        form = 1 if span[0] in "+(" else 0
        gazetteer = -1 if re.fullmatch(r"(19|20)[0-9]{2}[ .-][0-9]{2}[ .-][0-9]{2}", span) else 0
    elif name == "email":
        form = 1
        gazetteer = 1 if span.rpartition(".")[2].strip().lower() in DOMAINS else -1
    else:
        form = 1
        gazetteer = -1 if span.startswith("0.") else 0
    words = before.replace(":", " ").replace("=", " ").split()[-3:]
    context = 1 if any(w in CONTEXT[name] for w in words) else -1 if any(w in OTHER_NUMBER for w in words) else 0
    return kind, form, gazetteer, context


@dataclass
class SpanModel:
    """Logistic classifier over the labelers' votes, one weight vector per kind."""

    weights: np.ndarray  # kinds x (1 + 2 * labelers)

    def probability(self, vote: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-self.weights[vote[0]] @ _features(vote))))


def _features(vote: tuple[int, ...]) -> np.ndarray:
    return np.array([1.0, *(v == 1 for v in vote[1:]), *(v == -1 for v in vote[1:])])


def fit(counts: dict[tuple[int, ...], int], rounds: int = 50) -> SpanModel:
    """Estimate labeler reliabilities from how often each vote pattern occurs, then learn the classifier.

    There are at most 27 patterns per kind, so the work doesn't depend on the
    number of texts. A kind without candidates reports nothing further.
    """
    weights = np.zeros((len(KINDS), 7))
    weights[:, 0] = -8
    for kind in range(len(KINDS)):
        rows = [(v, n) for v, n in sorted(counts.items()) if v[0] == kind]
        if not rows:
            continue
        seen = np.array([v[1:] for v, _ in rows]) + 1
        n = np.array([c for _, c in rows], float)
        # Start from the majority vote; a small prior keeps a labeler from being trusted or distrusted fully.
        personal = np.clip(0.5 + 0.3 * (seen - 1).sum(axis=1) / seen.shape[1], 0.05, 0.95)
        for _ in range(rounds):
            log_odds = np.log((n @ personal + 1) / (n @ (1 - personal) + 1)) * np.ones(len(rows))
            for labeler in range(seen.shape[1]):
                table = np.array([[np.sum(n * p * (seen[:, labeler] == v)) for v in range(3)] for p in (1 - personal, personal)])
                table += [[2, 1, 0.5], [0.5, 1, 2]]
                table /= table.sum(axis=1, keepdims=True)
                log_odds += np.log(table[1] / table[0])[seen[:, labeler]]
            personal = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        x = np.array([_features(v) for v, _ in rows])
        w = np.zeros(x.shape[1])
        share = n / n.sum()
        for _ in range(2000):
            w -= 1.0 * (x.T @ (share * (1 / (1 + np.exp(-x @ w)) - personal)) + 1e-4 * w)
        weights[kind] = w
    return SpanModel(weights)


def train(docs: DataFrame) -> SpanModel:
    """Learn from the candidates of every ``text``; only counts of vote patterns reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                if text := value.as_py():
                    certain = certain_spans(text)
                    seen.update(votes(text, *span) for span in certain + candidates(text, certain))
        if seen:
            yield pa.record_batch([pa.array([list(v) for v in seen], pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], ["vote", "n"])

    rows = docs.select("text").mapInArrow(count, "vote array<int>, n long").groupBy("vote").agg(F.sum("n").alias("n")).collect()
    return fit({tuple(r["vote"]): r["n"] for r in rows})


def find_spans(docs: DataFrame, model: SpanModel, column: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with a new ``column`` of spans by start, then kind: certain ones, and those the model adds.

    Positions count code points; ends are exclusive. Added spans never overlap
    certain ones. Null and empty texts have none.
    """
    return appended(docs, f"`{column}` {SPANS}", functools.partial(_spans_of_batch, model), drop)


def _spans_of_batch(model: SpanModel, batch: pa.RecordBatch) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))
    return pa.array([_found(model, value.as_py() or "") for value in batch.column("text")], kind)


def _found(model: SpanModel, text: str) -> list[dict]:
    certain = certain_spans(text)
    added = [s for s in candidates(text, certain) if model.probability(votes(text, *s)) >= 0.5]
    both = sorted([(*s, True) for s in certain] + [(*s, False) for s in added])
    return [{"kind": KINDS[k], "start": a, "end": b, "certain": c} for a, k, b, c in both]


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; overlapping spans become one."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (t := v.as_py()) is None else _redacted(t, _found(model, t)) for v in batch.column("text")]
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, docs.schema)


def _redacted(text: str, spans: list[dict]) -> str:
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join(parts) + text[done:] if parts else text
