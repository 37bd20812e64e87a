"""Text quality and toxicity by co-training a text classifier and a page classifier.

One classifier sees the text's character trigrams and whether it holds words that
hardly stand outside toxic texts, the other what is known about the page: language, source, length and layout. Starting from labelled documents,
each labels all those unlabelled ones it is sure of for the other to learn from. Both
are then calibrated on labelled documents kept aside, and together score every text.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.tables import appended
from agora.llm.words import ALPHANUMERIC, longs, raw_blocks, word_blocks, word_hashes

TEXT_BITS = 14
# The last place of both views' features is a constant; the one before it in texts is for toxic words.
TEXT_SIZE = (1 << TEXT_BITS) + 2
TOXIC_WORDS = 256
NAME_SIZE = 32
PAGE_SIZE = 9 + 2 * NAME_SIZE + 1
TARGETS = ("quality", "toxic")
# Kinds of bytes whose shares describe a page's layout.
LAYOUT = np.full(256, 6)
for kind, characters in enumerate((b"\n", b" \t\r", bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b".,;:!?'\"()-")):
    LAYOUT[list(characters)] = kind
LAYOUT[128:] = 7
LAYOUT_WEIGHTS = np.array([20, 5, 5, 2, 10, 10, 20, 2])
SCORES = "text_score: double, page_score: double, quality: double, toxicity: double"


@dataclass
class Sparse:
    """A matrix by its entries, ordered by row."""

    row: np.ndarray
    place: np.ndarray
    value: np.ndarray
    rows: int

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.place], self.rows)

    def sums(self, factors: np.ndarray) -> np.ndarray:
        """The sum of all rows, each times its factor."""
        return np.bincount(self.place, self.value * factors[self.row], TEXT_SIZE)

    def norms(self) -> np.ndarray:
        return np.bincount(self.row, self.value**2, self.rows)

    def chosen(self, keep: np.ndarray) -> Sparse:
        at = keep[self.row]
        return Sparse((np.cumsum(keep) - 1)[self.row[at]], self.place[at], self.value[at], int(keep.sum()))


@dataclass
class Pull:
    """What unlabelled rows teach: the slope of their mean loss at some weights, and a bound on its curvature."""

    at: np.ndarray
    slope: np.ndarray
    bend: float


@dataclass
class Model:
    """Both views' weights for one target, the lines that calibrate their log-odds, and how these combine."""

    weights: list[np.ndarray]
    lines: np.ndarray  # [2, 2], slope and shift of each view
    mix: np.ndarray  # factor of each view, and shift
    words: np.ndarray  # sorted hashes of toxic words

    def chances(self, x: tuple[Sparse, np.ndarray]) -> list[np.ndarray]:
        odds = [np.clip(a * (v @ w) + b, -12, 12) for v, w, (a, b) in zip(x, self.weights, self.lines, strict=True)]
        return [_chance(o) for o in (*odds, self.mix[0] * odds[0] + self.mix[1] * odds[1] + self.mix[2])]


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def toxic_words(drawn: DataFrame) -> np.ndarray:
    """Sorted hashes of words that stand in many texts with a ``toxic_label`` of 1 and in few others.

    A word counts once per text. It must stand in a fiftieth of the toxic texts, and ten
    times as often there as elsewhere; of more than ``TOXIC_WORDS`` the most telling stay.
    """
    drawn = drawn.where("toxic_label IS NOT NULL").select("text", (F.col("toxic_label") > 0).cast("long").alias("toxic"))
    toxic, texts = drawn.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("toxic").to_numpy()
            for block in word_blocks(batch.column("text"), ALPHANUMERIC, lower=True):
                owner, hashes = block.owner(), word_hashes(block)
                order = np.lexsort((hashes, owner))
                owner, hashes = owner[order], hashes[order]
                new = np.ones(len(order), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
                yield pa.record_batch([longs(hashes[new]), pa.array(marks[block.first + owner[new]])], ["word", "toxic"])

    counts = drawn.mapInArrow(words, "word long, toxic long").groupBy("word").agg(F.sum("toxic").alias("ones"), F.count(F.lit(1)).alias("all"))
    odds = (F.col("ones") + 0.5) / (F.col("all") - F.col("ones") + 0.5) * ((texts - toxic + 0.5) / (toxic + 0.5))
    telling = counts.where(F.col("ones") >= max(3, toxic / 50)).withColumn("odds", odds).where("odds >= 10")
    best = telling.orderBy((F.col("ones") * F.log("odds")).desc(), "word").limit(TOXIC_WORDS).toArrow()
    return np.sort(best["word"].to_numpy().view(np.uint64))


def _words_held(column: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows with any of ``words``, and how many different ones each has."""
    found = [np.zeros((0, 2), np.int64)]
    for block in word_blocks(column, ALPHANUMERIC, lower=True) if len(words) else ():
        hashes = word_hashes(block)
        place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        held = words[place] == hashes
        found.append(np.column_stack([block.first + block.owner()[held], place[held]]))
    return np.unique(np.unique(np.concatenate(found), axis=0)[:, 0], return_counts=True)


def features(batch: pa.RecordBatch, words: np.ndarray) -> tuple[Sparse, np.ndarray]:
    """Text features and page features of each row; null texts count as empty, a null name as a name."""
    row, place, value, layout = [], [], [], []
    for first, texts in raw_blocks(batch.column("text")):
        data = np.frombuffer(b"  ".join(texts) + b"  ", np.uint8)
        lengths = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), lengths + 2)
        wide = data.astype(np.uint32)
        grams = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TEXT_BITS)
        kind = np.uint32 if len(texts) < 1 << 32 - TEXT_BITS else np.uint64
        found, counts = np.unique(owner[:-2].astype(kind) << kind(TEXT_BITS) | grams, return_counts=True)
        mine = (found >> kind(TEXT_BITS)).astype(np.int64)
        row += [first + mine]
        place += [(found & kind((1 << TEXT_BITS) - 1)).astype(np.int64)]
        value += [np.sqrt(counts / np.bincount(mine, counts, len(texts))[mine])]
        kinds = np.bincount(owner * 8 + LAYOUT[data], minlength=len(texts) * 8).reshape(-1, 8)
        layout.append(np.column_stack([kinds / (lengths + 2)[:, None] * LAYOUT_WEIGHTS, np.log1p(lengths) / 8]))
    n = batch.num_rows
    names = np.zeros((n, 2 * NAME_SIZE))
    for i, column in enumerate(("lang", "source")):
        slots = [zlib.crc32(str(v).encode()) % NAME_SIZE for v in batch.column(column).to_pylist()]
        names[np.arange(n), i * NAME_SIZE + np.array(slots)] = 0.3
    toxic, held = _words_held(batch.column("text"), words)
    text = Sparse(
        np.concatenate([*row, toxic, np.arange(n)]),
        np.concatenate([*place, np.full(len(toxic), TEXT_SIZE - 2), np.full(n, TEXT_SIZE - 1)]),
        np.concatenate([*value, 1 - 0.5**held, np.ones(n)]),
        n,
    )
    return text, np.concatenate([np.concatenate(layout), names, np.ones((n, 1))], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, pull: Pull | None = None, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps."""
    w = np.zeros(x.shape[1])
    pull = pull or Pull(w, w, 0.0)
    for _ in range(25):
        p = _chance(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + (ridge + pull.bend) * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (y - p) / len(x) - ridge * w - pull.slope - pull.bend * (w - pull.at))
        w = w + step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_sparse(x: Sparse, y: np.ndarray, pull: Pull | None = None, ridge: float = 3e-5, steps: int = 150) -> np.ndarray:
    """The same for many features, by accelerated gradient steps; starts where ``pull`` was taken."""
    pull = pull or Pull(np.zeros(TEXT_SIZE), np.zeros(TEXT_SIZE), 0.0)
    by_row, by_place = np.argsort(x.row, kind="stable"), np.argsort(x.place, kind="stable")
    places, firsts = np.unique(x.place[by_place], return_index=True)
    starts = np.searchsorted(x.row[by_row], np.arange(x.rows))
    across, down = (x.place[by_row], x.value[by_row].astype(np.float32)), (x.row[by_place], x.value[by_place].astype(np.float32))

    def slope(w: np.ndarray) -> np.ndarray:
        error = (_chance(np.add.reduceat(across[1] * w.astype(np.float32)[across[0]], starts)) - y) / len(y)
        out = ridge * w + pull.slope + pull.bend * (w - pull.at)
        out[places] += np.add.reduceat(down[1] * error.astype(np.float32)[down[0]], firsts)
        return out

    # Rows have a squared length of 3 at most, so the mean loss bends by 0.75 at most.
    size = 1 / (0.75 + ridge + pull.bend)
    w, ahead, pace = pull.at, pull.at, 1.0
    for _ in range(steps):
        new = ahead - size * slope(ahead)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        w, ahead, pace = new, new + (pace - 1) / faster * (new - w), faster
    return w


def lessons(x: tuple[Sparse, np.ndarray], weights: list[list[np.ndarray]], sure: float = 0.98) -> np.ndarray:
    """For each target and view, summed over the rows that the other view is sure of: slope of the loss, squared lengths, rows."""
    sums = []
    for target in weights:
        chances = [_chance(v @ w) for v, w in zip(x, target, strict=True)]
        for view, other in ((0, chances[1]), (1, chances[0])):
            taught = (other >= sure) | (other <= 1 - sure)
            error = taught * (chances[view] - (other > 0.5))
            slope, norms = (x[0].sums(error), x[0].norms()) if view == 0 else (error @ x[1], (x[1] ** 2).sum(axis=1))
            sums += [slope, [taught @ norms, taught.sum()]]
    return np.concatenate(sums)


def _all_lessons(docs: DataFrame, weights: list[list[np.ndarray]], words: np.ndarray) -> np.ndarray:
    """``lessons`` of all documents; tasks add up their own, and executors those of all tasks."""
    size = len(weights) * (TEXT_SIZE + PAGE_SIZE + 4)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += lessons(features(batch, words), weights)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(total[at])], ["place", "part"])

    parts = docs.select("text", "lang", "source").mapInArrow(add, "place int, part double")
    table = parts.groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    total = np.zeros(size)
    total[table["place"].to_numpy()] = table["part"].to_numpy()
    return total


def co_train(x: tuple[Sparse, np.ndarray], labels: np.ndarray, words: np.ndarray, teach: Callable, rounds: int = 3) -> list[Model]:
    """Train both views on labelled rows, then also on what the other view is sure about elsewhere.

    ``labels`` has a column for each target, NaN where unknown; ``teach`` takes all
    weights and returns the ``lessons`` of the unlabelled rows. A fifth of the
    labelled rows is kept aside to calibrate the log-odds. Where labels are missing
    or all equal, both views answer with the share of ones.
    """
    fits = (fit_sparse, fit_logistic)
    aside = np.arange(len(labels)) % 5 == 0
    known = [~np.isnan(y) for y in labels.T]
    able = [k.sum() >= 10 and all(len(set(y[k & part])) == 2 for part in (aside, ~aside)) for y, k in zip(labels.T, known, strict=True)]
    weights = [[np.zeros(TEXT_SIZE), np.zeros(PAGE_SIZE)] for _ in known]
    rows = [[x[0].chosen(k & ~aside), x[1][k & ~aside]] if ok else None for k, ok in zip(known, able, strict=True)]
    for turn in range(rounds + 1 if any(able) else 0):
        taught = teach(weights) if turn else None
        start = 0
        for t, target in enumerate(weights):
            for view, size in enumerate((TEXT_SIZE, PAGE_SIZE)):
                pull = None
                if turn:
                    norms, n = taught[start + size : start + size + 2]
                    pull = Pull(target[view], taught[start : start + size] / max(n, 1), max(norms, 0) / max(n, 1) / 4)
                start += size + 2
                if able[t]:
                    y = labels[known[t] & ~aside, t]
                    target[view] = fits[view](rows[t][view], y, pull, **({"steps": 40} if turn and view == 0 else {}))
    models = []
    for y, k, ok, target in zip(labels.T, known, able, weights, strict=True):
        if not ok:
            odds = np.log((y[k].sum() + 1) / (k.sum() - y[k].sum() + 1))
            models.append(Model(target, np.array([[1.0, odds]] * 2), np.array([0.5, 0.5, 0.0]), words))
            continue
        held, ones = k & aside, np.ones((k & aside).sum())
        odds = [(v @ w)[held] for v, w in zip(x, target, strict=True)]
        lines = np.array([fit_logistic(np.column_stack([o, ones]), y[held], ridge=1e-3) for o in odds])
        lines[:, 0] = np.maximum(lines[:, 0], 0)
        both = [np.clip(a * o + b, -12, 12) for o, (a, b) in zip(odds, lines, strict=True)]
        models.append(Model(target, lines, fit_logistic(np.column_stack([*both, ones]), y[held], ridge=1e-3), words))
    return models


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> list[Model]:
    """Learn quality and toxicity from ``labels`` of ``(doc_id, quality, toxic)``.

    At most about ``sample`` labelled documents are learned from, drawn by a hash of
    their id, and all others as unlabelled ones. Null labels are ignored, and of
    repeated ones the largest counts.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    labels = labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)").groupBy("doc_id")
    labels = labels.agg(*(F.max(t).cast("double").alias(f"{t}_label") for t in TARGETS))
    chosen = labels.where(draw < sample / max(1, labels.count()))
    drawn = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), "doc_id")

    words = toxic_words(drawn)

    def measure(batch: pa.RecordBatch) -> pa.Array:
        text, page = features(batch, words)
        order = np.argsort(text.row, kind="stable")
        cuts = np.searchsorted(text.row[order], np.arange(1, text.rows))
        parts = [np.split(v[order], cuts) for v in (text.place.astype(np.float32), text.value.astype(np.float32))]
        return pa.array([np.concatenate([p.astype(np.float32), a, b]).tobytes() for p, a, b in zip(page, *parts, strict=True)], pa.binary())

    table = appended(drawn, "features binary", measure, drop=("text", "lang", "source")).toArrow().sort_by("doc_id")
    found = [np.frombuffer(v, np.float32) for v in table["features"].to_pylist()]
    lengths = [(len(v) - PAGE_SIZE) // 2 for v in found]
    none = [np.zeros(0, np.float32)]
    text = Sparse(
        np.repeat(np.arange(len(found)), np.array(lengths, np.int64)),
        np.concatenate(none + [v[PAGE_SIZE : PAGE_SIZE + n] for v, n in zip(found, lengths, strict=True)]).astype(np.int64),
        np.concatenate(none + [v[PAGE_SIZE + n :] for v, n in zip(found, lengths, strict=True)]),
        len(found),
    )
    x = text, np.array([v[:PAGE_SIZE] for v in found], np.float64).reshape(-1, PAGE_SIZE)
    y = np.column_stack([table[f"{t}_label"].to_numpy() for t in TARGETS]).astype(float)
    y = np.where(np.isnan(y), np.nan, y > 0)
    # All documents are scored where they lie; the labelled ones among them are taken off again.
    return co_train(x, y, words, lambda weights: _all_lessons(docs, weights, words) - lessons(x, weights))


def _score_batch(models: list[Model], batch: pa.RecordBatch) -> pa.Array:
    x = features(batch, models[0].words)
    chances = [*models[0].chances(x), models[1].chances(x)[2]]
    return pa.StructArray.from_arrays([pa.array(c) for c in chances], ["text_score", "page_score", "quality", "toxicity"])


def score(docs: DataFrame, models: list[Model], column: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with a new ``column`` of both views' calibrated scores, the combined ``quality`` and ``toxicity``, each 0 to 1.

    Needs ``text``, ``lang`` and ``source``; nulls are scored like any other value.
    """
    return appended(docs, f"`{column}` struct<{SCORES}>", functools.partial(_score_batch, models), drop)
