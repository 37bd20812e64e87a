"""Language identification with error-correcting output codes over character n-grams.

Each language has a codeword of bits. For every bit a binary classifier is learned
that tells the languages with a one from those with a zero by byte trigrams; a
text goes to the codeword with the smallest total loss.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.tables import appended
from agora.llm.words import raw_blocks

UNKNOWN = "und"
BUCKET_BITS = 16
PREDICTED = "lang: string, score: double, ambiguous: boolean"
# Letters stay; everything else in ASCII becomes a space.
_letters = np.arange(256, dtype=np.uint32)
_letters[:0x41] = _letters[0x5B:0x61] = _letters[0x7B:0x80] = 0x20


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray  # languages x bits, each 1 or -1
    weights: np.ndarray  # buckets x bits: log-odds of a one


def codewords(languages: int) -> np.ndarray:
    """Codes of 1 and -1: every split of up to six languages, else seeded random splits."""
    if languages <= 6:
        splits = [s for s in itertools.product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits, np.float32).reshape(-1, languages).T
    draw = np.random.default_rng(7)
    bits = 12 * int(np.ceil(np.log2(languages)))
    tries = [draw.permuted(np.resize([1, -1], (bits, languages)), axis=1).T for _ in range(20)]
    far = [min((a != b).sum() for a, b in itertools.combinations(t[:200], 2)) for t in tries]
    return tries[int(np.argmax(far))].astype(np.float32)


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all byte trigrams that hold a letter, and the text of each."""
    data = _letters[np.frombuffer(b"  ".join(texts) + b"  ", np.uint8)]
    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    used = np.flatnonzero(data[1:-1] != 0x20)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])[used + 1]
    return (grams[used] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), owner


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.string()))


def train(docs: DataFrame) -> Model:
    """Learn from ``text`` and non-null ``lang`` of every given row.

    Counting runs on the executors; the driver gets one number per language and
    hash bucket, however many rows there are. Without labelled text the model
    knows no language and predicts ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, texts in raw_blocks(_lower(batch.column(0))):
                grams, owner = _trigrams(texts)
                names, code = np.unique(np.array(langs[first : first + len(texts)], object).astype(str), return_inverse=True)
                for i, name in enumerate(names.tolist()):
                    counts[name] += np.bincount(grams[code[owner] == i], minlength=1 << BUCKET_BITS)
        for name, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(n[at])], ["lang", "bucket", "n"])

    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    table = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages, code = np.unique(np.array(table["lang"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    counts[code, table["bucket"].to_numpy()] += table["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if len(languages) else np.zeros((0, 0), np.float32)
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    weights = np.log(shares.T @ ones / np.maximum(1, ones.sum(axis=0))) - np.log(shares.T @ zeros / np.maximum(1, zeros.sum(axis=0)))
    return Model(languages.tolist(), codes, weights.astype(np.float32))


def predict_texts(column: pa.Array, model: Model, least_score: float) -> pa.Array:
    """Per text: language, its share of the likelihood (0 to 1), and whether others come close."""
    langs, scores = [], []
    has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_pylist()
    for first, texts in raw_blocks(_lower(column)):
        grams, owner = _trigrams(texts)
        n = np.bincount(owner, minlength=len(texts))
        margin = np.stack(
            [np.bincount(owner, model.weights[grams, bit], len(texts)) for bit in range(model.codes.shape[1])] or [np.zeros(len(texts))], axis=1
        )
        # Neighbouring trigrams share letters, so evidence grows with the root of their number.
        margin = np.clip(margin / np.sqrt(np.maximum(n, 1))[:, None], -30, 30)
        if model.codes.shape[1]:
            loss = np.logaddexp(0, -margin[:, None, :] * model.codes[None, :, :]).sum(axis=2)
        else:
            loss = np.zeros((len(texts), len(model.languages)))
        for i in range(len(texts)):
            if not has_letter[first + i] or not model.languages:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(np.argmin(loss[i]))
            langs.append(model.languages[best])
            scores.append(float(1 / np.exp(loss[i, best] - loss[i]).sum()))
    close = [lang != UNKNOWN and score < least_score for lang, score in zip(langs, scores, strict=True)]
    return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(close)], ["lang", "score", "ambiguous"])


def predict(docs: DataFrame, model: Model, column: str, least_score: float = 0.6, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with a new ``column`` of language, score and whether the call is ambiguous.

    Only ``text`` is looked at, all of it. Null texts and texts without a letter get
    ``und`` with score 0. Of languages with equal loss the first by name is taken.
    """
    return appended(docs, f"`{column}` struct<{PREDICTED}>", functools.partial(_predict_batch, model, least_score), drop)


def _predict_batch(model: Model, least_score: float, batch: pa.RecordBatch) -> pa.Array:
    return predict_texts(batch.column("text"), model, least_score)
