"""Token files: an exact round trip, the same ids as the tokenizer gives whole texts, and reading from any position."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agora.llm import tokens

FILES = os.environ["TOKENIZER_DIR"]
SPLIT = os.path.join(FILES, "byte_bpe_50k.json")
PIECES = ["the", "The ", " ", "  ", "\n", "\t", "\r\n", "'s", " 's", "é", " Ünder", " ", " x", "　", "漢字", "12", " 3.5", "!?", "<|endoftext|>", "\x00", "\x85", "\x1c", "🙂", " 🙂"]


@pytest.fixture(scope="module")
def encoder():
    with open(SPLIT, encoding="utf-8") as file:
        return tokens.Encoder(file.read())


def whole_texts(encoder, texts, end):
    return [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, end] for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=6))
def test_words_encoded_once_give_the_ids_of_whole_texts(encoder, texts):
    assert encoder.by_word
    ids, ends = encoder.encode(pa.array([t.encode() for t in texts], pa.binary()), 7)
    want = whole_texts(encoder, texts, 7)
    assert ids.tolist() == sum(want, [])
    assert ends.tolist() == np.cumsum([len(w) for w in want]).tolist()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=300), st.sampled_from([4, 1 << 16]), st.data())
def test_grammar_expands_to_the_same_ids(ids, terminals, data):
    symbols, rules = tokens.shorten(np.array(ids), terminals, least=2)
    lengths = tokens.rule_lengths(rules, terminals)
    shard = tokens.Shard(symbols.itemsize, terminals, symbols.tobytes(), rules.tobytes(), lengths.tobytes())
    first = data.draw(st.integers(0, len(ids)))
    last = data.draw(st.integers(first, len(ids)))
    assert np.frombuffer(shard.ids(first, last), "<u4").tolist() == ids[first:last]


def test_frequent_pairs_become_nested_rules():
    symbols, rules = tokens.shorten(np.tile([1, 2, 3, 4], 1000), 10)
    assert len(symbols) < 200
    assert tokens.rule_lengths(rules, 10).max() >= 32


@pytest.mark.parametrize("name,shard", [("byte_bpe_50k.json", 1 << 24), ("byte_bpe_50k.json", 20_000), ("word_bpe_49k.json", 1 << 24)])
def test_files_hold_all_documents_in_order(spark, odd_docs, encoder, monkeypatch, tmp_path, name, shard):
    monkeypatch.setattr(tokens, "SHARD_BYTES", shard)
    monkeypatch.setattr(tokens, "RANGE_BYTES", 300_000)
    monkeypatch.setattr(tokens, "OUT_BYTES", 50_000)
    folder, path = f"file://{tmp_path}/tokens", os.path.join(FILES, name)
    docs = odd_docs.union(odd_docs.where("doc_id = 3"))
    tokens.write_tokens(docs, path, folder)
    with open(path, encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    rows = sorted(((r[0], r[1] or "") for r in docs.select("doc_id", "text").collect()))
    want = whole_texts(encoder, [t for _, t in rows], 0)
    got = sorted(tokens.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == [(i, w) for (i, _), w in zip(rows, want, strict=True)]
    assert [r["start"] for r in got] == np.cumsum([0, *[len(w) for w in want[:-1]]]).tolist()

    every = sum(want, [])
    for first, count in ((0, 5), (len(every) // 2, 30_000), (len(every) - 3, 100)):
        span = tokens.read_span(spark, folder, first, count).orderBy("start").collect()
        assert span[0]["start"] == first
        assert np.frombuffer(b"".join(r["ids"] for r in span), "<u4").tolist() == every[first : first + count]


def test_a_table_without_rows_gives_no_documents(spark, odd_docs, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    tokens.write_tokens(odd_docs.where(F.lit(False)), SPLIT, folder)
    assert tokens.read_tokens(spark, folder).count() == 0
