"""Text operators against plain versions, over a small corpus with odd rows."""

import functools

import pytest
from pyspark.sql import functions as F

from agora.llm import decontaminate, language, mixing, passages, perplexity, personal, quality, simhash
from tests.llm import brute


@pytest.fixture(scope="module")
def pairs(odd_docs):
    return [(r["doc_id"], r["text"]) for r in odd_docs.select("doc_id", "text").collect()]


def test_simhash_groups(odd_docs, pairs):
    got = {r[0]: (f"{r[1] & (2**64 - 1):016x}", r[2]) for r in simhash.near_duplicates(odd_docs).collect()}
    assert got == brute.simhash_groups(pairs)


def test_simhash_compares_shares_of_large_groups(odd_docs, pairs, monkeypatch):
    monkeypatch.setattr(simhash, "SHARE", 3)
    got = {r[0]: r[2] for r in simhash.near_duplicates(odd_docs).collect()}
    assert got == {i: g for i, (_, g) in brute.simhash_groups(pairs).items()}


@pytest.mark.parametrize("window,rows", [(20, 10_000), (20, 40), (6, 40)])
def test_passages_that_stand_earlier_go(spark, odd_docs, pairs, window, rows):
    # Blocks are compared batch by batch first, so small batches leave more for the second comparison.
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    found = passages.remove_repeats(odd_docs.repartition(6, "n_chars"), window).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    got = {r[0]: tuple(r)[1:] for r in found}
    want = brute.unrepeated(pairs, window)
    assert {i for i in want if got[i] != want[i]} == set()


@pytest.mark.parametrize("parts", [1, 5])
def test_repeated_rows_do_not_repeat_each_other(spark, parts):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words)] * 4 + [(2, f"{words} and more")] * 3 + [(3, "x " * 30)] * 2
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(1, 60, 0)] * 4 + [(2, 62, 60)] * 3 + [(3, 30, 29)] * 2


def test_long_regular_words_are_told_apart(spark):
    # The Thue-Morse word and its mirror image have equal polynomial hashes modulo any power of two.
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    before = " ".join(f"w{i}" for i in range(15))
    rows = [(1, f"{before} {word} one two three four"), (2, f"{before} {other} one two three four")]
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["n_removed"] for r in found] == [0, 0]


def test_benchmark_passages(spark, odd_docs, pairs, table, monkeypatch):
    # Items of every odd kind: short, without words, null, repeated, and with a null id.
    words = pairs[5][1].split()
    made = [(900, "one two"), (901, "!!"), (902, None), (903, " ".join(words[3:30])), (903, " ".join(words[3:30])), (None, " ".join(words[40:60]))]
    items = table("benchmark").union(spark.createDataFrame(made, "item_id long, text string"))
    want = brute.benchmark_hits(pairs, [tuple(r) for r in items.collect()])

    def found():
        rows, name = decontaminate.find_items(odd_docs, items, drop=("text",))
        f = F.col(name)
        names = F.array_join(f["items"], ",")
        rows = rows.select("doc_id", f["n_words"], decontaminate.hit_words(f), F.size(f["items"]), F.sha2(names.cast("binary"), 256), decontaminate.contaminated(f))
        return {r[0]: tuple(r)[1:] for r in rows.collect()}

    assert found() == want
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 3000)
    assert found() == want


def test_certain_personal_data(spark, odd_docs, pairs):
    # Made-up strings that touch the rules' edges; none belongs to anyone.
    made = [
        "a@b.c_d@e.f, x@y, @z.w a@b@c.de .@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1112 0000000000000000000 000000000000",
        "+1 (640) 555-0953. +12 345 +1234567890123456 +1 2 3 4 5 6 7 8 9-", "é" * 5 + " 5500 0000 0000 0004 ü@x.de", "9" * 3000, "a" * 3000 + "@", "1." * 2000, "+1" + " " * 2000,
    ]
    for text in [*made, *(t for _, t in pairs)]:
        assert personal.certain_spans(text or "") == brute.certain_spans(text)


def test_personal_data_keeps_certain_spans(odd_docs, pairs):
    model = personal.train(odd_docs)
    rows = personal.find_spans(odd_docs, model, "spans", drop=("text",)).collect()
    assert len(rows) == len(pairs)
    texts = dict(pairs)
    for row in rows:
        certain = [(s["start"], personal.KINDS.index(s["kind"]), s["end"]) for s in row["spans"] if s["certain"]]
        assert certain == brute.certain_spans(texts[row["doc_id"]])
    for row in personal.redact(odd_docs, model).collect():
        assert (row["text"] is None) == (texts[row["doc_id"]] is None)
        assert brute.certain_spans(row["text"]) == []


def test_span_model_adds_candidates_that_labelers_agree_on():
    # Made-up vote counts: numbers called phones in their context, and plain ones.
    counts = {(3, 1, 0, 1): 500, (3, 0, 0, 1): 200, (3, 0, 0, -1): 700, (3, 0, -1, 0): 400}
    model = personal.fit(counts)
    assert model.probability((3, 0, 0, 1)) > 0.5 > model.probability((3, 0, 0, -1))
    assert model.probability((1, 0, 0, 0)) < 0.01


def test_languages_of_held_out_texts(odd_docs):
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(odd_docs.where(~held_out))
    rows = language.predict(odd_docs, model, "guess", drop=("text",)).where(held_out | (F.col("doc_id") < 0)).collect()
    known = [r for r in rows if r["lang"] is not None and r["guess"]["lang"] != "und"]
    assert sum(r["guess"]["lang"] == r["lang"] for r in known) >= 0.95 * len(known)
    guess = {r["doc_id"]: r["guess"] for r in rows}
    assert all(guess[i]["lang"] == "und" and guess[i]["score"] == 0 for i in (-1, -2, -3, -8))
    assert all(0 <= g["score"] <= 1 for g in guess.values())


@pytest.mark.parametrize("n", [0, 1, 2, 5, 30])
def test_codewords_differ(n):
    codes = language.codewords(n) if n else []
    assert len({tuple(c) for c in codes}) == n or n == 1


def _shares(sizes, weights=(3, 1, 2), share=1.5):
    """Targets by repeated sharing, as long as a source is above twice its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), share * sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else level * weight[s]
        rest -= sum(2 * sizes[s] for s in full)
        open_ -= full or open_
    return target


def test_mix_meets_targets(odd_docs, pairs):
    first, again = (sorted(map(tuple, mixing.mix_sources(odd_docs.repartition(n)).drop("source").collect())) for n in (3, 7))
    assert first == again and len(first) == len(pairs)
    rows = mixing.mix_sources(odd_docs).collect()
    texts = dict(pairs)
    assert all(r["size"] == len(brute.VISIBLE.findall(texts[r["doc_id"]] or "")) and 0 <= r["taken"] <= 2 * r["size"] for r in rows)
    sizes, taken = {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    want = _shares(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert abs(taken[r["source"]] - r["target"]) <= 1


def test_drawn_shares_follow_the_chances(spark):
    # Made-up texts of 2, 16 and 128 words; the first source has to give up half of its words, the second can't give enough.
    size = F.element_at(F.array(F.lit(2), F.lit(16), F.lit(128)), (F.col("id") % 3 + 1).cast("int"))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 45_000, "a").otherwise("b").alias("source"), F.repeat(F.lit("w "), size).alias("text"))
    rows = mixing.mix_sources(docs, weights=(1, 9), share=0.8, favour=0.25)
    drawn = {(r["source"], r["size"]): r["share"] for r in rows.groupBy("source", "size").agg(F.avg(F.col("taken") / F.col("size")).alias("share")).collect()}
    words = 15_000 * (2 + 16 + 128)
    # 2 to the power of -0.25 for each further binary digit of the size: 2, 5 and 8 digits.
    odds = {2: 2**-0.5, 16: 2**-1.25, 128: 2**-2}
    level = (0.8 * 4 / 3 - 2 / 3) * words / sum(15_000 * n * w for n, w in odds.items())
    for n, w in odds.items():
        assert drawn["b", n] == 2
        assert drawn["a", n] == pytest.approx(min(1, level * w), abs=0.02)
    even = mixing.mix_sources(docs, weights=(1, 9), share=0.8, favour=0).where("source = 'a'")
    shares = [r["share"] for r in even.groupBy("size").agg(F.avg(F.col("taken") / F.col("size")).alias("share")).collect()]
    assert max(shares) - min(shares) < 0.03


def test_quality_of_labelled_texts(odd_docs, table):
    labels = table("labels")
    learned = labels.where("doc_id % 4 <> 0")
    views = quality.train(odd_docs, learned)
    rows = quality.score(odd_docs, views, "q", drop=("text",)).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum((r["q"]["quality"] >= 0.5) == bool(r["quality"]) for r in rows) >= 0.9 * len(rows)
    assert quality.score(odd_docs, quality.train(odd_docs, labels.limit(0)), "q").count() == odd_docs.count()


def test_rare_classes_are_found(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    models = quality.train(docs, labels.where("doc_id % 4 <> 0"))
    rows = quality.score(docs, models, "q", drop=("text",)).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    bad = [r["q"]["quality"] < 0.5 for r in rows if r["quality"] == 0]
    toxic = [r["q"]["toxicity"] >= 0.5 for r in rows if r["toxic"] == 1]
    wrong = [r["q"]["toxicity"] >= 0.5 for r in rows if r["toxic"] == 0]
    assert sum(bad) >= 0.9 * len(bad)
    assert sum(toxic) >= 0.8 * len(toxic) and sum(wrong) <= 0.01 * len(wrong), (sum(toxic) / len(toxic), sum(wrong) / len(wrong))


def test_texts_like_the_target_score_higher(odd_docs):
    rows = perplexity.score_difference(odd_docs, odd_docs.where("lang = 'de' AND doc_id % 2 = 0"), "lm", drop=("text",)).collect()
    score = {r["doc_id"]: r["lm"] for r in rows}
    assert score[-1]["score"] is None and score[-2]["n_tokens"] == 0
    german = [r["lm"]["score"] for r in rows if r["lang"] == "de" and r["doc_id"] % 2 and r["lm"]["n_tokens"] > 200]
    other = [r["lm"]["score"] for r in rows if r["lang"] == "en" and r["lm"]["n_tokens"] > 200]
    assert sorted(german)[len(german) // 10] > sorted(other)[-len(other) // 10]


def test_target_model_learns_from_every_target(spark):
    docs = spark.range(60_000).selectExpr("id doc_id", "concat('text ', id) text")
    found = perplexity.score_difference(docs, docs, "lm")
    assert found.where("lm.target_loss <> lm.background_loss").count() == 0


def test_empty_tables(spark, odd_docs, table):
    none = odd_docs.limit(0)
    items, labels = table("benchmark"), table("labels")
    assert simhash.near_duplicates(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert decontaminate.find_items(none, items)[0].count() == 0
    found, name = decontaminate.find_items(odd_docs, items.limit(0))
    assert found.where(F.size(F.col(name)["items"]) > 0).count() == 0
    assert personal.find_spans(none, personal.train(none), "s").count() == 0
    assert language.predict(odd_docs, language.train(none), "l").where("l.lang <> 'und'").count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert quality.score(none, quality.train(none, labels), "q").count() == 0
    assert perplexity.score_difference(none, labels, "lm").count() == 0


def test_repeated_rows_are_all_answered(odd_docs):
    twice = odd_docs.where("doc_id < 30").union(odd_docs.where("doc_id < 30"))
    operators = [simhash.near_duplicates, passages.remove_repeats, mixing.mix_sources, functools.partial(language.predict, model=language.train(twice), column="l")]
    assert {f(twice).count() for f in operators} == {twice.count()}
