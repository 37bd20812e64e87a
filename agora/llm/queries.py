"""The operators with production parameters, each over its whole table; all take ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.archives import capture_runs, merge_index, with_revisits, write_archives
from agora.llm.decontaminate import contaminated, find_items, hit_words
from agora.llm.language import predict, train
from agora.llm.mixing import mix_sources
from agora.llm.passages import remove_repeats
from agora.llm.perplexity import score_difference
from agora.llm.personal import KINDS, find_spans
from agora.llm.personal import train as train_spans
from agora.llm.quality import score
from agora.llm.quality import train as train_quality
from agora.llm.simhash import near_duplicates
from agora.llm.tables import read
from agora.llm.tokens import read_tokens, write_tokens
from agora.llm.vectors import near_vectors
from agora.session import scratch_path

# The pages table has no capture times, so all captures carry one.
CAPTURED_AT = "2024-01-01T00:00:00Z"


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(read(spark, root, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside benchmark passages and the items these come from."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    rows, column = find_items(docs, read(spark, root, "benchmark"), drop=("text",))
    found = F.col(column)
    return rows.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(found).alias("contaminated"),
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.where(~held_out))
    rows = predict(docs.select("doc_id", "text"), model, "found", drop=("text",))
    return rows.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes from each, by source weight."""
    rows = mix_sources(read(spark, root, "documents"), weights=(3, 1, 2), share=1.5)
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the certain spans, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    rows = find_spans(docs, train_spans(docs), "found", drop=("text",))
    certain = F.filter("found", lambda s: s["certain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(number, KINDS), F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among the embeddings of each label, and which vector of each stays."""
    found = near_vectors(read(spark, root, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def capture_history(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and list all captures with those that repeat a payload."""
    pages = read(spark, root, "pages")
    captures = pages.select(F.col("page_id").alias("record_id"), "url", F.lit(CAPTURED_AT).alias("captured_at"), F.col("html").alias("payload"))
    folder = scratch_path(spark, "archives")
    write_archives(captures, folder)
    index = merge_index(with_revisits(capture_runs(spark, folder)))
    return index.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 words and more that also stand earlier."""
    rows = remove_repeats(read(spark, root, "documents"), window=20)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity of every document as two co-trained classifiers see them, whether it is good enough to keep, and whether it is toxic."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang", "source")
    rows = score(docs, train_quality(docs, read(spark, root, "labels")), "found", drop=("text", "lang", "source"))
    return rows.select("doc_id", "found.*", (F.col("found.quality") >= 0.5).alias("kept"), (F.col("found.toxicity") >= 0.5).alias("toxic"))


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document resembles the documents labelled good than the whole corpus."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    good = read(spark, root, "labels").where("quality = 1")
    return score_difference(docs, good, "found", drop=("text",)).select("doc_id", "found.*")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read these back, and list where each document lies in them and a checksum of its ids."""
    folder = scratch_path(spark, "tokens")
    write_tokens(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    ids = F.col("ids")
    return read_tokens(spark, folder).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))
