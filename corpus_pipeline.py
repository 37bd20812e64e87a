"""Turn raw documents into a training mix: five stages, each working on all that the one before it kept.

Every stage takes ``(spark, docs, sf_dir)``, with ``sf_dir`` the folder of the input
tables, and returns a DataFrame. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import decontaminate, language, mixing, personal, simhash
from agora.llm.tables import read, unused
from agora.session import scratch_path


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null texts and texts without letters go."""
    model = language.train(docs)
    column = unused(docs, "found")
    return language.predict(docs, model, column).where(F.col(column)["lang"] != language.UNKNOWN).drop(column)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-copies only the document with the smallest id."""
    groups = simhash.near_duplicates(docs, shingle=3, radius=3)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    rows, column = decontaminate.find_items(docs, read(spark, sf_dir, "benchmark"))
    return rows.where(~decontaminate.contaminated(F.col(column))).drop(column)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal.redact(docs, personal.train(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the mix, with the number of words each one has and the number the mix takes.

    A number above a document's own says that it is repeated. Both columns are named
    ``size`` and ``taken``, lengthened where ``docs`` has such a column.
    """
    size, taken = unused(docs, "size"), unused(docs, "taken")
    words = mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5).where("taken > 0")
    words = words.groupBy("doc_id").agg(F.max("size").alias(size), F.max("taken").alias(taken))
    return docs.join(words, "doc_id").select(*docs.columns, size, taken)


STAGES = [
    ("language", identified_languages),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
