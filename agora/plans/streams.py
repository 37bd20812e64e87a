"""Streaming jobs run over the stream table of a warehouse folder until it is drained."""

from __future__ import annotations

from agora.operators.batches import orphan_retries
from agora.plans.detail import staged_events
from agora.session import job, scratch_path, written
from agora.sources.stream import POSITION, read_records
from agora.streaming.incremental import IncrementalDetail
from agora.streaming.landing import read_raw, record_stream, start_landing


def record_table(spark, root):
    """The stream table of a warehouse folder, read as a stream."""
    # As a pattern, the path may name one file as well as a folder of files.
    return record_stream(spark, f"{root.rstrip('/')}/event_stream.parque[t]")


@job
def stream_to_raw(spark, root, work=None):
    """Land every event record of the stream in the raw layer (checkpointed), and read it back."""
    work = work or scratch_path(spark, "landing")
    query = start_landing(record_table(spark, root), f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoint")
    query.awaitTermination()
    return read_raw(spark, f"{work}/raw")


def run_incremental(spark, records, work: str) -> IncrementalDetail:
    job = IncrementalDetail(spark, f"{work}/state")
    job.start(records, f"{work}/checkpoint").awaitTermination()
    return job


@job
def incremental_dds_stream(spark, root, work=None):
    """Keep the detail tables current from the stream; returns the posts table as kept."""
    job = run_incremental(spark, record_table(spark, root), work or scratch_path(spark, "incremental"))
    return job.table("posts")


@job
def streaming_activity_counts(spark, root, work=None):
    """Accepted posts, comments and reactions per creation day, kept current from the stream."""
    job = run_incremental(spark, record_table(spark, root), work or scratch_path(spark, "incremental"))
    return job.activity_counts()


@job
def stream_restart_resume(spark, root, work=None, files=12, stops=2):
    """Land the stream while stopping it ``stops`` times and restarting it from its checkpoint; read the raw layer back.

    The records are first laid out in ``files`` files by arrival, so that stops fall
    between and inside batches. The last run drains the stream, and its failure is
    raised.
    """
    work = work or scratch_path(spark, "restarts")
    read_records(spark, root).repartitionByRange(files, "kafka_ts").write.parquet(f"{work}/records")
    records = record_stream(spark, f"{work}/records", max_files=max(1, files // 4))
    folders = f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoint"
    for _ in range(stops):
        query = start_landing(records, *folders)
        query.awaitTermination(3)
        query.stop()
    start_landing(records, *folders).awaitTermination()
    return read_raw(spark, f"{work}/raw").drop("loaded_at")


@job
def retry_orphans(spark, root, work=None):
    """Comments that waited for a parent when the stream is loaded one batch per arrival day.

    The waiting comments are stored by arrival day under ``work``, each with the day
    it was accepted, and read back from there.
    """
    waiting = f"{work or scratch_path(spark, 'waiting')}/comments"
    return written(orphan_retries(staged_events(spark, root), "comment"), waiting, "arrival_dt").select("comment_id", *POSITION, "arrival_dt", "accepted_dt")
