"""Structured Streaming jobs: landing the stream and keeping the detail tables current.

Both jobs run their work in ``foreachBatch`` and write every output of batch
``N`` into a ``batch_id=N`` partition with dynamic partition overwrite. Spark
replays an interrupted batch with the same offsets, so the replay rewrites
exactly the same partitions: no record is lost or landed twice. State that
must outlive a batch (pending orphans, running counts) lives in tables
versioned by batch, not in the state store.
"""
