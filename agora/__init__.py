"""Social-network event warehouse on Spark.

Events arrive as JSON on a message stream and as objects in a bucket. They are
landed in an append-only raw layer, validated into ten typed detail tables,
projected into a property graph and summarised in daily marts. Every step is a
DataFrame transformation; the jobs in :mod:`agora.plans` and
:mod:`agora.streaming` wire them to storage.
"""

__all__ = ["session", "specs"]
