"""Jobs that write accepted rows back out as stream records or bucket objects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agora.plans.detail import detail_load
from agora.session import job, scratch_path
from agora.sources import sinks as K

EXPORT_DAY = dt.date(2024, 3, 1)


@job
def publish_events(spark, root):
    """Every detail row as a JSON event on its table's topic."""
    return K.publish_records(detail_load(spark, root).tables())


@job
def export_batch(spark, root, day=EXPORT_DAY, folder=None):
    """One day's communities, memberships, media and pins written as JSON array objects.

    The objects go to ``folder`` (a fresh folder under the checkpoint root by
    default), one file per object key. Returns the events with their
    object key.
    """
    tables = detail_load(spark, root).tables()
    run_time = spark.range(1).select(F.date_format(F.current_timestamp(), "HHmmss")).first()[0]
    objects = K.batch_objects(K.day_events(tables, day).persist(), day, run_time)
    K.write_objects(objects, folder or scratch_path(spark, "bucket"))
    return objects
