"""A published star that grows with a stream of raw records.

Each micro-batch is one incremental load: all seven tables gain their new rows in one
release.  The release carries the stream's and the batch's name, so a batch that runs
again after a stop, because its progress was not yet noted, is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salestar.plans.incremental import incremental_star_load


def keep_star(stream: DataFrame, warehouse: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each arriving record to the star published under ``warehouse``; progress is kept in ``checkpoint``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        incremental_star_load(batch, warehouse, load=f"{checkpoint}#{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
