"""Apply amendments to the stored log as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gatebook.sinks.amended_log import AmendedLog
from gatebook.streaming.launch import start_query


def start_amendment_stream(
    amendments: DataFrame, log: AmendedLog, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch of the ``amendments`` stream to ``log``.

    The query is stateless. The table tracks the latest amendment applied to each record, so a
    late, duplicate or replayed amendment never overwrites a newer one.
    """
    writer = amendments.writeStream.foreachBatch(
        lambda batch, _batch_id: log.apply(batch)
    )
    return start_query(amendments.sparkSession, writer, checkpoint, interval)
