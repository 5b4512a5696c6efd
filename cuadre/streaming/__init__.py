"""Structured Streaming jobs over the landing zone.

A stream cannot wait for a listing to complete, so each readable page is processed independently: every
delivered record is accepted, and invalid dates become null. Late data is never dropped. The latest record by
arrival order is kept regardless of processing order, so results do not depend on batch boundaries or restarts.

Each job returns a ``DataStreamWriter``. Start it with a trigger of your choice, or pass it to ``drain``.
"""

from pyspark.sql.streaming import DataStreamWriter


def drain(writer: DataStreamWriter) -> None:
    """Process all data that has landed since the job's last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
