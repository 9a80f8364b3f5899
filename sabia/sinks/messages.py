"""Message sinks: Kafka in production, Parquet or console elsewhere.

A message table holds ``topic``, an optional ``key`` and ``value``, which is
the input shape of Spark's Kafka sink. The Kafka connector is a separate
package; without it, pass ``sink_format="parquet"`` and a ``path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, sink_format: str = "kafka", path: str | None = None,
            options: dict[str, str] | None = None, mode: str = "append") -> None:
    """Write a batch of messages (``topic``, ``key``, ``value``).

    For Kafka, ``options`` carries ``kafka.bootstrap.servers`` and producer
    settings such as ``kafka.acks`` ("all" waits for every in-sync replica).
    Other columns, such as ``seq``, reach only file sinks.
    """
    if sink_format == "kafka":
        df.select(*[c for c in ("topic", "key", "value") if c in df.columns]) \
            .write.format("kafka").options(**(options or {})).save()
    else:
        df.write.format(sink_format).options(**(options or {})).mode(mode).save(path)
