"""The other end of the Avro topic: published records back into a typed table."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sabia.plans.publishing import avro_publisher
from sabia.schemas import FLAT_FIELDS
from sabia.session import work_path
from sabia.streaming.jobs import AVAILABLE_NOW, ONE_MINUTE, path_exists

MESSAGE = "seq long, topic string, value binary"
RECORD = "seq long, " + ", ".join(f"{name} {kind}" for name, kind, _ in FLAT_FIELDS)
_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
_BITS = {"int": 32, "long": 64}


def _number(data: bytes, at: int, bits: int) -> tuple[int, int]:
    """A variable-length number at ``at``, and where it ends."""
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        shift += 7
        at += 1
        if data[at - 1] < 128:
            break
    if value >> bits or shift >= bits + 7:
        raise ValueError("number too long")
    return (value >> 1) ^ -(value & 1), at


def read_record(data: bytes) -> list | None:
    """The 22 fields of one flat record; None unless the bytes are exactly one record."""
    out, at = [], 0
    try:
        for _, kind, nullable in FLAT_FIELDS:
            branch = 0
            if nullable:
                branch, at = _number(data, at, 64)
            if branch == 1:
                out.append(None)
            elif branch:
                return None
            elif kind == "double":
                out.append(struct.unpack_from("<d", data, at)[0])
                at += 8
            elif kind == "string":
                size, at = _number(data, at, 64)
                if not 0 <= size <= len(data) - at:
                    return None
                out.append(data[at:at + size].decode())
                at += size
            else:
                value, at = _number(data, at, _BITS[kind])
                out.append(value)
    except (IndexError, ValueError, struct.error):
        return None
    return out if at == len(data) else None


def decoded(messages: DataFrame) -> DataFrame:
    """``messages`` (``seq, topic, value``) with the record's fields, and ``readable``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [value and read_record(value) for value in batch.column(2).to_pylist()]
            nothing = [None] * len(FLAT_FIELDS)
            columns = zip(*[record or nothing for record in records]) if records else [[]] * len(FLAT_FIELDS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([bool(record) for record in records], pa.bool_()),
                 *[pa.array(c, _ARROW[kind]) for c, (_, kind, _) in zip(columns, FLAT_FIELDS)]],
                ["seq", "topic", "value", "readable", *[name for name, _, _ in FLAT_FIELDS]])

    return messages.select("seq", "topic", "value").mapInArrow(
        read, MESSAGE + ", readable boolean, " + RECORD.removeprefix("seq long, "))


def start_avro_consumer(spark: SparkSession, topic_path: str, out_path: str, checkpoint: str,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Read published messages as a stream into ``records`` and ``quarantine`` below ``out_path``.

    A value that is cut short, too long or not in the layout goes to the quarantine as it
    is, and the stream goes on. A batch that runs again replaces what it wrote before.
    """
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def store(messages: DataFrame, batch_id: int) -> None:
        rows = decoded(messages).persist()
        try:
            rows.where("readable").drop("topic", "value", "readable") \
                .write.mode("overwrite").parquet(f"{out_path}/records/batch_id={batch_id}")
            rows.where("NOT readable").select("seq", "topic", "value") \
                .write.mode("overwrite").parquet(f"{out_path}/quarantine/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return (reader.parquet(topic_path).writeStream.foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_MINUTE)).start())


def consume_published_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the feed's flat records, then read the topic back into a typed table."""
    work = work_path(spark, "avro_consumer")
    avro_publisher(spark, tables_dir).select("seq", "topic", "value").write.parquet(f"{work}/topic")
    start_avro_consumer(spark, f"{work}/topic", f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW) \
        .awaitTermination()
    if not path_exists(spark, f"{work}/out"):
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(f"{work}/out/records").drop("batch_id")
