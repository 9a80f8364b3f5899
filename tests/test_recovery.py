"""Late and repeated input, restarts after a crash, strict JSON and long chains."""

from __future__ import annotations

import datetime
import os
import random

from sabia.operators.accounts import mention_components
from sabia.operators.messages import classify_messages
from sabia.sources.tables import read_raw_message_stream
from sabia.streaming.jobs import KeyOffsets

LINE = "seq long, received_at timestamp, value string"


def test_raw_stream_keeps_late_lines_and_drops_late_copies(spark, scratch):
    noon = datetime.datetime(2026, 3, 2, 12)
    late, hours = noon - datetime.timedelta(hours=5), noon + datetime.timedelta(hours=9)
    batches = [[(i, noon, "{}") for i in range(10)], [(i, late, "{}") for i in range(10, 20)],
               [(3, noon, "{}"), (12, late, "{}"), (20, hours, "{}")]]
    for rows in batches:  # each batch is a run of its own, as after a restart
        spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = read_raw_message_stream(spark, f"{scratch}/in")
        stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state") \
            .trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
    got = sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == list(range(21))


def test_only_whole_json_values_are_json(spark):
    # made-up lines, some broken on purpose
    lines = {'{"created_at":"x"}': "status", ' {"created_at":"x"} ': "status",
             '{"created_at":"x"} trailing': "corrupt", "{'delete':{}}": "corrupt",
             "[1] x": "corrupt", "[1]": "unknown", '"text"': "unknown", "null": "unknown",
             "1,2": "corrupt", "": "corrupt", '{"a":1,"a":2}': "unknown", '{"limit":{}}': "limit",
             "1],[2": "corrupt", "1} x": "corrupt", "<html>": "corrupt"}
    now = datetime.datetime(2026, 3, 2)
    raw = spark.createDataFrame([(i, now, v) for i, v in enumerate(lines)], LINE)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    got = {r.seq: r.kind for r in classify_messages(raw).collect()}
    assert {v: got[i] for i, v in enumerate(lines)} == lines


def test_key_offsets_survive_a_crash_while_recording(spark, scratch):
    offsets = KeyOffsets(spark, f"{scratch}/keys")
    offsets.record(0, 0, 7)
    os.makedirs(f"{scratch}/keys/batch_id=1")  # the entry of batch 1 was never finished
    assert offsets.first_key(1) == 7
    offsets.record(1, 7, 2)
    assert offsets.first_key(2) == 9


def test_components_of_long_chains(spark):
    order = [1, *range(400, 1, -1)]
    edges = list(zip(order, order[1:])) + [(900, 900), (901, 902)]
    random.Random(1).shuffle(edges)
    got = {r.user_id: (r.component, r.size) for r in mention_components(
        spark.createDataFrame(edges, "src_id long, dst_id long")).collect()}
    assert got == {**{i: (1, 400) for i in range(1, 401)}, 900: (900, 1), 901: (901, 2), 902: (901, 2)}
