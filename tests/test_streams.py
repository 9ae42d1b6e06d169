"""Stream behaviour: restart from a checkpoint, changed keys only, archive rolling."""

import json
import os

from pyspark.sql import functions as F

from geopulse.operators import counts
from geopulse.sources.topics import TOPIC_RECORD
from geopulse.streaming import jobs, runner
from geopulse.plans import streams


def write_batch(spark, folder, name, payloads, start):
    rows = [(0, start + i, None, None, p.encode() if p is not None else None) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, ts timestamp, key binary, value binary")
    df = df.withColumn("ts", F.current_timestamp()).select(*[f.name for f in TOPIC_RECORD.fields])
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def changelog_batches(spark, path):
    df = runner.read_changelog(spark, path).select(
        "offset", F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v"))
    out = {}
    for r in df.collect():
        out.setdefault(r["offset"], {})[r["k"]] = int(r["v"])
    return [out[b] for b in sorted(out)]


def state(s, c):
    return json.dumps({"state": s, "country": c})


def test_running_count_survives_restart(spark, tmp_path):
    topic = str(tmp_path / "states")
    os.makedirs(topic)
    sink, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(topic)
        runner.finish(runner.write_changelog(jobs.aggregate_stream(stream), sink, ckpt, interval=None))

    write_batch(spark, topic, "b0", [state("Texas", "US"), state("Texas", "US"), state("Punjab", "India"),
                                     state("Ohio", "US")], 0)
    run()
    # The last record is deliberately malformed (made up for the test).
    write_batch(spark, topic, "b1", [state("Texas", "US"), state("Punjab", "Pakistan"), "{not json"], 4)
    run()
    batches = changelog_batches(spark, sink)
    assert batches == [{"Texas": 2, "Punjab": 1, "Ohio": 1}, {"Texas": 3, "Punjab": 2, None: 1}]
    latest = counts.latest_per_key(runner.read_changelog(spark, sink))
    assert {r["key"].decode() if r["key"] else None: int(r["value"]) for r in latest.collect()} == \
        {"Texas": 3, "Punjab": 2, "Ohio": 1, None: 1}


def test_archive_rolls_by_record_count(spark, tmp_path):
    topic = str(tmp_path / "feed")
    os.makedirs(topic)
    # Made-up payloads; the last two are deliberately not JSON.
    payloads = [json.dumps({"n": i}) for i in range(25)] + ["not json", ""]
    write_batch(spark, topic, "b0", payloads, 0)
    stream = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(topic)
    out, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    runner.finish(streams.archive_stream(stream, out, ckpt, interval=None, max_records=10))
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    lines = []
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            part = fh.read().split("\n")[:-1]
        assert len(part) <= 10
        lines += part
    assert sorted(lines) == sorted(payloads)
    # A second run over the same input adds nothing.
    stream = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(topic)
    runner.finish(streams.archive_stream(stream, out, ckpt, interval=None, max_records=10))
    assert spark.read.text(out).count() == len(payloads)


def test_start_at_latest_skips_existing_files(spark, tmp_path):
    from geopulse.sources.tables import stream_table
    base = str(tmp_path)
    table = os.path.join(base, "t.parquet")
    spark.createDataFrame([(0, 0, "a")], "partition int, offset bigint, v string").coalesce(1).write.parquet(table)
    marker, out, ckpt = str(tmp_path / "start"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        s = stream_table(spark, base, "t", starting="latest", start_marker=marker)
        q = (s.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
        runner.finish(q)

    run()
    assert spark.read.parquet(out).count() == 0
    spark.createDataFrame([(0, 1, "b")], "partition int, offset bigint, v string") \
        .coalesce(1).write.mode("append").parquet(table)
    run()
    assert [r["v"] for r in spark.read.parquet(out).collect()] == ["b"]


def test_stage_starters_chain_through_topic_folders(spark, tmp_path, sf001):
    from geopulse.sources.tables import read_table
    from geopulse.streaming import stages
    from geopulse.plans import state_counts
    feed = str(tmp_path / "feed")
    read_table(spark, sf001, "feed_log").write.parquet(feed)
    gz = read_table(spark, sf001, "gazetteer")
    loc, st, cnt = (str(tmp_path / n) for n in ("locations", "states", "counts"))
    runner.finish(stages.start_clean(spark, feed, loc, str(tmp_path / "c1"), interval=None))
    runner.finish(stages.start_geocode(spark, loc, gz, st, str(tmp_path / "c2"), interval=None))
    runner.finish(stages.start_aggregate(spark, st, cnt, str(tmp_path / "c3"), interval=None))
    latest = counts.latest_per_key(runner.read_changelog(spark, cnt))
    got = sorted((r["key"].decode(), int(r["value"])) for r in latest.collect())
    want = sorted((r["state"], r["count"]) for r in state_counts.state_counts(spark, sf001).collect())
    assert got == want


def test_stream_dedup_keeps_late_records(spark, tmp_path):
    import datetime as dt
    from geopulse.operators import records
    src = str(tmp_path / "src")
    now = dt.datetime(2020, 6, 1, 12, 0, 0)
    spark.createDataFrame([(0, 1, now, None, b"x"), (0, 2, now, None, b"y")], TOPIC_RECORD) \
        .coalesce(1).write.parquet(f"{src}/a")
    spark.createDataFrame([(1, 1, now - dt.timedelta(days=2), None, b"old"), (0, 1, now, None, b"x")],
                          TOPIC_RECORD).coalesce(1).write.parquet(f"{src}/b")
    stream = (spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(src))
    out = str(tmp_path / "out")
    q = (records.distinct_records(stream).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    runner.finish(q)
    got = sorted((r["partition"], r["offset"], r["value"]) for r in spark.read.parquet(out).collect())
    assert got == [(0, 1, b"x"), (0, 2, b"y"), (1, 1, b"old")]


def test_repeats_pass_once_without_a_time_limit(spark, tmp_path):
    """A repeat two days later and after a restart is dropped; a late record that is new passes."""
    import datetime as dt
    from geopulse.session import ship_package
    from geopulse.streaming import once
    ship_package(spark)
    start = dt.datetime(2020, 6, 1)
    batches = [[(0, o, start) for o in (*range(40), 3, 3)], [(0, 7, start + dt.timedelta(days=2)), (0, 45, start), (1, 7, start)],
               [(0, o, start) for o in range(50)]]
    seen = []
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, "partition int, offset bigint, ts timestamp").coalesce(1).write.mode("append") \
            .parquet(str(tmp_path / "source"))
        stream = spark.readStream.schema("partition int, offset bigint, ts timestamp").parquet(str(tmp_path / "source"))
        runner.finish(once.each_record_once(stream).writeStream.format("parquet").option("path", str(tmp_path / "out"))
                      .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
        seen.append(spark.read.parquet(str(tmp_path / "out")).select("partition", "offset").collect())
    assert [len(rows) for rows in seen] == [40, 42, 51]
    assert len(set(seen[-1])) == 51


def test_seen_offsets_are_kept_as_intervals():
    import random
    import numpy as np
    from geopulse.streaming import once
    rng, seen = random.Random(1), set()
    firsts = lasts = np.zeros(0, np.int64)
    for _ in range(60):
        numbers = np.array(sorted(set(rng.choices(range(300), k=rng.randint(1, 30)))))
        new = once.unseen(numbers, firsts, lasts)
        assert new.tolist() == [n not in seen for n in numbers.tolist()]
        seen |= set(numbers.tolist())
        if new.any():
            firsts, lasts = once.merged(numbers[new], firsts, lasts)
        assert {n for a, b in zip(firsts, lasts) for n in range(a, b + 1)} == seen
        assert (firsts[1:] > lasts[:-1] + 1).all()
