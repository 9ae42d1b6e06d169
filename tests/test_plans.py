"""Plan shape and source options."""

import contextlib
import io
import re

from geopulse.operators import geocode
from geopulse.plans import geocoder, state_counts, stored
from geopulse.sources.tables import read_table
from geopulse.sources.topics import KafkaTopic


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_kafka_options():
    t = KafkaTopic("broker:9092", "locations", starting_offsets="latest", fail_on_data_loss=True,
                   max_offsets_per_trigger=10)
    assert t.reader_options() == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "locations",
                                  "startingOffsets": "latest", "failOnDataLoss": "true",
                                  "maxOffsetsPerTrigger": "10"}
    assert KafkaTopic("b", "twitter").reader_options()["failOnDataLoss"] == "false"
    assert t.writer_options() == {"kafka.bootstrap.servers": "broker:9092", "topic": "locations"}


def test_state_count_runs_in_the_jvm(spark, sf001):
    text = plan_text(state_counts.state_counts(spark, sf001))
    assert "EvalPython" not in text
    assert "ReadSchema: struct<partition:int,offset:bigint,value:binary>" in text
    assert "BroadcastHashJoin" in text


def test_resolver_is_called_once_per_row(spark, sf001):
    texts = read_table(spark, sf001, "location_log").selectExpr("cast(value as string) as t")
    df = geocode.geocode_with_resolver(texts, "t", lambda: (lambda s: None)).where("state is not null")
    text = plan_text(df)
    nodes = re.findall(r"^\(\d+\) (\w+)", text, flags=re.M)
    assert nodes.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in nodes


def test_cached_answers_are_joined_in_the_jvm(spark, sf001):
    text = plan_text(geocoder.geocode_join(spark, sf001))
    assert "EvalPython" not in text and "Join" in text


def test_search_is_a_top_k(spark, sf001):
    text = plan_text(stored.search_tweets(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_broadcast_check_moves_no_rows(spark):
    """One count and size per task meet, however large the side is."""
    from geopulse.operators import joins
    side = spark.range(1000).selectExpr("id", "repeat('x', 100) as text", "array(id) as list")
    text = plan_text(joins.broadcast_size(side))
    assert "Limit" not in text and text.count("HashAggregate") >= 2
    assert joins.broadcast_size(side).first()["rows"] == 1000
    assert joins.broadcast_size(side).first()["bytes"] >= 108_000
    assert "BroadcastExchange" in plan_text(side.join(joins.broadcast_if_bounded(side, max_rows=1000), "id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limits in ({"max_rows": 999}, {"max_bytes": 50_000}):
            assert "BroadcastExchange" not in plan_text(side.join(joins.broadcast_if_bounded(side, **limits), "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
