"""The fields that occur in JSON payloads, without a schema."""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.session import new_work_dir, ship_package

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def _not_json(text: str) -> None:
    raise ValueError(text)


def fields_of(text: str | None) -> frozenset | None:
    """(path, type) of every value below a JSON object; None if ``text`` is no object."""
    try:
        root = json.loads(text or "", parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None
    if not isinstance(root, dict):
        return None
    found, open_values = set(), [("", root)]
    while open_values:
        path, value = open_values.pop()
        inner = ([(f"{path}.{key}" if path else key, v) for key, v in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", v) for v in value])
        for name, v in inner:
            found.add((name, KINDS[type(v)]))
            if isinstance(v, (dict, list)):
                open_values.append((name, v))
    return frozenset(found)


def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(partition, offset, day, text) to (partition, offset, day, shape, fields).

    ``shape`` numbers a set of fields by its hash. ``fields`` lists them in the
    first row of a batch that has the shape and is null in the others.
    """
    for batch in batches:
        keep, numbers, lists, known = [], [], [], {}
        for text in batch.column(3).to_pylist():
            found = fields_of(text)
            keep.append(found is not None)
            if found is not None:
                new = found not in known
                if new:
                    listed = json.dumps(sorted(found)).encode()
                    known[found] = int.from_bytes(blake2b(listed, digest_size=8).digest(), "big", signed=True)
                numbers.append(known[found])
                lists.append([{"path": p, "type": t} for p, t in sorted(found)] if new else None)
        own = batch.select([0, 1, 2]).filter(pa.array(keep, pa.bool_()))
        kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
        yield pa.record_batch([*own.columns, pa.array(numbers, pa.int64()), pa.array(lists, kind)],
                              names=["partition", "offset", "day", "shape", "fields"])


def field_census(payloads: DataFrame) -> DataFrame:
    """``path, type, records, share, first_day, last_day`` of every field below a JSON object.

    ``payloads`` has ``partition, offset, day, text``; repeated rows of a record
    count once. Payloads of one kind have the same set of fields, so records are
    counted by set, and only the sets are taken apart.
    """
    ship_package(payloads.sparkSession)
    path = f"{new_work_dir(payloads.sparkSession, 'field-shapes')}/records"
    (payloads.select("partition", "offset", "day", "text")
     .mapInArrow(shapes, "partition int, offset bigint, day date, shape bigint, "
                         "fields array<struct<path:string,type:string>>").write.parquet(path))
    found = payloads.sparkSession.read.parquet(path)
    counted = (found.select("partition", "offset", "day", "shape").distinct().groupBy("shape")
               .agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    total = found.select("partition", "offset").distinct().count()
    each = (found.where(F.col("fields").isNotNull()).groupBy("shape").agg(F.first("fields").alias("fields"))
            .join(counted, "shape").withColumn("f", F.explode("fields")))
    return (each.groupBy("f.path", "f.type")
            .agg(F.sum("n").alias("records"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
            .select("path", "type", "records", (F.col("records") / F.lit(total)).alias("share"), "first_day", "last_day"))
