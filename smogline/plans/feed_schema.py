"""The fields and value types that each feed's responses have carried."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.sources.landed import answered, distinct_requests, is_valid_json

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def fields_of(body: str) -> list[dict[str, str]]:
    """Each distinct path and type inside a JSON document.  Keys are joined by a
    dot and ``[]`` stands for entering an array.  Text that is no document, or a
    single value, has none."""
    try:
        document = json.loads(body, parse_int=float)
    except (ValueError, RecursionError):
        return []
    found, waiting = set(), [("", document)] if isinstance(document, (dict, list)) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, TYPES[type(v)]) for p, v in inner)
        waiting += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return [{"path": path, "type": kind} for path, kind in sorted(found)]


# Arrow would hand over thousands of bodies at once, and a body can be large.
_fields = F.udf(fields_of, T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType())])),
                useArrow=False)


def feed_schema(landed: DataFrame) -> DataFrame:
    """Per source, path and type: the documents that carry it, and the first and
    last run that did."""
    usable = answered(landed).where(is_valid_json(F.col("body")))
    # Only the fields travel to the deduplicating shuffle, not the bodies.
    docs = distinct_requests(
        usable.select("source", "run_stamp", "location_id", "start_date", _fields("body").alias("_fields"))
    )
    return docs.select("source", "run_stamp", F.inline("_fields")).groupBy("source", "path", "type").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("run_stamp").alias("first_stamp"),
        F.max("run_stamp").alias("last_stamp"),
    )
