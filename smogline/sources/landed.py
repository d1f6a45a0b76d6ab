"""Reading landed responses: one row per request attempt, body kept as text.

The landed table (or landing area) is the system of record of the extract
jobs.  Readers here select rows by source, drop repeated landings of the
same response and parse bodies with the declared feed schemas.  A body is
*readable* when all of it is one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.schemas import CORRUPT, REQUEST_KEY, SOURCE_SCHEMAS

# Columns of a parsed document besides ``doc`` and ``readable``.
DOCUMENT_KEYS = ["source", "run_stamp", "location_id", "start_date", "end_date"]

PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def of_source(landed: DataFrame, source: str) -> DataFrame:
    """Rows of exactly one source; a name that merely starts with it is
    another source.  The equality reaches the Parquet scan as a pushed filter."""
    return landed.where(F.col("source") == F.lit(source))


def answered(landed: DataFrame) -> DataFrame:
    """Rows whose request returned status 200 with a body."""
    return landed.where((F.col("status") == 200) & F.col("body").isNotNull())


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per landed request; repeated landings of a response count once."""
    return df.dropDuplicates(REQUEST_KEY)


def json_values(text: Column, value_type: T.DataType) -> Column:
    """The JSON value that makes up all of ``text``, in an array of its own;
    null for anything else: broken or cut-off text, several values, or a value
    with text after it.  The token ``NaN`` counts as a number.

    ``from_json`` stops after the first value, so the text is parsed inside a
    frame whose end must be reached."""
    frame = T.StructType([
        T.StructField("v", T.ArrayType(value_type)), T.StructField("end", T.BooleanType()), T.StructField(CORRUPT, T.StringType()),
    ])
    framed = F.from_json(F.concat(F.lit('{"v":['), text, F.lit('],"end":true}')), frame, PERMISSIVE)
    # The lambda reads the parse through its variable, so it is evaluated once.
    whole = F.filter(F.array(framed), lambda p: p[CORRUPT].isNull() & p["end"] & (F.size(p["v"]) == 1))
    return F.get(F.transform(whole, lambda p: p["v"]), F.lit(0))


def parsed(body: Column, schema: T.StructType) -> Column:
    """The body parsed with ``schema``; null unless it is one JSON object."""
    return F.get(json_values(body, schema), F.lit(0))


def readable(doc: Column) -> Column:
    """True when a parsed body was a valid JSON object."""
    return doc.isNotNull()


def is_valid_json(body: Column) -> Column:
    """True when the text is one JSON value of any kind."""
    return json_values(body, T.StringType()).isNotNull()


def _is_series(schema: T.StructType) -> bool:
    """True when the schema holds a block of parallel arrays."""
    return any(
        isinstance(f.dataType, T.StructType) and any(isinstance(g.dataType, T.ArrayType) for g in f.dataType.fields)
        for f in schema.fields
    )


def documents(
    landed: DataFrame,
    source: str,
    schema: T.StructType | None = None,
    *,
    only_readable: bool = True,
) -> DataFrame:
    """Parsed responses of one source, one row per request.

    Columns: ``DOCUMENT_KEYS``, ``doc`` (the parsed body) and ``readable``.  With ``only_readable`` the unreadable bodies are left out.
    """
    schema = schema or SOURCE_SCHEMAS[source][0]
    rows = answered(of_source(landed, source))
    if _is_series(schema):
        # Parsed arrays are larger than their text: deduplicate the raw rows,
        # then parse each distinct document once, after the shuffle.
        unique = distinct_requests(rows.select(*DOCUMENT_KEYS, "body"))
        out = unique.select(*DOCUMENT_KEYS, parsed(F.col("body"), schema).alias("doc"))
    else:
        # A parsed point reading is smaller than its text: parse before the
        # deduplicating shuffle so only the declared fields travel.
        out = distinct_requests(rows.select(*DOCUMENT_KEYS, parsed(F.col("body"), schema).alias("doc")))
    out = out.withColumn("readable", readable(F.col("doc")))
    if only_readable:
        out = out.where(F.col("readable"))
    return out


def require(ok: Column, message: Column, value: Column) -> Column:
    """``value`` when ``ok`` holds, else fail the job with ``message``.

    Used on a column that later stages consume, so that the check cannot be
    pruned away by the optimizer."""
    return F.when(ok, value).otherwise(F.raise_error(message))


def describe(prefix: str) -> Column:
    """Text naming the landed request of the current row, for error messages."""
    return F.concat_ws(
        " ",
        F.lit(prefix),
        F.concat_ws("/", F.col("source"), F.col("run_stamp"), F.col("location_id").cast("string"),
                    F.col("start_date").cast("string")),
    )
