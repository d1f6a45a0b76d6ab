"""Declared schemas of the feed responses and of the products.

Every numeric leaf of an air or weather service response is read as ``double``: the
service writes whole numbers with or without a decimal point, and Spark reads
``21.0`` into an integer field as null.  Whole-number outputs are cast
afterwards.  Station values are read as text and cast, because the station
service writes ``"-"`` where it has no index.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()

# Name of the column that ``from_json`` fills with text that is not valid JSON.
CORRUPT = "_corrupt_record"

# The seven air variables requested from the air service, in request order.
AIR_VARIABLES = [
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "ozone",
    "sulphur_dioxide",
    "european_aqi",
]

# Column order of the daily history product's pollutant means.
DAILY_AIR_COLUMNS = [
    "pm10",
    "pm2_5",
    "nitrogen_dioxide",
    "ozone",
    "sulphur_dioxide",
    "carbon_monoxide",
    "european_aqi",
]

# Short snapshot names of the current air block's fields.
AIR_SHORT_NAMES = [
    ("pm25", "pm2_5"),
    ("pm10", "pm10"),
    ("co", "carbon_monoxide"),
    ("no2", "nitrogen_dioxide"),
    ("o3", "ozone"),
    ("so2", "sulphur_dioxide"),
]

# Pollutant keys of a station document's ``iaqi`` map, in snapshot order.
STATION_POLLUTANTS = ["pm25", "pm10", "no2", "o3", "so2", "co"]

# Daily weather variables of the history feed and their product names.
WEATHER_HISTORY_NAMES = [
    ("temp_max", "temperature_2m_max"),
    ("temp_min", "temperature_2m_min"),
    ("precipitation", "precipitation_sum"),
]

# Daily weather variables of the daily extract feed and their product names.
WEATHER_DAILY_NAMES = [
    ("temp_max", "temperature_2m_max"),
    ("temp_min", "temperature_2m_min"),
    ("temp_mean", "temperature_2m_mean"),
    ("precipitation", "precipitation_sum"),
    ("wind_mean", "windspeed_10m_mean"),
]


def _struct(fields):
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


ENVELOPE_FIELDS = [
    ("latitude", D),
    ("longitude", D),
    ("generationtime_ms", D),
    ("utc_offset_seconds", D),
    ("timezone", S),
    ("timezone_abbreviation", S),
    ("elevation", D),
]


def with_envelope(*fields) -> T.StructType:
    """Envelope fields and the given block fields."""
    return _struct(ENVELOPE_FIELDS + list(fields))


ENVELOPE = with_envelope()

AIR_CURRENT = with_envelope(
    (
        "current",
        _struct([("time", S), ("interval", D)] + [(v, D) for v in AIR_VARIABLES]),
    )
)

WEATHER_CURRENT = with_envelope(
    (
        "current_weather",
        _struct(
            [
                ("time", S),
                ("interval", D),
                ("temperature", D),
                ("windspeed", D),
                ("winddirection", D),
                ("is_day", D),
                ("weathercode", D),
            ]
        ),
    )
)


def series_block(block: str, variables: list[str]) -> T.StructType:
    """A response whose ``block`` holds parallel arrays aligned with ``time``."""
    fields = [("time", T.ArrayType(S))] + [(v, T.ArrayType(D)) for v in variables]
    return with_envelope((block, _struct(fields)))


AIR_HOURLY = series_block("hourly", AIR_VARIABLES)
AIR_DAILY = series_block("daily", AIR_VARIABLES)
WEATHER_HISTORY = series_block("daily", [src for _, src in WEATHER_HISTORY_NAMES])
WEATHER_DAILY = series_block("daily", [src for _, src in WEATHER_DAILY_NAMES])

STATION = _struct(
    [
        ("status", S),
        (
            "data",
            _struct(
                [
                    ("aqi", S),
                    ("idx", S),
                    (
                        "city",
                        _struct(
                            [
                                ("geo", T.ArrayType(D)),
                                ("name", S),
                                ("url", S),
                                ("location", S),
                            ]
                        ),
                    ),
                    ("dominentpol", S),
                    ("iaqi", T.MapType(S, _struct([("v", S)]))),
                    (
                        "time",
                        _struct([("s", S), ("tz", S), ("v", S), ("iso", S)]),
                    ),
                    (
                        "forecast",
                        _struct(
                            [
                                (
                                    "daily",
                                    T.MapType(
                                        S,
                                        T.ArrayType(
                                            _struct(
                                                [
                                                    ("avg", S),
                                                    ("day", S),
                                                    ("max", S),
                                                    ("min", S),
                                                ]
                                            )
                                        ),
                                    ),
                                )
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# Response schema and block name per source of the feed definitions.
SOURCE_SCHEMAS = {
    "air_current": (AIR_CURRENT, "current"),
    "weather_current": (WEATHER_CURRENT, "current_weather"),
    "station": (STATION, "data"),
    "air_daily": (AIR_DAILY, "daily"),
    "weather_daily": (WEATHER_DAILY, "daily"),
    "air_history": (AIR_HOURLY, "hourly"),
    "weather_history": (WEATHER_HISTORY, "daily"),
}

LANDED_COLUMNS = [
    "source",
    "run_stamp",
    "location_id",
    "start_date",
    "end_date",
    "url",
    "status",
    "error",
    "body",
    "landed_at",
]

# A landed request is identified by these columns; rows equal in them are
# repeated landings of the same response.
REQUEST_KEY = ["source", "run_stamp", "location_id", "start_date"]

SNAPSHOT_COLUMNS = [
    "location_id",
    "timestamp",
    "pm25",
    "pm10",
    "co",
    "no2",
    "o3",
    "so2",
    "aqi_eu",
    "temperature",
    "windspeed",
    "winddirection",
    "weathercode",
]

WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("pm25", D),
        T.StructField("pm10", D),
        T.StructField("co", D),
        T.StructField("no2", D),
        T.StructField("o3", D),
        T.StructField("so2", D),
        T.StructField("aqi_eu", T.LongType()),
        T.StructField("temperature", D),
        T.StructField("windspeed", D),
        T.StructField("winddirection", T.LongType()),
        T.StructField("weathercode", T.LongType()),
        T.StructField("city", S),
        T.StructField("aqi", T.LongType()),
    ]
)

HISTORY_COLUMNS = (
    ["location_id", "date"] + DAILY_AIR_COLUMNS + ["temp_max", "temp_min", "precipitation"]
)
