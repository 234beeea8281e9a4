"""Declared schemas of the input tables and of the stored tables."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


MONEY = DecimalType(18, 2)
POINT = _struct(("lon", DoubleType()), ("lat", DoubleType()))

# Input tables, as exported by each person's services.
INPUTS = {
    "term_periods": _struct(
        ("person_id", LongType()), ("term", StringType()), ("semester", IntegerType()),
        ("period", StringType()), ("start", StringType()), ("end", StringType())),
    "transcript_rows": _struct(
        ("person_id", LongType()), ("term", StringType()), ("course", StringType()),
        ("grade", DoubleType()), ("in_gpa", IntegerType())),
    "places": _struct(
        ("person_id", LongType()), ("name", StringType()), ("latitude", DoubleType()),
        ("longitude", DoubleType()), ("radius", DoubleType())),
    # The motion guesses in `activity` are never used, so they are left out of the read.
    "location_pings": _struct(
        ("person_id", LongType()), ("deviceTag", LongType()), ("timestampMs", StringType()),
        ("timestamp", StringType()), ("latitudeE7", LongType()), ("longitudeE7", LongType()),
        ("accuracy", IntegerType()), ("altitude", IntegerType()),
        ("verticalAccuracy", IntegerType()), ("velocity", IntegerType()),
        ("heading", IntegerType())),
    "export_files": _struct(
        ("file_id", LongType()), ("person_id", LongType()), ("kind", StringType()),
        ("path", StringType()), ("exported_at", TimestampNTZType()), ("content", StringType())),
    "movie_runtimes": _struct(("title", StringType()), ("runtime", IntegerType())),
    "series_runtimes": _struct(("series", StringType()), ("runtime", IntegerType())),
    "title_lookups": _struct(
        ("title", StringType()), ("body", StringType()), ("fetched_at", TimestampNTZType())),
}

PERSON_TABLES = ("term_periods", "transcript_rows", "places", "location_pings", "export_files")

LOCATION = _struct(
    ("person_id", LongType()), ("deviceTag", LongType()), ("datetime", TimestampNTZType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()), ("loc", POINT),
    ("accuracy", IntegerType()), ("altitude", IntegerType()), ("verticalAccuracy", IntegerType()),
    ("velocity", IntegerType()), ("heading", IntegerType()), ("name", StringType()))

LOCATION_BY_DAY = StructType(LOCATION.fields + [StructField("day", DateType(), True)])

__all__ = [
    "INPUTS", "PERSON_TABLES", "LOCATION", "LOCATION_BY_DAY", "MONEY", "POINT",
    "ArrayType", "BooleanType",
]
