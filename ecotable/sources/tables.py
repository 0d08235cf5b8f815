"""Schema-checked reads of the project tables and idempotent table writes.

Each input table has a declared schema.  A read fails by column name when a
column is missing or has another type, and returns the columns in declared
order, so a changed export is caught at the scan instead of deep in a job.
Parquet scans keep predicate pushdown and column pruning: later ``select``
and ``filter`` calls reach the file reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
_BOUNDARY = T.ArrayType(T.ArrayType(T.ArrayType(_POINT)))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "occurrences": _schema(
        ("gbifid", T.LongType()),
        ("dataset_key", T.StringType()),
        ("species", T.StringType()),
        ("occurrence_status", T.StringType()),
        ("decimal_latitude", T.DoubleType()),
        ("decimal_longitude", T.DoubleType()),
        ("coordinate_uncertainty_m", T.DoubleType()),
        ("event_date", _TS),
        ("basis_of_record", T.StringType()),
        ("individual_count", T.IntegerType()),
        ("recorded_by", T.StringType()),
        ("issues", T.ArrayType(T.StringType())),
        ("last_interpreted", _TS),
    ),
    "air_readings": _schema(
        ("reading_id", T.LongType()),
        ("station_id", T.LongType()),
        ("obs_time", _TS),
        ("received_at", _TS),
        ("pm25", T.DoubleType()),
        ("dew_point", T.DoubleType()),
        ("temperature", T.DoubleType()),
        ("pressure", T.DoubleType()),
        ("wind_dir", T.StringType()),
        ("wind_speed_cum", T.DoubleType()),
        ("snow_hours", T.IntegerType()),
        ("rain_hours", T.IntegerType()),
    ),
    "climate_tiles": _schema(
        ("tile_id", T.LongType()),
        ("scenario", T.StringType()),
        ("band", T.IntegerType()),
        ("tile_row", T.IntegerType()),
        ("tile_col", T.IntegerType()),
        ("x_origin", T.DoubleType()),
        ("y_origin", T.DoubleType()),
        ("cell_size", T.DoubleType()),
        ("n_rows", T.IntegerType()),
        ("n_cols", T.IntegerType()),
        ("values", T.ArrayType(T.FloatType())),
    ),
    "posts": _schema(
        ("tweet_id", T.LongType()),
        ("user_handle", T.StringType()),
        ("posted_at", _TS),
        ("lang", T.StringType()),
        ("message", T.StringType()),
        ("retweet_of", T.LongType()),
        ("sentiment", T.IntegerType()),
    ),
    "lexicon": _schema(("word", T.StringType()), ("value", T.IntegerType())),
    "word_vectors": _schema(("word", T.StringType()), ("vector", T.ArrayType(T.FloatType()))),
    "applicants": _schema(
        ("applicant_id", T.LongType()),
        ("status", T.StringType()),
        ("seniority", T.IntegerType()),
        ("home", T.StringType()),
        ("time_months", T.IntegerType()),
        ("age", T.IntegerType()),
        ("marital", T.StringType()),
        ("records", T.StringType()),
        ("job", T.StringType()),
        ("expenses", T.DoubleType()),
        ("income", T.DoubleType()),
        ("assets", T.DoubleType()),
        ("debt", T.DoubleType()),
        ("amount", T.DoubleType()),
        ("price", T.DoubleType()),
        ("applied_at", _TS),
    ),
    "counties": _schema(
        ("fips", T.LongType()),
        ("county_name", T.StringType()),
        ("state_code", T.StringType()),
        ("x", T.DoubleType()),
        ("y", T.DoubleType()),
        ("cancer_rate", T.DoubleType()),
        ("poverty", T.DoubleType()),
        ("smoking", T.DoubleType()),
        ("pm25", T.DoubleType()),
        ("no2", T.DoubleType()),
        ("so2", T.DoubleType()),
        ("boundary", _BOUNDARY),
    ),
    "countries": _schema(
        ("iso_a3", T.StringType()),
        ("adm0_a3", T.StringType()),
        ("name", T.StringType()),
        ("aliases", T.ArrayType(T.StringType())),
        ("boundary", _BOUNDARY),
    ),
    "country_panel": _schema(
        ("country", T.StringType()),
        ("year", T.IntegerType()),
        ("child_mortality", T.DoubleType()),
        ("fertility", T.DoubleType()),
        ("per_cap_co2", T.DoubleType()),
        ("income", T.DoubleType()),
        ("life_expectancy", T.DoubleType()),
        ("population", T.DoubleType()),
    ),
    "image_files": _schema(
        ("path", T.StringType()),
        ("modification_time", _TS),
        ("length", T.LongType()),
        ("content", T.BinaryType()),
    ),
    "mask_scores": _schema(
        ("stem", T.StringType()),
        ("height", T.IntegerType()),
        ("width", T.IntegerType()),
        ("scores", T.ArrayType(T.FloatType())),
    ),
    "frozen_networks": _schema(
        ("network", T.StringType()),
        ("input_size", T.IntegerType()),
        ("layers", T.ArrayType(T.StructType([
            T.StructField("kind", T.StringType()), T.StructField("size", T.IntegerType()), T.StructField("channels_in", T.IntegerType()),
            T.StructField("channels_out", T.IntegerType()), T.StructField("weights", T.ArrayType(T.FloatType())), T.StructField("bias", T.ArrayType(T.FloatType()))]))),
    ),
}


class SchemaMismatch(ValueError):
    """A table does not carry the declared columns and types."""


def _same_type(actual: T.DataType, expected: T.DataType) -> bool:
    if isinstance(expected, T.TimestampNTZType):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    if isinstance(expected, T.StructType) and isinstance(actual, T.StructType):
        return len(actual.fields) == len(expected.fields) and all(
            a.name == e.name and _same_type(a.dataType, e.dataType) for a, e in zip(actual.fields, expected.fields)
        )
    if isinstance(expected, T.ArrayType) and isinstance(actual, T.ArrayType):
        return _same_type(actual.elementType, expected.elementType)
    return actual == expected


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail by name on a missing or retyped column; return declared columns in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _same_type(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and check it against its declared schema."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    expected = TABLE_SCHEMAS.get(name)
    return check_schema(df, expected, name) if expected is not None else df


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back; an existing folder is left alone and fails.

    Reading back cuts the lineage: later steps scan the written files instead
    of recomputing the plan, and a lost executor only costs a file re-read.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
