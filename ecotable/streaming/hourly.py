"""Structured Streaming maintenance of the hourly station table.

Readings arrive as files; every micro-batch is merged into the hourly table
with ``foreachBatch``:

1. The batch is reduced to one row per (station, hour): the reading that
   arrived last (greatest ``received_at``, then ``reading_id``), normalised,
   with the set of reading ids seen for that hour.
2. Only the parts of the table that the batch touches (a month of a group of
   stations) are read; their names are literals, so the scan is pruned.
3. Old and new rows are merged by the same rule - the latest reading wins,
   the id sets are united - and written as a new version of those parts.
4. One small file in the table's index then makes the version current.

Readers see a batch wholly or not at all, and a stop between the two writes
leaves the old version in force.  The index names the batches it holds, so a
batch replayed after a failure changes nothing.  An older correction never
replaces a newer one, and late rows are applied however late they come: there
is no watermark and no state store.  Earlier versions stay in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ecotable.plans.air import PRESSURE_RANGE, normalise_wind
from ecotable.sources.tables import TABLE_SCHEMAS

KEY = ["station_id", "obs_time"]
STATION_GROUPS = 64
INDEX_SCHEMA = "part string, version long, source string, batch long"
TABLE_COLUMNS = [
    "station_id", "obs_time", "reading_id", "received_at", "pm25", "dew_point", "temperature", "pressure",
    "wind_dir", "wind_speed_cum", "snow_hours", "rain_hours", "revisions",
]
PAYLOAD = ["reading_id", "received_at", "pm25", "dew_point", "temperature", "pressure", "wind_dir",
           "wind_speed_cum", "snow_hours", "rain_hours"]


def readings_schema():
    return TABLE_SCHEMAS["air_readings"]


def table_schema():
    """Stored columns: the key, the payload, the ids seen per hour, and the partition columns."""
    fields = {f.name: f.dataType for f in readings_schema().fields}
    cols = [f"{c} {fields[c].simpleString()}" for c in [*KEY, *PAYLOAD]]
    return ", ".join([*cols, "reading_ids array<bigint>", "version bigint", "part string"])


def normalised(readings: DataFrame) -> DataFrame:
    """Row-wise normalisation: wind codes, and the pressure sentinel to NULL."""
    lo, hi = PRESSURE_RANGE
    p = F.col("pressure")
    return readings.withColumns({
        "wind_dir": normalise_wind(F.col("wind_dir")),
        "pressure": F.when((p >= lo) & (p <= hi), p),
    })


def reduce_state(rows: DataFrame) -> DataFrame:
    """One row per (station, hour) from rows carrying the payload and a ``reading_ids`` array."""
    payload = F.struct(*PAYLOAD)
    latest = rows.groupBy(*KEY).agg(
        F.max_by(payload, F.struct("received_at", "reading_id")).alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reading_ids")))).alias("reading_ids"),
    )
    return latest.select(*KEY, *[F.col(f"r.{c}").alias(c) for c in PAYLOAD], "reading_ids").withColumn(
        "part", F.concat_ws("-", F.date_format("obs_time", "yyyy-MM"), F.pmod(F.xxhash64("station_id"), F.lit(STATION_GROUPS)))
    )


def batch_state(batch: DataFrame) -> DataFrame:
    rows = normalised(batch).withColumn("reading_ids", F.array("reading_id"))
    return reduce_state(rows)


def current_rows(spark: SparkSession, table_path: str, parts: list[str] | None = None) -> DataFrame:
    """Rows of the current version of all parts, or of those given."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{table_path}/index")
    if parts is not None:
        index = index.where(F.col("part").isin(parts))
    names = [f"{r['part']}.{r['version']}" for r in index.groupBy("part").agg(F.max("version").alias("version")).collect()]
    rows = spark.read.schema(table_schema()).parquet(f"{table_path}/rows") if names else spark.createDataFrame([], table_schema())
    return rows.where(F.concat_ws(".", "part", "version").isin(names)).select(*KEY, *PAYLOAD, "reading_ids")


def publish(spark: SparkSession, table_path: str, parts: list[str], version: int, source: str, batch_id: int) -> None:
    """Make ``version`` the current one of ``parts``, by one file."""
    rows = spark.createDataFrame([(part, version, source, batch_id) for part in parts], INDEX_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{table_path}/index")


def merge_batch(batch: DataFrame, batch_id: int, table_path: str, source: str) -> None:
    """Upsert one micro-batch of the stream ``source`` into the table at ``table_path``."""
    spark = batch.sparkSession
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("ignore").parquet(f"{table_path}/index")
    held = spark.read.schema(INDEX_SCHEMA).parquet(f"{table_path}/index").agg(
        F.max("version").alias("version"), F.count_if((F.col("source") == source) & (F.col("batch") == batch_id)).alias("known")).first()
    if held["known"]:
        return
    version = (held["version"] or 0) + 1
    incoming = batch_state(batch).persist()
    parts = [r["part"] for r in incoming.select("part").distinct().collect()]
    if parts:
        merged = reduce_state(current_rows(spark, table_path, parts).unionByName(incoming.drop("part")))
        merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{table_path}/rows/version={version}")
        publish(spark, table_path, parts, version, source, batch_id)
    incoming.unpersist()


def start_hourly_upsert(readings: DataFrame, table_path: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from a streaming DataFrame of raw readings.

    ``checkpoint_path`` records which input files each committed batch
    consumed; restarting with the same path resumes after the last commit.
    With ``available_now`` the query processes what has arrived and stops.
    """
    writer = readings.writeStream.foreachBatch(
        lambda df, batch_id: merge_batch(df, batch_id, table_path, checkpoint_path)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def reading_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 4) -> DataFrame:
    """Raw readings arriving as Parquet files in ``landing_dir``, oldest files first."""
    return (spark.readStream.schema(readings_schema()).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def read_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained hourly table in the load job's columns."""
    return current_rows(spark, table_path).select(
        "station_id", *[c for c in TABLE_COLUMNS[1:-1]],
        F.size("reading_ids").cast("long").alias("revisions"),
    )
