"""Species-occurrence jobs: latest versions, validation, quarantine, summaries.

The export re-sends records when they are re-interpreted.  Every job starts
from the latest version of each record (greatest ``last_interpreted``),
chosen with a ``max_by`` aggregate so a heavily repeated record is combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.operators.ranking import value_rank
from ecotable.session import output_path
from ecotable.sources import read_table, write_table

STATUSES = ["PRESENT", "ABSENT"]
# Validation rules in the order they are tested; a record is rejected by the first that fails.
REJECT_RULES = ["missing_species", "bad_status", "missing_coordinates", "latitude_out_of_range",
                "longitude_out_of_range", "zero_coordinates"]
CLEAN_COLUMNS = ["gbifid", "dataset_key", "species", "present", "latitude", "longitude", "coordinate_uncertainty_m",
                 "event_date", "basis_of_record", "individual_count", "last_interpreted"]


def normalise_species(col: Column) -> Column:
    """Trim, collapse inner white space, then upper-case the first letter and lower-case the rest."""
    squeezed = F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.when(col.isNotNull(), F.concat(F.upper(F.substring(squeezed, 1, 1)), F.lower(F.substring(squeezed, 2, 1 << 30))))


def normalise_status(col: Column) -> Column:
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per gbifid: the version with the greatest last_interpreted."""
    others = [c for c in raw.columns if c != "gbifid"]
    latest = raw.groupBy("gbifid").agg(F.max_by(F.struct(*others), F.col("last_interpreted")).alias("r"))
    return latest.select("gbifid", *[F.col(f"r.{c}").alias(c) for c in others])


def with_validation(latest: DataFrame) -> DataFrame:
    """Normalised species and status plus ``reason``: the first failing rule, NULL when valid."""
    sp = normalise_species(F.col("species"))
    st = normalise_status(F.col("occurrence_status"))
    lat, lon = F.col("decimal_latitude"), F.col("decimal_longitude")
    reason = (
        F.when(sp.isNull() | (sp == ""), F.lit("missing_species"))
        .when(st.isNull() | ~st.isin(*STATUSES), F.lit("bad_status"))
        .when(lat.isNull() | lon.isNull(), F.lit("missing_coordinates"))
        .when((lat < -90) | (lat > 90), F.lit("latitude_out_of_range"))
        .when((lon < -180) | (lon > 180), F.lit("longitude_out_of_range"))
        .when((lat == 0) & (lon == 0), F.lit("zero_coordinates"))
    )
    return latest.withColumn("species_norm", sp).withColumn("status_norm", st).withColumn("reason", reason)


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_validation(latest_versions(read_table(spark, data_dir, "occurrences")))


def clean_from(v: DataFrame) -> DataFrame:
    return v.where(F.col("reason").isNull()).select(
        "gbifid", "dataset_key", F.col("species_norm").alias("species"),
        (F.col("status_norm") == "PRESENT").alias("present"),
        F.col("decimal_latitude").alias("latitude"), F.col("decimal_longitude").alias("longitude"),
        "coordinate_uncertainty_m", "event_date", "basis_of_record", "individual_count", "last_interpreted",
    )


def rejects_from(v: DataFrame) -> DataFrame:
    return v.where(F.col("reason").isNotNull()).select("gbifid", "reason", "last_interpreted")


def clean_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table as a lazy plan."""
    return clean_from(validated(spark, data_dir))


def occurrence_clean_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean table and the quarantined records with their reason (both overwrite)."""
    v = validated(spark, data_dir)
    staged = write_table(v, output_path(spark, "occurrence_validated", output_dir))
    write_table(rejects_from(staged), output_path(spark, "occurrence_rejects", output_dir))
    return write_table(clean_from(staged), output_path(spark, "occurrence_clean", output_dir))


def occurrence_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects_from(validated(spark, data_dir))


def occurrence_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-sent record: distinct versions, and whether coordinates or status changed from first to last."""
    raw = read_table(spark, data_dir, "occurrences").select(
        "gbifid", "last_interpreted", "decimal_latitude", "decimal_longitude",
        normalise_status(F.col("occurrence_status")).alias("st"),
    )
    state = F.struct("decimal_latitude", "decimal_longitude", "st")
    per = raw.groupBy("gbifid").agg(
        F.count_distinct("last_interpreted").alias("versions"),
        F.min("last_interpreted").alias("first_seen"),
        F.max("last_interpreted").alias("last_seen"),
        F.min_by(state, F.col("last_interpreted")).alias("first"),
        F.max_by(state, F.col("last_interpreted")).alias("last"),
    ).where(F.col("versions") >= 2)
    coords = ~(F.col("first.decimal_latitude").eqNullSafe(F.col("last.decimal_latitude"))
               & F.col("first.decimal_longitude").eqNullSafe(F.col("last.decimal_longitude")))
    status = ~F.col("first.st").eqNullSafe(F.col("last.st"))
    return per.select("gbifid", F.col("versions").cast("long"), coords.alias("coords_changed"),
                      status.alias("status_changed"), "first_seen", "last_seen")


def species_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species: records by status, observation date range, share of clean records and rank."""
    c = clean_occurrences(spark, data_dir)
    per = c.groupBy("species").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("present")).alias("presences"),
        F.count_if(~F.col("present")).alias("absences"),
        F.min("event_date").alias("first_event"),
        F.max("event_date").alias("last_event"),
    )
    total = c.count()
    per = per.withColumn("share", F.col("records") / F.lit(float(total)) if total else F.lit(None).cast("double"))
    ranked = value_rank(per.withColumn("__neg", -F.col("records")), None, "__neg", "species", "rank")
    return ranked.select("species", F.col("records").cast("long"), F.col("presences").cast("long"),
                         F.col("absences").cast("long"), "first_event", "last_event", "share",
                         F.col("rank").cast("int"))
