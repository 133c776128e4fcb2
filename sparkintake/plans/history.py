"""History of keyed records that are delivered as whole snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkintake.plans.landing import Landing
from sparkintake.sinks.shared import keep

SNAPSHOT_DATE = r"snapshot=(\d{4}-\d{2}-\d{2})"
MEMBER_VALUES = ["is_active", "balance", "age", "registered", "favorite_fruit"]


def version_history(rows: DataFrame, key: str, date: str, prefer: str) -> DataFrame:
    """``(key, valid_from, valid_to, snapshots, *values)``: one row per version of a key.

    ``rows`` hold the state of each ``key`` on each snapshot ``date``; where a key has
    several rows on a date, the one with the greatest ``prefer`` counts.  A version is
    a longest run of consecutive dates, among all in ``rows``, on which the key is present
    with the same values in every other column (null equals null).  It holds from its
    first date until the next date after its last, or without end (null) when that is the
    latest date of all.  A key that returns after an absence starts a new version.

    A key has one row a date when versions are looked for, however often it was delivered.
    """
    values = [c for c in rows.columns if c not in (key, date, prefer)]
    days = rows.select(F.col(date).alias("day")).distinct()
    days = keep(days.select("day", F.row_number().over(Window.orderBy("day")).alias("n"), F.lead("day").over(Window.orderBy("day")).alias("next_day")), "snapshot-days")

    state = F.struct(*values)
    daily = rows.groupBy(F.col(key).alias("key"), F.col(date).alias("day")).agg(F.max_by(state, prefer).alias("state")).join(days, "day")
    seen = Window.partitionBy("key").orderBy("n")
    same = (F.lag("n").over(seen) == F.col("n") - 1) & F.lag("state").over(seen).eqNullSafe(F.col("state"))
    runs = daily.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(seen))
    versions = runs.groupBy("key", "version").agg(
        F.min("day").alias("valid_from"), F.max_by("next_day", "n").alias("valid_to"), F.count("*").alias("snapshots"), F.min_by("state", "n").alias("state")
    )
    return versions.select(F.col("key").alias(key), "valid_from", "valid_to", "snapshots", "state.*")


def member_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All versions of every member in the snapshots, with the dates from and to which each held."""
    rows = Landing(spark, landing_dir).table("member_snapshots")
    dated = rows.withColumn("snapshot_date", F.to_date(F.regexp_extract("snapshot_path", SNAPSHOT_DATE, 1)))
    return version_history(dated, "member_id", "snapshot_date", "snapshot_path").select("member_id", "valid_from", "valid_to", "snapshots", *MEMBER_VALUES)
