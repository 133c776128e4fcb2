"""Comparison of what a feed delivered with what its target table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.functions.protect import row_hash
from sparkintake.operators.validate import is_valid
from sparkintake.plans.landing import Landing
from sparkintake.plans.loads import flagged_frame


def compare_by_file(delivered: DataFrame, loaded: DataFrame, reference: str, values: list[str], file: str = "source_file") -> DataFrame:
    """Per file on either side, how many references were delivered, loaded, and treated differently.

    Counts are of distinct non-null values of ``reference`` within the file.  ``missing``
    ones were delivered and not loaded, ``unknown`` ones loaded and not delivered.  A
    reference is ``changed`` when both sides have it with different sets of ``values``,
    whatever their order and number.  So ``delivered - missing = loaded - unknown``.

    Rows are reduced to hashes of their values and counted before they are shuffled, so a
    file or reference with very many rows costs no more than others.
    """
    values_hash = row_hash([(c, delivered.schema[c].dataType) for c in values])

    def side(rows: DataFrame, is_delivered: bool) -> DataFrame:
        typed = rows.select(file, reference, *[F.col(c).cast(delivered.schema[c].dataType).alias(c) for c in values])
        return typed.select(F.col(file).alias("file"), F.col(reference).alias("ref"), values_hash.alias("hash"), F.lit(is_delivered).alias("delivered"))

    has = lambda condition: F.max(condition.cast("int")).cast("boolean")
    both = side(delivered, True).unionByName(side(loaded, False))
    sets = both.groupBy("file", "ref", "hash").agg(has(F.col("delivered")).alias("delivered"), has(~F.col("delivered")).alias("loaded"))
    refs = sets.groupBy("file", "ref").agg(
        has(F.col("delivered")).alias("delivered"), has(F.col("loaded")).alias("loaded"), has(F.col("delivered") != F.col("loaded")).alias("differs")
    )
    named, came, held = F.col("ref").isNotNull(), F.col("delivered"), F.col("loaded")
    return refs.groupBy(F.col("file").alias(file)).agg(
        F.count_if(named & came).alias("delivered"),
        F.count_if(named & held).alias("loaded"),
        F.count_if(named & came & ~held).alias("missing"),
        F.count_if(named & held & ~came).alias("unknown"),
        F.count_if(named & came & held & F.col("differs")).alias("changed"),
    )


def reconcile_txn_target(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per txn file, the transactions that the existing target misses, holds with other values, or cannot have from it."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed("txn")
    values = [c.flat_name for c in spec.data_columns if c.flat_name != "txn_ref"]
    return compare_by_file(flagged_frame(landing, spec).where(is_valid()), landing.table("curated_txns"), "txn_ref", values)
