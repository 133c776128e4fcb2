"""Plan shape of the txn preparation: JVM-only, records not shuffled, no blow-up under filters."""

from pyspark.sql import functions as F

from sparkintake.plans.feeds import prepare_delimited
from sparkintake.plans.landing import Landing


def _flagged(spark, small_dir):
    landing = Landing(spark, small_dir)
    spec = landing.feed("txn")
    return prepare_delimited(landing.source(spec), spec)


def test_preparation_stays_in_the_jvm(spark, small_dir):
    plan = _flagged(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert python_node not in plan


def test_filters_do_not_copy_the_conversions(spark, small_dir):
    flagged = _flagged(spark, small_dir)
    whole = len(flagged._jdf.queryExecution().optimizedPlan().toString())
    valid = len(flagged.where(F.size("failed_columns") == 0)._jdf.queryExecution().optimizedPlan().toString())
    assert valid < whole * 1.2


def test_split_of_valid_and_rejected_covers_the_input(spark, small_dir):
    flagged = _flagged(spark, small_dir)
    total = flagged.count()
    valid = flagged.where(F.size("failed_columns") == 0).count()
    rejected = flagged.where(F.size("failed_columns") > 0).count()
    assert valid + rejected == total and rejected > 0


def test_per_dataset_header_counts_do_not_shuffle_records(spark, small_dir):
    from sparkintake.plans.jobs import strip_header

    plan = strip_header(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
