"""Header and footer stripping against a brute-force version, at several split sizes."""

import random
import uuid

from pyspark.sql import functions as F

from sparkintake.operators.records import drop_empty, file_edges, strip_header_footer


def _records():
    rng = random.Random(7)
    rows = []
    for f in range(6):
        n = rng.choice([0, 1, 2, 3, 5, 40])
        positions = sorted(rng.sample(range(1, 10_000), n))
        for p in positions:
            rows.append((f"/in/f{f}.dat", p, rng.choice(["", "x", "header", "data"])))
    # A repeated row: copies of one record.
    rows.append(rows[5])
    # One large file.
    rows += [("/in/big.dat", p, "v") for p in range(1, 2001)]
    return rows


def _brute(rows, header, footer):
    by_file = {}
    for r in rows:
        if r[2] != "":
            by_file.setdefault(r[0], []).append(r)
    out = []
    for f, rs in by_file.items():
        positions = sorted({r[1] for r in rs})
        head = set(positions[:header])
        tail = set(positions[len(positions) - footer:]) if footer else set()
        out += [r for r in rs if r[1] not in head and r[1] not in tail]
    return sorted(out)


def test_strip_matches_brute_force_at_any_split(spark):
    rows = _records()
    df = spark.createDataFrame(rows, "file_path string, pos bigint, value string")
    for header, footer in [(1, 1), (3, 0), (0, 2), (3, 3)]:
        expected = _brute(rows, header, footer)
        for parts in (1, 7):
            got = strip_header_footer(drop_empty(df.repartition(parts)), header, footer)
            assert sorted(map(tuple, got.select("file_path", "pos", "value").collect())) == expected


def test_per_file_counts(spark):
    rows = [("a", p, "x") for p in range(1, 6)] + [("b", p, "y") for p in range(1, 6)]
    df = spark.createDataFrame(rows, "file_path string, pos bigint, value string")
    n = F.when(F.col("file_path") == "a", F.lit(1)).otherwise(F.lit(3))
    got = strip_header_footer(df, header=n, max_header=3)
    assert sorted((r[0], r[1]) for r in got.select("file_path", "pos").collect()) == [("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 4), ("b", 5)]


def test_group_limit_runs_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", p, "x") for p in range(1, 50)], "file_path string, pos bigint, value string")
    plan = file_edges(df, 2, 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_records_are_neither_shuffled_nor_sorted(spark, scratch):
    path = f"{scratch}/records-{uuid.uuid4().hex[:8]}"
    spark.range(200_000).select(
        F.format_string("/in/%d.dat", F.col("id") % 3).alias("file_path"), F.col("id").alias("pos"), F.sha2(F.col("id").cast("string"), 256).alias("value")
    ).write.parquet(path)
    default = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        stripped = strip_header_footer(spark.read.parquet(path), 1, 1)
        plan = stripped._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", default)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "Sort" not in plan
    assert stripped.count() == 200_000 - 6
