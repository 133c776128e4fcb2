import pytest

from sparkintake.operators.nested import explode_arrays, flatten_nested, flatten_structs

SCHEMA = "id string, s struct<a:string, b:struct<c:bigint>>, tags array<string>, fr array<struct<x:bigint,y:string>>"


def _df(spark):
    rows = [
        ("1", ("A", (1,)), ["t1", "t2"], [(1, "p"), (2, "q"), (3, "r")]),
        ("2", None, None, []),
        ("3", ("B", None), [], None),
        ("4", ("C", (4,)), ["t", "t"], [(9, "z")]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_flatten_structs(spark):
    out = flatten_structs(_df(spark), "_")
    assert out.columns == ["id", "s_a", "s_b_c", "tags", "fr"]
    assert [tuple(r) for r in out.select("id", "s_a", "s_b_c").orderBy("id").collect()] == [("1", "A", 1), ("2", None, None), ("3", "B", None), ("4", "C", 4)]


def test_explode_counts_multiply_and_keep_empty(spark):
    out = explode_arrays(_df(spark))
    counts = {r[0]: r[1] for r in out.groupBy("id").count().collect()}
    assert counts == {"1": 6, "2": 1, "3": 1, "4": 2}


def test_flatten_nested(spark):
    out = flatten_nested(_df(spark), "_")
    assert out.columns == ["id", "s_a", "s_b_c", "tags", "fr_x", "fr_y"]
    assert out.count() == 10


def test_collisions_and_empty_structs_fail(spark):
    df = spark.createDataFrame([(("x",), "y")], "a struct<b:string>, a_b string")
    with pytest.raises(ValueError):
        flatten_structs(df, "_")
