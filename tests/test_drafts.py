"""Draft schemas, from made-up values and from the landed feeds."""

import pytest

from sparkintake.plans.drafts import describe_fields, draft_feed_schema

CASES = [
    (["1", "-2", "+3", None], 3, 2, "bigint", None),
    (["9223372036854775808", "1"], 2, 19, "decimal(38,0)", None),
    (["1.5", "2.25", "3"], 3, 4, "decimal(38,2)", None),
    (["1.5"] * 9 + ["2.255"], 10, 5, "decimal(38,1)", None),
    ([".5", "5."], 2, 2, "string", None),
    (["1/2/2026", "31/12/2026"], 2, 10, "date", "d/M/yyyy"),
    (["1/2/2026", "12/31/2026"], 2, 10, "date", "M/d/yyyy"),
    (["2026-02-28", "2026-2-1"], 2, 10, "date", "yyyy-MM-dd"),
    (["2026-02-30"], 1, 10, "string", None),
    (["1/2/2026 7:00:00", "01/02/2026 23:59:59.123456789"], 2, 29, "timestamp", "d/M/yyyy"),
    (["1/2/2026 24:00:00"], 1, 17, "string", None),
    (["1"] * 89 + ["x"] * 11, 100, 1, "string", None),
    (["1"] * 891 + ["x"] * 109, 1000, 1, "bigint", None),
    ([None, None], 0, None, "string", None),
    (["çé"], 1, 2, "string", None),
]


def test_types_of_fields(spark):
    rows = [(i, text) for i, (texts, *_) in enumerate(CASES) for text in texts]
    got = {r["position"]: tuple(r)[1:] for r in describe_fields(spark.createDataFrame(rows, "position int, text string")).collect()}
    assert got == {i: tuple(expected) for i, (_, *expected) in enumerate(CASES)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_feeds(spark, data_root, scale):
    drafts = {(r["dataset"], r["column_name"]): (r["data_type"], r["format"]) for r in draft_feed_schema(spark, f"{data_root}/{scale}").collect()}
    assert drafts["txn", "txn_ts"] == ("timestamp", "d/M/yyyy")
    assert drafts["txn", "amount"] == ("decimal(38,2)", None)
    assert drafts["multi", "keycol"] == ("bigint", None)
