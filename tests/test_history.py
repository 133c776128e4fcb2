"""Versions of members over snapshots, and the comparison of deliveries with a target."""

from datetime import date

from sparkintake.plans.history import version_history
from sparkintake.plans.reconcile import compare_by_file


def test_versions_of_members_that_change_leave_and_return(spark):
    days = [date(2026, 10, d) for d in (1, 5, 9, 20)]
    rows = [
        ("stays", 0, "a", 1, ["x"]), ("stays", 1, "a", 1, ["x"]), ("stays", 2, "a", 1, ["x"]), ("stays", 3, "a", 1, ["x"]),
        ("returns", 0, "a", None, []), ("returns", 2, "a", None, []), ("returns", 3, "a", None, []),
        ("leaves", 0, "a", 1, ["x", "y"]), ("leaves", 1, "a", 1, ["y", "x"]),
        ("twice", 1, "a", 1, None), ("twice", 1, "b", 2, None), ("twice", 2, "a", 2, None),
    ]
    table = spark.createDataFrame([(k, days[d], p, v, t) for k, d, p, v, t in rows], "id string, day date, path string, value int, tags array<string>")
    found = {tuple(r) for r in version_history(table, "id", "day", "path").select("id", "valid_from", "valid_to", "snapshots", "value").collect()}
    assert found == {
        ("stays", days[0], None, 4, 1),
        ("returns", days[0], days[1], 1, None), ("returns", days[2], None, 2, None),
        ("leaves", days[0], days[1], 1, 1), ("leaves", days[1], days[2], 1, 1),
        ("twice", days[1], days[3], 2, 2),
    }


def test_files_are_compared_by_sets_of_values(spark):
    schema = "source_file string, ref string, amount int, memo string"
    delivered = [
        ("f1", "same", 1, None), ("f1", "same", 1, None), ("f1", "missing", 1, "m"), ("f1", "changed", 2, "m"),
        ("f1", "two", 1, "a"), ("f1", "two", 2, "b"), ("f1", None, 5, "m"), ("f2", None, 1, "m"), ("f3", "moved", 1, "m"),
    ]
    loaded = [
        ("f1", "same", 1, None), ("f1", "changed", 2, None), ("f1", "two", 2, "b"), ("f1", "two", 1, "a"), ("f1", "two", 1, "a"),
        ("f1", "unknown", 1, "m"), ("f4", "moved", 1, "m"),
    ]
    found = compare_by_file(spark.createDataFrame(delivered, schema), spark.createDataFrame(loaded, schema), "ref", ["amount", "memo"])
    assert {tuple(r) for r in found.collect()} == {("f1", 4, 4, 1, 1, 1), ("f2", 0, 0, 0, 0, 0), ("f3", 1, 0, 1, 0, 0), ("f4", 0, 1, 0, 1, 0)}
