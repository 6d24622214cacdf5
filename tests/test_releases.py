"""Releases that readers see only after their check, and mirrors compared row by row."""

from __future__ import annotations

import tempfile

import pytest

from shelfline.operators.content import content_of, differences
from shelfline.plans import releases

SCHEMA = "delivery_id long, line_no int, title string, tags string, price double"
# Made-up catalog rows.
ROWS = [(1, 2, "Mug", None, 4.0), (1, 3, "Jug", "a,b", 5.0), (1, 4, None, "", 0.0), (2, 2, "Pot", "x", 9.5)]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_content_ignores_order_but_no_value(spark):
    whole = content_of(table(spark, ROWS))
    assert content_of(table(spark, ROWS[::-1]).repartition(3)) == whole
    others = [ROWS[1:], [*ROWS, ROWS[0]], [(1, 2, None, "Mug", 4.0), *ROWS[1:]], [(1, 2, "Mug", "", 4.0), *ROWS[1:]]]
    assert all(content_of(table(spark, rows)) != whole for rows in others)
    assert content_of(table(spark, [])).rows == 0


def test_failed_release_leaves_the_earlier_one(spark):
    root = tempfile.mkdtemp(prefix="releases-") + "/root"
    with pytest.raises(FileNotFoundError):
        releases.read_current(spark, root)
    releases.release(table(spark, ROWS[:2]), root, "first")
    written = releases.write_release(table(spark, ROWS), root, "second")
    table(spark, [(1, 2, "Mug!", None, 4.0), *ROWS[1:]]).write.mode("overwrite").parquet(written.path)
    checked = releases.check_and_show(spark, root, written)
    assert (checked.rows_expected, checked.rows_found, checked.passed) == (4, 4, False)
    assert releases.current_release(spark, root)["release_id"] == "first"
    assert releases.read_current(spark, root).count() == 2
    releases.release(table(spark, []), root, "third")
    assert releases.read_current(spark, root).count() == 0


def test_differences_by_key(spark):
    copy = [(1, 2, "Mug", None, 4.0), (1, 2, "Mug", None, 4.0), (1, 3, "Jug", None, 6.0), (2, 2, "Pot", "x", 9.5), (3, 1, "New", "", 1.0)]
    found = differences(table(spark, ROWS), table(spark, copy), ["delivery_id", "line_no"]).collect()
    assert sorted(map(tuple, found)) == [(1, 2, "repeated", []), (1, 3, "changed", ["tags", "price"]), (1, 4, "missing", []),
                                         (3, 1, "extra", [])]
    assert differences(table(spark, ROWS), table(spark, ROWS[::-1]), ["delivery_id", "line_no"]).isEmpty()
    twice = [(1, 2, "a", None, 1.0), (1, 2, "b", None, 1.0)]
    other = [(1, 2, "a", None, 1.0), (1, 2, "b", None, 2.0)]
    changed = differences(table(spark, twice), table(spark, other), ["delivery_id", "line_no"]).first()
    assert changed["problem"] == "changed" and "price" in changed["changed_columns"]


def test_repaired_mirror_equals_the_catalog(spark):
    root = tempfile.mkdtemp(prefix="mirror-") + "/root"
    catalog = table(spark, ROWS)
    releases.release(table(spark, [ROWS[0], ROWS[0], (1, 3, "Jug", "a", 5.0), (7, 7, "Odd", "", 1.0)]), root, "damaged")
    assert releases.repair_mirror(catalog, root, "repaired").count() == 5
    assert content_of(releases.read_current(spark, root)) == content_of(catalog)
    assert releases.repair_mirror(catalog, root, "again").isEmpty()
    assert releases.current_release(spark, root)["release_id"] == "repaired"
