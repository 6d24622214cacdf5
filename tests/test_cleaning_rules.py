"""The cleaning rules on small feeds built in the test."""

from __future__ import annotations

from shelfline.operators import clean, quality
from shelfline.sources.tables import with_arrival

def cleaned(spark, columns, *rows):
    """Clean rows of one made-up delivery whose lines arrive in the order given."""
    schema = "delivery_id bigint, arrived_at timestamp, line_no int, " + ", ".join(f"{c} string" for c in columns)
    feed = spark.createDataFrame([(7, None, line, *row) for line, row in enumerate(rows, 2)], schema)
    return clean.clean_catalog(feed).orderBy("line_no").collect()


def test_defaults_fill_blanks_only_after_trimming(spark):
    rows = cleaned(spark, ["title", "sku", "vendor", "product_type"],
                   ("Kettle", "K-1", "   ", " Kitchen "), ("Rope", "R-1", None, ""), ("Lamp", "L-1", " Lumen", "\tLight"))
    assert [(r.vendor, r.product_type) for r in rows] == [
        (clean.DEFAULT_VENDOR, "Kitchen"), (clean.DEFAULT_VENDOR, clean.DEFAULT_PRODUCT_TYPE), ("Lumen", "\tLight")]


def test_price_text_that_is_no_positive_number_becomes_zero(spark):
    texts = ["12", "12\n", "1e2", "1d", "-3", "NaN", "$4", "", None, ".5", "7."]
    rows = cleaned(spark, ["title", "sku", "price"], *[(f"T{i}", "S", text) for i, text in enumerate(texts)])
    assert [r.price for r in rows] == [12.0, 0.0, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5, 7.0]


def test_features_come_from_the_description(spark):
    rows = cleaned(spark, ["title", "sku", "description"], ("Mug", "M", "Holds tea"), ("Jug", "J", None))
    assert [r.features for r in rows] == ["Holds tea", clean.DEFAULT_FEATURES]


def test_missing_counts_of_a_cleaned_catalog(spark):
    rows = cleaned(spark, ["title", "sku", "vendor"], (None, "A", "V"), ("  ", "B", "V"), ("Fan", "C", None))
    titles = spark.createDataFrame([(r.title, r.vendor) for r in rows], "title string, vendor string")
    assert tuple(quality.quality_report(titles).first()) == (3, 2, 0, True)


def test_dedup_runs_before_trim_and_keeps_first_arrival(spark):
    rows = [(1, 5, "A ", "S", "2.0"), (1, 3, "A", "S", "1.0"), (2, 1, "A", "S", "9.0"), (3, 1, None, None, "4.0"),
            (3, 2, None, None, "5.0")]
    feed = spark.createDataFrame(rows, "delivery_id bigint, line_no int, title string, sku string, price string")
    log = spark.sql("SELECT * FROM VALUES (1L, timestamp'2026-01-02 00:00:00'), "
                    "(2L, timestamp'2026-01-01 00:00:00') AS t(delivery_id, arrived_at)")
    out = clean.clean_catalog(with_arrival(feed, log)).orderBy("delivery_id", "line_no").collect()
    assert [(r.delivery_id, r.line_no, r.title, r.price) for r in out] == [
        (1, 5, "A", 2.0), (2, 1, "A", 9.0), (3, 1, None, 4.0)]


def test_clean_result_does_not_depend_on_partitioning(spark, small_dir):
    from shelfline.plans.catalog import clean_catalog
    a = sorted(map(tuple, clean_catalog(spark, small_dir).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, clean_catalog(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
