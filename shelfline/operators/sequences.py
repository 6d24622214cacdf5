"""Look-backs and running counts per key along arrival order, split so no task holds a whole key.

Arrival order is (arrival time, delivery id, line number), with rows of
deliveries missing from the delivery log last.  Rows of one key are split in
three levels: the key's rows within one delivery (ordered by line number),
the key's deliveries within one arrival day (ordered by arrival time and id),
and the key's days.  Each window runs over one of these levels only; what a
level needs from the one before it comes from a table with one row per
(key, delivery) or per (key, day).  A key that appears in every delivery
therefore never sends all of its rows, or all of its deliveries, to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.time import utc_date

# Day given to rows of deliveries missing from the delivery log, after every real day.
_UNKNOWN_DAY = "9999-12-31"


def _day(arrived_at: str = "arrived_at"):
    return F.coalesce(utc_date(arrived_at), F.lit(_UNKNOWN_DAY).cast("date"))


def _delivery_order():
    return [F.col("_arrived_at").isNull(), F.col("_arrived_at"), F.col("delivery_id")]


def _with_keys(rows: DataFrame, key: str) -> DataFrame:
    """Rows with both keys present.

    Stating the filter up front gives every branch the same input plan, so
    branches that read the same rows share one shuffle of them.
    """
    return rows.where(F.col(key).isNotNull() & F.col("delivery_id").isNotNull())


def chunk_previous(chunks: DataFrame, key: str, value: str) -> DataFrame:
    """For one row per (key, delivery): the key's ``value`` in its previous delivery.

    ``chunks`` has key, delivery_id, ``_arrived_at`` and ``value``.  Adds
    ``prev`` and ``has_prev``.
    """
    in_day = Window.partitionBy(key, "_day").orderBy(*_delivery_order())
    c = chunks.withColumn("_day", _day("_arrived_at")).select(
        "*", F.lag(value).over(in_day).alias("_dlag"), F.row_number().over(in_day).alias("_drn"),
        F.lead(F.lit(1)).over(in_day).isNull().alias("_day_last"))
    across = Window.partitionBy(key).orderBy("_day")
    days = c.where(F.col("_day_last")).select(
        key, "_day", F.lag(value).over(across).alias("_daylag"),
        F.lag(F.lit(1)).over(across).isNotNull().alias("_day_has_prev"))
    j = c.join(days, [key, "_day"], "inner")
    first = F.col("_drn") == 1
    return j.select(*chunks.columns,
                    F.when(first, F.col("_daylag")).otherwise(F.col("_dlag")).alias("prev"),
                    (~first | F.col("_day_has_prev")).alias("has_prev"))


def previous_value(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``prev`` (the key's previous ``value`` in arrival order) and ``has_prev`` to every row.

    ``rows`` has key, delivery_id, line_no, arrived_at and ``value``.  The
    per-delivery summary is the last row of each window partition, taken
    with a filter on window outputs, so the rows are shuffled once and both
    branches reuse that shuffle.
    """
    rows = _with_keys(rows, key)
    in_delivery = Window.partitionBy(key, "delivery_id").orderBy("line_no")
    inner = rows.select("*", F.lag(value).over(in_delivery).alias("_lag"),
                        F.row_number().over(in_delivery).alias("_rn"),
                        F.lead(F.lit(1)).over(in_delivery).isNull().alias("_last_row"))
    chunks = inner.where(F.col("_last_row")).select(
        key, "delivery_id", F.col(value).alias("_last"), F.col("arrived_at").alias("_arrived_at"))
    carried = chunk_previous(chunks, key, "_last").select(
        key, "delivery_id", F.col("prev").alias("_carry"), F.col("has_prev").alias("_chunk_has_prev"))
    j = inner.join(carried, [key, "delivery_id"], "inner")
    first = F.col("_rn") == 1
    return j.select(*rows.columns,
                    F.when(first, F.col("_carry")).otherwise(F.col("_lag")).alias("prev"),
                    (~first | F.col("_chunk_has_prev")).alias("has_prev"))


def number_in_order(rows: DataFrame, key: str) -> DataFrame:
    """Number each key's rows 1, 2, ... in arrival order; add the next row's ``arrived_at``.

    ``rows`` has key, delivery_id, line_no and arrived_at, one row per
    (delivery_id, line_no).  Adds ``seq``, ``next_arrived_at`` and ``is_last``.
    Offsets come from running sums over the key's deliveries within a day and
    over the key's days; every summary is a filter on window outputs.
    """
    rows = _with_keys(rows, key)
    in_delivery = Window.partitionBy(key, "delivery_id").orderBy("line_no")
    r = rows.select("*", F.row_number().over(in_delivery).alias("_rn"),
                    F.count(F.lit(1)).over(Window.partitionBy(key, "delivery_id")).alias("_cnt"))
    in_day = Window.partitionBy(key, "_day").orderBy(*_delivery_order())
    chunks = r.where(F.col("_rn") == 1).select(
        key, "delivery_id", "_cnt", F.col("arrived_at").alias("_arrived_at"), _day("arrived_at").alias("_day"))
    c = chunks.select(
        "*", F.coalesce(F.sum("_cnt").over(in_day.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0)).alias("_in_day"),
        F.sum("_cnt").over(Window.partitionBy(key, "_day")).alias("_day_cnt"),
        F.lead("_arrived_at").over(in_day).alias("_next_in_day"),
        F.lead(F.lit(1)).over(in_day).isNotNull().alias("_more_in_day"),
        F.row_number().over(in_day).alias("_drn"))
    across = Window.partitionBy(key).orderBy("_day")
    days = c.where(F.col("_drn") == 1).select(
        key, "_day",
        F.coalesce(F.sum("_day_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before_day"),
        F.lead("_arrived_at").over(across).alias("_next_day_first"),
        F.lead(F.lit(1)).over(across).isNotNull().alias("_more_days"))
    placed = c.join(days, [key, "_day"], "inner").select(
        key, "delivery_id", (F.col("_before_day") + F.col("_in_day")).alias("_offset"),
        F.when(F.col("_more_in_day"), F.col("_next_in_day")).otherwise(F.col("_next_day_first")).alias("_next"),
        (F.col("_more_in_day") | F.col("_more_days")).alias("_more"))
    j = r.join(placed, [key, "delivery_id"], "inner")
    last_in_chunk = F.col("_rn") == F.col("_cnt")
    return j.select(
        *rows.columns, (F.col("_offset") + F.col("_rn")).alias("seq"),
        F.when(last_in_chunk, F.col("_next")).otherwise(F.col("arrived_at")).alias("next_arrived_at"),
        (last_in_chunk & ~F.col("_more")).alias("is_last"))
