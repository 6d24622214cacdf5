"""The product contract: typed conversion of feed text and the rules every row must meet.

The contract is a plain Python object, so the schema check needs no scan and
the row rules become one projection evaluated on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.json_text import parse_string_array, url_is_valid
from shelfline.functions.numbers import (
    boolean_text, decimal_text_to_double, integer_text_to_long, present_text,
)
from shelfline.functions.text import unicode_length


@dataclass(frozen=True)
class Field:
    name: str
    type: T.DataType
    required: bool = False
    min_length: int | None = None
    max_length: int | None = None
    minimum: float | None = None


# The product contract: field, type, and bounds.
PRODUCT_CONTRACT = (
    Field("title", T.StringType(), required=True, min_length=1, max_length=255),
    Field("sku", T.StringType(), required=True, min_length=1, max_length=100),
    Field("vendor", T.StringType(), max_length=100),
    Field("product_type", T.StringType(), max_length=100),
    Field("tags", T.StringType(), max_length=500),
    Field("price", T.DoubleType(), minimum=0),
    Field("description", T.StringType(), max_length=2000),
    Field("features", T.StringType(), max_length=1000),
    Field("inventory_quantity", T.LongType(), minimum=0),
    Field("weight", T.DoubleType(), minimum=0),
    Field("requires_shipping", T.BooleanType()),
    Field("taxable", T.BooleanType()),
    Field("barcode", T.StringType(), max_length=50),
    Field("images", T.ArrayType(T.StringType())),
)
CONTRACT_FIELDS = [f.name for f in PRODUCT_CONTRACT]

# Columns converted from text, in the order their failures are listed.
TYPED_COLUMNS = ("price", "inventory_quantity", "weight", "requires_shipping", "taxable", "images")

# Rules that send a row to quarantine; length and format problems do not.
QUARANTINE_RULES = ("minimum", "required", "type")


def contract_schema() -> T.StructType:
    return T.StructType([T.StructField(f.name, f.type, True) for f in PRODUCT_CONTRACT])


def typed_value(name: str) -> Column:
    """The contract-typed value of a text column; null when the text does not convert."""
    c = F.col(name)
    if name in ("price", "weight"):
        return decimal_text_to_double(c, allow_nan=True)
    if name == "inventory_quantity":
        return integer_text_to_long(c)
    if name in ("requires_shipping", "taxable"):
        return boolean_text(c)
    if name == "images":
        return parse_string_array(c)
    raise ValueError(name)


def conform(df: DataFrame) -> DataFrame:
    """Convert text columns to contract types and list the columns whose text failed.

    Adds ``typed_<name>`` columns and ``cast_failures``; the text columns stay.
    A contract column missing from ``df`` is treated as null text.
    """
    present = [n for n in TYPED_COLUMNS if n in df.columns]
    typed = df.withColumns({f"typed_{n}": typed_value(n) for n in present})
    failed = [F.when(present_text(n).isNotNull() & F.col(f"typed_{n}").isNull(), F.lit(n))
              for n in present]
    return typed.withColumn("cast_failures", F.filter(F.array(*failed), lambda x: x.isNotNull()))


def to_contract_types(df: DataFrame) -> DataFrame:
    """The contract's fields with their contract types, text columns converted by name.

    Text fields pass unchanged; values that do not convert become null (see
    :func:`conform` for the list of failures).  A field missing from ``df``
    comes back as null, and columns outside the contract are dropped.
    """
    typed = conform(df)
    out = []
    for f in PRODUCT_CONTRACT:
        if f.name in TYPED_COLUMNS and f.name in df.columns:
            out.append(F.col(f"typed_{f.name}").alias(f.name))
        elif f.name in df.columns:
            out.append(F.col(f.name).cast(f.type).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.type).alias(f.name))
    return typed.select(*out)


def conform_feed_types(feed: DataFrame) -> DataFrame:
    c = conform(feed)
    return c.select("delivery_id", "line_no",
                    *[F.col(f"typed_{n}").alias(n) for n in TYPED_COLUMNS], "cast_failures")


def _rule_checks(conformed: DataFrame) -> list[tuple[str, str, Column]]:
    """Every (field, rule, broken) check of the contract."""
    checks: list[tuple[str, str, Column]] = []
    for f in PRODUCT_CONTRACT:
        c = F.col(f.name)
        if f.required:
            checks.append((f.name, "required", c.isNull()))
        if f.name in TYPED_COLUMNS:
            checks.append((f.name, "type", F.array_contains("cast_failures", F.lit(f.name))))
        if f.min_length is not None:
            checks.append((f.name, "min_length", unicode_length(c) < F.lit(f.min_length)))
        if f.max_length is not None:
            checks.append((f.name, "max_length", unicode_length(c) > F.lit(f.max_length)))
        if f.minimum is not None:
            v = F.col(f"typed_{f.name}")
            broken = v < F.lit(f.minimum)
            if f.name == "price":
                broken = broken | F.isnan(v)
            checks.append((f.name, "minimum", broken))
    images = F.col("typed_images")
    checks.append(("images", "format", F.exists(images, lambda u: ~url_is_valid(u))))
    return sorted(checks, key=lambda t: (t[0], t[1]))


def with_violations(feed: DataFrame) -> DataFrame:
    """Append ``violations``: one (field, rule) per broken rule, sorted by field then rule."""
    conformed = conform(feed)
    entries = [F.when(F.coalesce(broken, F.lit(False)),
                      F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))
               for field, rule, broken in _rule_checks(conformed)]
    return conformed.withColumn("violations", F.filter(F.array(*entries), lambda x: x.isNotNull()))


def contract_violations(feed: DataFrame) -> DataFrame:
    return with_violations(feed).select("delivery_id", "line_no", "violations")


def violation_counts(feed: DataFrame) -> DataFrame:
    """Rows breaking each (field, rule) and their share of all rows, in one pass.

    Each row contributes a marker entry besides its violations, so the total
    row count comes out of the same aggregate; the share is then computed over
    the few aggregated rows.
    """
    marker = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("rule"))
    v = contract_violations(feed).select(F.explode(F.array_append("violations", marker)).alias("v"))
    counts = v.groupBy(F.col("v.field").alias("field"), F.col("v.rule").alias("rule")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    total = F.max(F.when(F.col("field").isNull(), F.col("rows"))).over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total).where(F.col("field").isNotNull())


def quarantine_flags(feed: DataFrame) -> DataFrame:
    """Each row accepted or quarantined, with the distinct quarantining rules it broke."""
    rules = F.array_sort(F.array_distinct(F.transform(
        F.filter("violations", lambda x: x["rule"].isin(*QUARANTINE_RULES)), lambda x: x["rule"])))
    flagged = with_violations(feed).withColumn("reasons", rules)
    return flagged.withColumn("accepted", F.size("reasons") == 0)


def quarantine_invalid_rows(feed: DataFrame) -> DataFrame:
    return quarantine_flags(feed).select("delivery_id", "line_no", "accepted", "reasons")


def image_url_check(feed: DataFrame) -> DataFrame:
    """One row per image element: 1-based position, the URL and whether it is valid."""
    images = conform(feed).select("delivery_id", "line_no",
                                  F.posexplode("typed_images").alias("pos", "url"))
    return images.select("delivery_id", "line_no", (F.col("pos") + 1).cast("int").alias("position"),
                         "url", url_is_valid("url").alias("valid"))


def schema_drift(spark: SparkSession, columns: list[str], contract: list[str] = CONTRACT_FIELDS) -> DataFrame:
    """Column names of the input next to the contract's: extra, missing or ok.

    It depends on names only, so it is computed from the schema without a scan.
    """
    names = list(dict.fromkeys([*columns, *contract]))
    rows = [(n, n in columns, n in contract) for n in names]
    df = spark.createDataFrame(rows, "column_name string, in_input boolean, in_contract boolean")
    status = (F.when(~F.col("in_contract"), F.lit("extra"))
              .when(~F.col("in_input"), F.lit("missing")).otherwise(F.lit("ok")))
    return df.withColumn("status", status)
