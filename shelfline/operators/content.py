"""Whether two tables hold the same rows, and where they differ, whatever the order of rows and files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfline.sources.storage import write_once

# A row counts with two hashes, so that different tables don't agree by chance.
SEEDS = (1, 2)


@dataclass(frozen=True)
class Content:
    """Number of rows and the sums of their hashes; equal for equal rows, repeats counted."""

    rows: int = 0
    first_sum: int = 0
    second_sum: int = 0


def row_hash(columns: Sequence[str], seed: int = SEEDS[0]) -> Column:
    """Hash of a row's values; a null counts by its column, which Spark's hash alone passes over."""
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(seed), *parts)


def _measures(columns: Sequence[str]) -> list[Column]:
    sums = [F.sum(row_hash(columns, seed).cast("decimal(20,0)")) for seed in SEEDS]
    return [F.count(F.lit(1)).alias("rows"), sums[0].alias("first_sum"), sums[1].alias("second_sum")]


def _content(measured: dict) -> Content:
    return Content(*(int(measured[name] or 0) for name in ("rows", "first_sum", "second_sum")))


def content_of(df: DataFrame) -> Content:
    return _content(df.agg(*_measures(df.columns)).first().asDict())


def observe_content(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged; the action that runs it also gathers its content (see ``observed``)."""
    observation = Observation()
    return df.observe(observation, *_measures(df.columns)), observation


def observed(observation: Observation) -> Content:
    return _content(observation.get)


def differences(catalog: DataFrame, copy: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between a table and its copy: (keys, problem, changed_columns).

    ``problem`` is ``missing`` when only the table has the key, ``extra`` when
    only the copy has it, ``repeated`` when the copy has the same rows more
    often, else ``changed``; then ``changed_columns`` names the columns whose
    values differ, in table order.  Keys must not be null.

    Only keys and hashes are shuffled to find the differences; whole rows are
    read again for changed keys alone.
    """
    keys = list(keys)
    columns = [c for c in catalog.columns if c not in keys]

    def hashed(df: DataFrame, side: str) -> DataFrame:
        return df.select(*keys, F.lit(side).alias("side"), row_hash(columns).alias("hash"))

    def per_side(side: str) -> list[Column]:
        own = F.when(F.col("side") == side, F.col("hash"))
        return [F.count(own).alias(f"{side}_rows"), F.min(own).alias(f"{side}_low"), F.max(own).alias(f"{side}_high"),
                F.sum(own.cast("decimal(20,0)")).alias(f"{side}_sum")]

    found = hashed(catalog, "table").unionByName(hashed(copy, "copy")).groupBy(*keys) \
        .agg(*per_side("table"), *per_side("copy"))
    same = (F.col("table_rows") == F.col("copy_rows")) & (F.col("table_sum") == F.col("copy_sum"))
    alike = (F.col("table_low") == F.col("copy_low")) & (F.col("table_high") == F.col("copy_high"))
    problem = (F.when(F.col("copy_rows") == 0, "missing").when(F.col("table_rows") == 0, "extra")
               .when(alike & (F.col("copy_rows") > F.col("table_rows")), "repeated").otherwise("changed"))
    listed = write_once(found.where(~F.coalesce(same, F.lit(False))).select(*keys, problem.alias("problem")),
                        "differences")
    changed = listed.where(F.col("problem") == "changed").select(*keys)

    def ends(df: DataFrame, side: str) -> DataFrame:
        """The first and last of a key's rows by hash; for a single row, that row twice."""
        row = F.struct(*columns)
        return df.join(changed, keys, "left_semi").groupBy(*keys).agg(
            F.min_by(row, row_hash(columns)).alias(f"{side}_first"), F.max_by(row, row_hash(columns)).alias(f"{side}_last"))

    def differs(column: str) -> Column:
        return ~F.col(f"table_first.{column}").eqNullSafe(F.col(f"copy_first.{column}")) \
            | ~F.col(f"table_last.{column}").eqNullSafe(F.col(f"copy_last.{column}"))

    names = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]))
    named = ends(catalog, "table").join(ends(copy, "copy"), keys).select(*keys, names.alias("changed_columns"))
    return listed.join(named, keys, "left") \
        .withColumn("changed_columns", F.coalesce("changed_columns", F.array().cast("array<string>")))


def repaired(catalog: DataFrame, copy: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``copy`` with the rows of all differing keys replaced by the table's."""
    keys = list(keys)
    right = copy.join(found.select(*keys), keys, "left_anti").select(*catalog.columns)
    return right.unionByName(catalog.join(found.select(*keys), keys, "left_semi"))
