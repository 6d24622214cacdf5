"""Catalog releases: written beside the earlier ones, checked, and only then shown to readers.

A release root holds ``releases/<id>-<attempt>`` with each written catalog and
``current``, a log with one line per release that passed its check.  Readers
take the last of these, so a failed or half-written release leaves the earlier
one in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfline.operators.content import Content, content_of, differences, observe_content, observed, repaired
from shelfline.sources.files import read_catalog

RELEASED = "number long, release_id string, path string, rows long"
CATALOG_KEYS = ("delivery_id", "line_no")
# Every release is a whole catalog that stays beside the others, so its size counts more than the time to write it.
COMPRESSION = "zstd"


class ReleaseFailed(RuntimeError):
    """What was written isn't what was to be released."""


@dataclass(frozen=True)
class Written:
    """A written release that readers don't see yet, and what it must contain."""

    release_id: str
    path: str
    expected: Content


@dataclass(frozen=True)
class Checked:
    release_id: str
    path: str
    rows_expected: int
    rows_found: int
    passed: bool


def write_release(catalog: DataFrame, root: str, release_id: str) -> Written:
    """Write a catalog to a new folder; its content is gathered during the write."""
    path = f"{root.rstrip('/')}/releases/{release_id}-{uuid.uuid4().hex}"
    catalog, observation = observe_content(catalog)
    catalog.write.parquet(path, compression=COMPRESSION)
    return Written(release_id, path, observed(observation))


def current_release(spark: SparkSession, root: str) -> Row | None:
    """(number, release_id, path, rows) of the release that readers see; None before the first."""
    try:
        return spark.read.schema(RELEASED).json(f"{root.rstrip('/')}/current").orderBy(F.desc("number")).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of the current release."""
    current = current_release(spark, root)
    if current is None:
        raise FileNotFoundError(f"no catalog has been released at {root}")
    return spark.read.parquet(current["path"])


def check_and_show(spark: SparkSession, root: str, written: Written) -> Checked:
    """Read a written release back; readers move to it only if it holds exactly the expected rows."""
    stored = read_catalog(spark, written.path)
    found = content_of(stored) if stored is not None else Content()
    passed = stored is not None and found == written.expected
    if passed:
        latest = current_release(spark, root)
        line = (latest["number"] + 1 if latest else 1, written.release_id, written.path, found.rows)
        spark.createDataFrame([line], RELEASED).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/current")
    return Checked(written.release_id, written.path, written.expected.rows, found.rows, passed)


def release(catalog: DataFrame, root: str, release_id: str) -> Checked:
    """Write, check and show a catalog; raises :class:`ReleaseFailed` if the check fails."""
    checked = check_and_show(catalog.sparkSession, root, write_release(catalog, root, release_id))
    if not checked.passed:
        raise ReleaseFailed(f"release {release_id} at {checked.path}: {checked.rows_expected} rows expected, "
                            f"{checked.rows_found} found, or other values")
    return checked


def repair_mirror(catalog: DataFrame, mirror_root: str, release_id: str) -> DataFrame:
    """Bring a mirror in line with ``catalog``; returns what differed before (see ``content.differences``).

    The repaired mirror is a new release, which must equal the catalog before
    readers of the mirror move to it.  A mirror without differences is left as
    it is.
    """
    spark = catalog.sparkSession
    mirror = read_current(spark, mirror_root)
    found = differences(catalog, mirror, CATALOG_KEYS)
    if not found.isEmpty():
        written = write_release(repaired(catalog, mirror, found, CATALOG_KEYS), mirror_root, release_id)
        checked = check_and_show(spark, mirror_root, Written(release_id, written.path, content_of(catalog)))
        if not checked.passed:
            raise ReleaseFailed(f"the repaired mirror at {checked.path} still differs from the catalog")
    return found
