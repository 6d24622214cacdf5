"""Make this package importable in the Python workers of a session."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import shelfline

_SHIPPED_FLAG = "spark.shelfline.shipped"


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path once.

    Stages that run Python on the executors (``mapInPandas``,
    ``applyInPandasWithState``) import the package there; on a cluster the
    workers only see what the session ships to them.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(shelfline.__file__)))
    folder = tempfile.mkdtemp(prefix="shelfline-zip-")
    archive = shutil.make_archive(os.path.join(folder, "shelfline"), "zip", root_dir=root, base_dir="shelfline")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
