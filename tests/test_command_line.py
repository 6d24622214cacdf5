"""The command-line entry lists queries and runs one into a new location."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = {**os.environ, "PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")}
    return subprocess.run([sys.executable, "-m", "shelfline", *args], capture_output=True, text=True,
                          env=env, timeout=600)


def test_list_names_queries():
    out = run("list")
    assert out.returncode == 0
    names = {line.split(":")[0] for line in out.stdout.splitlines()}
    assert {"dedupe_feed", "contract_violations", "catalog_history", "clean_catalog_job"} <= names


def test_run_writes_the_result(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "vendors")
    out = run("run", "vendor_summary", "--tables", small_dir, "--out", target)
    assert out.returncode == 0, out.stderr[-2000:]
    from shelfline.plans import reports
    assert spark.read.parquet(target).count() == reports.vendor_summary(spark, small_dir).count()
