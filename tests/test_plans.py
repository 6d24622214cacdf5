"""Physical plans keep the shape the design relies on."""

from __future__ import annotations

import contextlib
import io
import re

from shelfline.plans import catalog, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def test_clean_catalog_shuffles_feed_rows_once_and_stays_in_the_jvm(spark, small_dir):
    text = plan_text(catalog.clean_catalog(spark, small_dir))
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert len(shuffles) == 1 and "title" in shuffles[0] and "sku" in shuffles[0]
    assert "BroadcastExchange" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_summaries_read_only_the_columns_they_need(spark, small_dir):
    text = plan_text(reports.vendor_summary(spark, small_dir))
    feed_scan = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", text) if "line_no" in s]
    assert feed_scan and all("description" not in s and "images" not in s for s in feed_scan)


def test_contract_checks_are_one_projection(spark, small_dir):
    text = plan_text(reports.contract_violations(spark, small_dir))
    assert "Exchange" not in text
    assert not any(node in text for node in PYTHON_NODES)
