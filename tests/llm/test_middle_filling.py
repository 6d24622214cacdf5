"""Fill-in-the-middle texts against a plain version that splits lines one by one."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from shelfline.llm import middle_filling, queries
from tests.compare import assert_same_rows, rows_of_spark

# Made-up texts, some of which hold a marker themselves.
TEXTS = ["one\ntwo\nthree\n", "one\ntwo\nthree", "\n", "\n\n\n", "", None, "no line end", "é\n世界\n🌍🌍\nend", "has <S> in it\nb",
         "<P", "a<\nS>b\n", "\r\n\r\nx", "ab\x8b\x0b\n\x0a\x0a1234567\n12345678\n", "line\n" * 500]


def plainly(doc_id, text, seed=7):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text, text
    if h4 % 100 < 50:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


@pytest.mark.parametrize("step", [1, 100, 1 << 24])
def test_like_the_plain_version(spark, monkeypatch, step):
    monkeypatch.setattr(middle_filling, "BYTES_PER_STEP", step)
    rows = [(i + 100 * k, text, "x") for k in range(6) for i, text in enumerate(TEXTS)] + [(None, TEXTS[0], None), (3, "a\nb", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    made = middle_filling.fill_in_middle(documents).withColumn("restored", middle_filling.restored_text())
    assert_same_rows(rows_of_spark(made), [plainly(doc_id, text) for doc_id, text, _ in rows])


def test_shares_of_forms(spark):
    documents = spark.range(4000).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    made = middle_filling.fill_in_middle(documents, reordered_percent=50, spm_percent=20)
    counts = {r["form"]: r["count"] for r in made.groupBy("form").count().collect()}
    assert abs(counts["plain"] - 2000) < 200 and abs(counts["spm"] - 400) < 100
    assert middle_filling.fill_in_middle(documents.limit(0)).collect() == []


def test_marks_are_counted_and_found():
    data = bytes(random.Random(3).choices(b"\n\x0b\x8a\x0a ab\x00\xff", k=8 * 200))
    marks = middle_filling.Marks(middle_filling.mark_line_ends(np.frombuffer(data, "<u8")))
    ends = [i for i, byte in enumerate(data) if byte == 10]
    assert marks.place_of(np.arange(1, len(ends) + 1)).tolist() == ends
    assert marks.count_before(np.arange(len(data) + 1)).tolist() == [data[:i].count(10) for i in range(len(data) + 1)]


def test_query_rebuilds_every_text(spark, tables_dir):
    rows = queries.middle_filled_documents(spark, tables_dir).collect()
    texts = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted((str(r["doc_id"]), r["restored_sha256"]) for r in rows) == sorted((str(i), digest(t)) for i, t in texts)
