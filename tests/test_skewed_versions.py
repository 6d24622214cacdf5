"""SKU version queries on made-up skewed tables agree with their SQL statements.

One SKU is on a third of all lines, several deliveries land on the same day,
and one delivery is missing from the delivery log.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import duckdb
import pandas as pd
import pytest

from shelfline.plans import versions, versions_sql
from shelfline.sources.tables import FEED_COLUMNS
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def skewed_dir():
    rnd = random.Random(7)
    folder = tempfile.mkdtemp(prefix="skewed-")
    start = dt.datetime(2026, 2, 1, 6, tzinfo=dt.timezone.utc)
    log = []
    for d in range(30):
        arrived = start + dt.timedelta(hours=5 * d + rnd.randrange(0, 3))
        log.append({"delivery_id": 5000 + d, "feed_file": f"made_up_{d}.csv", "channel": "sftp",
                    "file_date": arrived.date(), "arrived_at": arrived, "declared_rows": None,
                    "size_bytes": 1000})
    lines = []
    for d in range(31):
        delivery = 5000 + d
        for line_no in range(2, 2 + rnd.randrange(20, 60)):
            sku = "N/A" if rnd.random() < 1 / 3 else f"SKU-{rnd.randrange(40):03d}"
            values = {c: None for c in FEED_COLUMNS}
            values.update({
                "delivery_id": delivery, "line_no": line_no, "sku": sku,
                "title": rnd.choice(["Desk", "desk ", "Lamp", None, ""]),
                "vendor": rnd.choice(["Acme", " Acme", "", None]),
                "product_type": rnd.choice(["Office", None]),
                "tags": rnd.choice(["a,b", None]),
                "price": rnd.choice(["10", "10.00", "12.5", "-1", "TBD", None]),
                "description": rnd.choice(["d", None]),
                "updated_at": rnd.choice(["2026-02-02 10:00:00", "2026-02-03T00:00:00Z", "N/A", None]),
            })
            lines.append(values)
    feed = pd.DataFrame(lines, columns=FEED_COLUMNS).astype({"delivery_id": "int64", "line_no": "int32"})
    feed.to_parquet(os.path.join(folder, "feed_rows.parquet"), index=False)
    pd.DataFrame(log).to_parquet(os.path.join(folder, "feed_deliveries.parquet"), index=False,
                                 coerce_timestamps="us")
    return folder


def duck_two(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("feed_rows", "feed_deliveries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


CASES = {
    "catalog_history": (versions.catalog_history, versions_sql.CATALOG_HISTORY_SQL),
    "price_change_log": (versions.price_change_log, versions_sql.PRICE_CHANGE_LOG_SQL),
    "delivery_change_summary": (versions.delivery_change_summary, versions_sql.DELIVERY_CHANGE_SUMMARY_SQL),
    "catalog_upsert": (versions.catalog_upsert, versions_sql.CATALOG_UPSERT_SQL),
    "catalog_growth": (versions.catalog_growth, versions_sql.CATALOG_GROWTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_versions_on_skewed_tables(spark, skewed_dir, name):
    query, sql = CASES[name]
    assert_same_rows(rows_of_spark(query(spark, skewed_dir)), rows_of_duck(duck_two(skewed_dir).execute(sql)))
