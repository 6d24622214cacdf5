"""Contract rules at and just past each bound, on made-up feed lines."""

from __future__ import annotations

from shelfline.operators import contract
from shelfline.sources.tables import FEED_COLUMNS

LIMITS = {"title": 255, "sku": 100, "vendor": 100, "product_type": 100, "tags": 500,
          "description": 2000, "features": 1000, "barcode": 50}
GOOD = {"title": "T", "sku": "S", "vendor": "V", "product_type": "P", "tags": "a,b", "price": "1.5",
        "description": "d", "features": "f", "inventory_quantity": "3", "weight": "2.0",
        "requires_shipping": "true", "taxable": "no", "barcode": "123", "images": '["https://x.test/1.jpg"]',
        "updated_at": None}


def line(**changes):
    values = {**GOOD, **changes}
    return tuple(values[c] for c in FEED_COLUMNS[2:])


CASES = []
for field, limit in LIMITS.items():
    CASES.append((line(**{field: "é" * limit}), []))
    CASES.append((line(**{field: "é" * (limit + 1)}), [(field, "max_length")]))
CASES += [
    (line(title=None), [("title", "required")]),
    (line(sku=""), [("sku", "min_length")]),
    (line(title="   "), []),
    (line(price="-1"), [("price", "minimum")]),
    (line(price="0"), []),
    (line(price="NaN"), [("price", "minimum")]),
    (line(price="TBD"), [("price", "type")]),
    (line(inventory_quantity="-2", weight="-0.5"), [("inventory_quantity", "minimum"), ("weight", "minimum")]),
    (line(inventory_quantity="1.5", weight="heavy"), [("inventory_quantity", "type"), ("weight", "type")]),
    (line(requires_shipping="maybe", taxable="TRUE"), [("requires_shipping", "type")]),
    (line(images=None), []),
    (line(images="[]"), []),
    (line(images='["x.test/1.jpg"]'), [("images", "format")]),
    (line(images='["https://x.test/a b.jpg", null]'), [("images", "format")]),
    (line(images="[https://x.test/1.jpg"), [("images", "type")]),
    (line(title=None, sku=None, price="-3", images='[null]'),
     [("images", "format"), ("price", "minimum"), ("sku", "required"), ("title", "required")]),
]


def test_contract_rules_at_bounds(spark):
    # Made-up feed lines, one per case, numbered by position.
    rows = [(1, i + 2, *values) for i, (values, _) in enumerate(CASES)]
    schema = "delivery_id bigint, line_no int, " + ", ".join(f"{c} string" for c in FEED_COLUMNS[2:])
    out = contract.contract_violations(spark.createDataFrame(rows, schema)).collect()
    got = {r.line_no: [(v.field, v.rule) for v in r.violations] for r in out}
    for i, (_, want) in enumerate(CASES):
        assert got[i + 2] == want, (i, CASES[i])
