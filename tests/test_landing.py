"""Readers for raw response files and a line-per-document export."""

import json

from shelfwise.operators import cleaning
from shelfwise.sources import landing


def test_document_export(spark, tmp_path):
    # Made-up export lines: numbers as numbers and as text, a history as an array and as text.
    docs = [
        {"_id": {"$oid": "aa"}, "id": "1", "name": "Sữa", "price": 35000, "stock_quantity": "12 000 VND",
         "date": "2025-9-5", "stock_history": [{"date": "2025-09-05", "decreased": 2}]},
        {"_id": "bb", "id": None, "product_id": "old", "price": "31.500₫", "price_history": "[]"},
        "not an object",
    ]
    path = tmp_path / "export.json"
    path.write_text("\n".join(json.dumps(d, ensure_ascii=False) for d in docs) + "\n{broken\n")
    rows = landing.read_documents(spark, str(path))
    got = {r._id: (r.id, r.product_id, r.price, r.stock_quantity) for r in rows.collect()}
    assert got == {"aa": ("1", None, "35000", "12 000 VND"), "bb": (None, "old", "31.500₫", None)}
    products = {r.mongo_id: (r.product_id, r.price, r.stock_quantity) for r in
                cleaning.normalize_products(rows).collect()}
    assert products == {"aa": ("1_aa", 35000, 12000), "bb": ("old_bb", 32, 0)}
    stock = cleaning.explode_stock_history(rows).collect()
    assert [(r.mongo_id, r.stock_decreased) for r in stock] == [("aa", 2)]
