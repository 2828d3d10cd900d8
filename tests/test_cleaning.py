"""Document cleaning rules on hand-worked vectors."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_date_text
from shelfwise.functions.numbers import clean_number
from shelfwise.operators import cleaning

DOC_COLS = ("_id string, id string, product_id string, name string, category string, stock_quantity string, "
            "total_sold string, price string, original_price string, promotion string, description string, "
            "date string, sales_history string, stock_history string, price_history string")


def doc(_id, id=None, product_id=None, name="n", category="c", price="1000", date="2025-09-05",
        stock="[]", prices="[]", stock_quantity="1", total_sold="1"):
    return (_id, id, product_id, name, category, stock_quantity, total_sold, price, "0", "p", "", date, "[]",
            stock, prices)


def test_clean_number_vectors(spark):
    texts = [None, "abc", "-5", "2.5", "3.5", "12 000 VND", "31.500₫", "1,234,567", "", "N/A",
             "99999999999999999999", "14.000₫", "75 500 VND"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_number(F.col("t"))).collect()]
    assert got == [0, 0, 0, 2, 4, 12000, 32, 1, 0, 0, 9223372036854775807, 14, 75500]


def test_parse_date_vectors(spark):
    texts = ["2025-9-5", "2025-09-05 10:04:11", "2025-02-30", "05/09/2025", "2025-09-05T10:00:00",
             " 2025-09-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()]
    assert got == [dt.datetime(2025, 9, 5), dt.datetime(2025, 9, 5, 10, 4, 11), None, None, None, None, None]


def test_product_ids(spark):
    docs = spark.createDataFrame([doc("x", id="cà phê/1"), doc("y", id="NULL", name="A", category="B", price="9"),
                                  doc("z", id="", product_id="old"), doc("w", id=None, product_id=None)], DOC_COLS)
    got = dict((r.mongo_id, r.product_id) for r in cleaning.assign_product_ids(docs).collect())
    assert got["x"] == "cà_phê_1_x"
    import hashlib
    assert got["y"] == "product_" + hashlib.md5("AB9".encode()).hexdigest()[:8] + "_y"
    assert got["z"] == "old_z"
    assert got["w"].startswith("product_") and got["w"].endswith("_w")


def test_stock_history_entries(spark):
    # Made-up embedded histories: mixed entries, old key names, text amounts, bad JSON.
    docs = spark.createDataFrame([
        doc("a", id="1", stock='[{"date": "2025-09-05", "decreased": 2}, 5, null, '
                                '{"date": "2025-9-6", "stock_increased": "14.000₫", "note": null}, {"note": "x"}]'),
        doc("b", id="2", stock='[x'),
        doc("c", id="3", stock='"[{\\"date\\": \\"2025-09-07\\", \\"stock_decreased\\": 2.5}]"'),
    ], DOC_COLS)
    got = sorted(tuple(r) for r in cleaning.explode_stock_history(docs).select(
        "mongo_id", "position", "date", "stock_increased", "stock_decreased", "note").collect())
    assert got == [
        ("a", 0, dt.datetime(2025, 9, 5), 0, 2, ""),
        ("a", 3, dt.datetime(2025, 9, 6), 14, 0, "None"),
        ("a", 4, None, 0, 0, "x"),
        ("c", 0, dt.datetime(2025, 9, 7), 0, 2, ""),
    ]
    rejected = cleaning.quarantine_rows(cleaning.normalize_products(docs), cleaning.explode_stock_history(docs),
                                        cleaning.explode_price_history(docs)).collect()
    assert [(r.mongo_id, r.kind, r.position, r.reason) for r in rejected] == [("a", "stock", 4, "null_date")]


def test_price_entry_without_date_takes_the_document_date(spark):
    docs = spark.createDataFrame([doc("a", id="1", date="2025-09-01 08:00:00",
                                      prices='[{"price": 100, "original_price": null}, {"date": "", "price": "5"}]')],
                                 DOC_COLS)
    got = [tuple(r) for r in cleaning.explode_price_history(docs).select(
        "position", "date", "price", "original_price").orderBy("position").collect()]
    assert got == [(0, dt.datetime(2025, 9, 1, 8), 100, 0), (1, dt.datetime(2025, 9, 1, 8), 5, 0)]


def test_normalize_keeps_the_larger_document_id(spark):
    docs = spark.createDataFrame([doc("a", id="1"), doc("b", id="2")], DOC_COLS)
    out = cleaning.normalize_products(docs).collect()
    assert sorted(r.product_id for r in out) == ["1_a", "2_b"]
    assert all(r.promotion == "p" and r.price == 1000 for r in out)


def test_warehouse_export_skips_missing_ids_and_keeps_newest(spark):
    docs = spark.createDataFrame([doc("a", id="1", name="it's"), doc("b", id="1", name="new'"), doc("c", id="")],
                                 DOC_COLS)
    out = cleaning.warehouse_export(docs).collect()
    assert [(r.id, r.name, r.price) for r in out] == [("1", "new ", 1000.0)]


def test_vietnamese_grouping_option(spark):
    texts = ["31.500₫", "1.234.567 VND", "1.234,5", "12,5", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_number(F.col("t"), grouping="vi")).collect()]
    assert got == [31500, 1234567, 1234, 12, 0]
