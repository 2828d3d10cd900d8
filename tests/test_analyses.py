"""Losses, late polls, price levels and the assortment on small worked examples."""

import datetime as dt
import json

import pytest

from shelfwise.operators import corrections, history, losses, price_levels
from shelfwise.operators.pricing import price_elasticity
from shelfwise.sources import schemas


def at(day: int, hour: float = 0) -> dt.datetime:
    return dt.datetime(2025, 3, 1) + dt.timedelta(days=day - 1, hours=hour)


@pytest.fixture
def polls(spark):
    def make(*rows, **fixed):
        """Polls of one variant from dicts; what a row leaves out is taken from ``fixed``."""
        values = [{"product_id": "v", "seq": k, "category": "c", "name": "n", "price": 1000, "original_price": 1000, "stock_quantity": 5,
                   "total_sold": 0, "promotion": "", "description": ""} | fixed | r for k, r in enumerate(rows)]
        names = schemas.OBSERVATION.names
        return spark.createDataFrame([tuple({"received_at": v["observed_at"], **v}[n] for n in names) for v in values], schemas.OBSERVATION)
    return make


def test_lost_sales_take_off_what_was_sold_when_empty(polls):
    obs = polls({"observed_at": at(1), "total_sold": 0}, {"observed_at": at(11), "total_sold": 20, "stock_quantity": 0},
                {"observed_at": at(14), "total_sold": 21})
    assert [tuple(r) for r in losses.lost_sales(obs).collect()] == [("v", 3.0, 2.0, 5.0, 5000.0)]
    assert losses.lost_sales(polls({"observed_at": at(1), "stock_quantity": 0})).count() == 0


def test_stock_balance_compares_only_without_refill(polls):
    rows = [{"observed_at": at(1, k), "stock_quantity": s, "total_sold": c} for k, (s, c) in enumerate([(50, 5), (40, 12), (90, 20), (88, 22)])]
    assert [tuple(r) for r in losses.stock_balance(polls(*rows)).collect()] == [("v", "2025-03", 17, 12, 3)]


def test_daily_history_counts_late_polls_by_their_first_delivery(polls):
    obs = polls({"observed_at": at(1, 9), "seq": 1}, {"observed_at": at(1, 10), "seq": 2, "received_at": at(2)},
                {"observed_at": at(1, 11), "seq": 3, "received_at": at(1, 11)}, {"observed_at": at(1, 11), "seq": 3, "received_at": at(3)})
    assert [r["late_polls"] for r in history.daily_history(obs, count_late=True).collect()] == [1]


def test_late_polls_correct_the_day_they_were_made(polls):
    obs = polls({"observed_at": at(1), "total_sold": 10}, {"observed_at": at(1, 5), "received_at": at(2, 1), "total_sold": 14},
                {"observed_at": at(2, 9), "total_sold": 15})
    found = [tuple(r) for r in corrections.late_poll_corrections(obs).collect()]
    assert found == [("v", at(1).date(), 1, 0, 4, 5, 5, 1000, 1000)]


def test_price_index_follows_common_variants(polls):
    week = lambda variant, day, price: {"product_id": variant, "observed_at": at(day), "price": price}
    obs = polls(week("a", 3, 100), week("b", 3, 100), week("a", 10, 200), week("b", 10, 100), week("new", 10, 9), week("new", 17, 0), week("a", 24, 100))
    found = [(r["matched"], r["change"] and round(r["change"], 4), round(r["index"], 2)) for r in price_levels.price_index(obs).orderBy("week").collect()]
    assert found == [(0, None, 100.0), (2, 1.4142, 141.42), (1, 0.5, 70.71)]


def test_elasticity_compares_variants_with_themselves(polls):
    # Twice the price, a quarter of the sales, at two very different levels; the last week ends out of stock.
    rows, counter = [], {"a": 0, "b": 0}
    for variant, price, units in (("a", 100, 64), ("b", 9000, 8)):
        rows.append({"product_id": variant, "observed_at": at(2), "price": price})
        for week, (times, share) in enumerate([(1, 1), (2, 4), (1, 1), (4, 1)]):
            counter[variant] += units // share
            rows.append({"product_id": variant, "observed_at": at(3 + 7 * week), "price": price * times, "total_sold": counter[variant],
                         "stock_quantity": 0 if week == 3 else 5})
    found = price_elasticity(polls(*rows)).collect()
    assert [(r["category"], r["variants"], r["weeks"], round(r["elasticity"], 6), round(r["explained"], 6)) for r in found] == [("c", 2, 6, -2.0, 1.0)]


def test_unit_prices_rank_equal_prices_together(spark):
    rows = [("a", "c", 36000, "Sữa tươi HỘP 180ML - lốc 4"), ("b", "c", 50000, "Sữa 1 lít"), ("c", "c", 1, "Sữa 0 ml"), ("d", "c", 90000, "thùng 2 chai 0,75L"),
            ("e", None, 5, "Gạo 1.5kg"), ("f", "c", 5, None)]
    found = price_levels.unit_prices(spark.createDataFrame(rows, "product_id string, category string, price bigint, name string")).collect()
    assert {r["product_id"]: (r["unit"], r["amount"], round(r["unit_price"], 2), r["rank"]) for r in found} == {
        "a": ("l", 0.72, 50000.0, 1), "b": ("l", 1.0, 50000.0, 1), "d": ("l", 1.5, 60000.0, 3), "e": ("kg", 1.5, 3.33, 1)}
