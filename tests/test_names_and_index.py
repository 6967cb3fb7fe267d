"""Unified names, and the price index against a plain least-squares fit."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from dealerflow.plans import names
from dealerflow.plans.price_index import price_index
from dealerflow.sources import tables
from tests.rows import silver_rows


def test_names_get_their_commonest_spelling(spark, scratch):
    cities = ["Reno", "RENO", "reno ", "Sao  Paulo", "sao paulo", "São Paulo", " \t", None, "Reno", " Sao Paulo"]
    silver = silver_rows(spark, [{"vin": str(i), "city": city, "model_name": "reno"} for i, city in enumerate(cities)])
    names.write_unified(silver, f"{scratch}/silver", f"{scratch}/spellings")
    unified = tables.read_silver(spark, f"{scratch}/silver")
    got = {int(r["vin"]): r["city"] for r in unified.collect()}
    assert [got[i] for i in range(len(cities))] == ["Reno", "Reno", "Reno", "Sao Paulo", "Sao Paulo", "São Paulo", "", None, "Reno", "Sao Paulo"]
    replaced = {(r["column"], r["spelling"]): (r["unified"], r["listing_count"]) for r in tables.read_latest(spark, f"{scratch}/spellings").collect()}
    assert replaced == {("city", "RENO"): ("Reno", 1), ("city", "reno "): ("Reno", 1), ("city", "Sao  Paulo"): ("Sao Paulo", 1),
                        ("city", "sao paulo"): ("Sao Paulo", 1), ("city", " Sao Paulo"): ("Sao Paulo", 1), ("city", " \t"): ("", 1)}
    assert names.replaced_spellings(unified).isEmpty()


def fitted_index(rows: list[dict], months: list[str], base: str) -> dict[str, float]:
    """The index by least squares over one column for each kind and month."""
    kinds = sorted({(r["model_name"], int(r["listed_date"][:4]) - r["year"]) for r in rows})
    table = np.zeros((len(rows), len(kinds) + len(months)))
    for i, r in enumerate(rows):
        table[i, kinds.index((r["model_name"], int(r["listed_date"][:4]) - r["year"]))] = 1
        table[i, len(kinds) + months.index(r["listed_date"].strip()[:7])] = 1
    levels = np.linalg.lstsq(table, np.log([r["price"] for r in rows]), rcond=None)[0][len(kinds):]
    return {m: 100 * math.exp(levels[i] - levels[months.index(base)]) for i, m in enumerate(months)}


def test_price_index_is_the_least_squares_fit(spark):
    rng = random.Random(3)
    months = [f"{y}-{m:02d}" for y in (2019, 2020) for m in range(1, 13)]
    # Made-up listings; the mix of models changes over time.
    rows = [{"make_name": "Mini", "model_name": rng.choice("ABCDE"[i % 3:]), "year": rng.randrange(2014, 2019), "price": rng.lognormvariate(9, 1),
             "listed_date": f"{months[min(rng.randrange(24), rng.randrange(24))]}-15"} for i in range(600)]
    apart = [{"make_name": "Solo", "model_name": "S", "year": 1990, "price": 5.0, "listed_date": f"1990-0{m}-01"} for m in (1, 2)]
    unused = [{**rows[0], "price": 0.0}, {**rows[0], "price": None}, {**rows[0], "year": None}, {**rows[0], "listed_date": "2020-02-30"}]
    got = {r["month"]: r for r in price_index(silver_rows(spark, rows + apart + unused)).collect()}
    counts = {m: sum(r["listed_date"][:7] == m for r in rows) for m in months}
    base = max(months, key=lambda m: (counts[m], -months.index(m)))
    want = fitted_index(rows, [m for m in months if counts[m]], base)
    assert {m: r["price_index"] for m, r in got.items() if m >= "2019"} == pytest.approx(want, rel=1e-9)
    assert got[base]["price_index"] == 100 and all(got[m]["listing_count"] == n for m, n in counts.items() if n)
    assert [(got[m]["listing_count"], got[m]["price_index"]) for m in ("1990-01", "1990-02")] == [(1, None), (1, None)]


def test_price_index_of_nothing_is_empty(spark):
    assert price_index(silver_rows(spark, [])).collect() == []
