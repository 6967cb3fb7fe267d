"""Releases of all gold tables: whole or not at all, and no more of them than asked for."""

from __future__ import annotations

import os

import pytest

from dealerflow.plans import analyses, refresh, releases
from dealerflow.sources import tables
from tests.compare import assert_same_rows
from tests.rows import bronze_rows


def test_releases_appear_whole_and_old_ones_go(spark, scratch, monkeypatch):
    rows, root = bronze_rows(spark, [{"price": str(1000 * i), "year": str(2010 + i)} for i in range(6)]), f"{scratch}/gold"
    assert releases.publish_release(spark, rows.limit(0), root) == 1
    assert releases.publish_release(spark, rows.where("year < '2013'"), root) == 2
    before = sorted(map(tuple, releases.release_contents(spark, root).collect()))
    assert len(before) == 20

    with monkeypatch.context() as broken:
        def fail(_):
            raise RuntimeError("stopped for the test")

        broken.setattr(refresh.analyses, "color_impact", fail)
        with pytest.raises(RuntimeError):
            releases.publish_release(spark, rows, root)
    assert sorted(map(tuple, releases.release_contents(spark, root).collect())) == before

    assert releases.publish_release(spark, rows, root) == 3
    assert releases.kept_releases(spark, root) == [2, 3]
    assert not any(name.endswith("release-000000001") for name in os.listdir(root))
    silver = tables.read_silver(spark, f"{releases.release_folder(root, 2)}/silver")
    table = f"{releases.release_folder(root, 2)}/gold/{analyses.GOLD_TABLES['price_histogram']}"
    expected = analyses.price_histogram(silver)
    assert silver.count() == 3
    assert_same_rows(tables.read_published(spark, table, expected.schema), expected.toPandas())


def test_releases_of_others_are_hidden_not_deleted(spark, scratch):
    rows, root = bronze_rows(spark, [{}]), f"{scratch}/gold"
    releases.publish_release(spark, rows, root, keep=1)
    tables._own_folders.clear()  # as in a new process
    releases.publish_release(spark, rows, root, keep=1)
    assert releases.kept_releases(spark, root) == [2]
    assert "_superseded-release-000000001" in os.listdir(root)
