"""Operators on small made-up tables, against brute-force pandas versions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from dealerflow.functions.labels import bucket_by_edges, bucket_by_width, signed_label
from dealerflow.operators import aggregates as A
from dealerflow.operators import joins as J
from dealerflow.operators import projections as P
from dealerflow.operators import windows as W


@pytest.fixture(scope="module")
def sales(spark):
    # Random rows made up for the tests, with NULL keys, NULL values, ties
    # and one hot group.
    rng = random.Random(5)
    rows = []
    for i in range(600):
        grp = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        rows.append((grp, rng.choice(["x", "y", "z", "w"]), rng.choice([None, 1.0, 2.5, 4.0, 10.0]), i))
    return spark.createDataFrame(rows, "grp string, seg string, v double, i long")


def pdf(df):
    return df.toPandas()


def test_count_and_summarize(sales):
    got = {r.grp: (r.avg_v, r.min_v, r.max_v, r["count"]) for r in
           A.summarize_by(sales, ["grp"], "v").collect()}
    ref = pdf(sales)
    for grp, part in ref.groupby(ref["grp"].fillna("<null>")):
        key = None if grp == "<null>" else grp
        avg = part["v"].mean()
        g = got[key]
        assert g[3] == len(part) and g[1] == part["v"].min() and g[2] == part["v"].max()
        assert (g[0] is None and math.isnan(avg)) or math.isclose(g[0], avg)
    assert {r.grp: r["count"] for r in A.count_by(sales, ["grp"]).collect()} == {k: v[3] for k, v in got.items()}


def test_top_per_group_matches_sorting(sales):
    counts = A.count_by(sales, ["grp", "seg"])
    order = [F.col("count").desc(), F.col("seg").asc()]
    got = sorted((r.grp, r.seg, r["count"], r.rank) for r in
                 W.top_per_group(counts, ["grp"], order, 2, rank_name="rank").collect() if r.grp)
    ref = pdf(counts).dropna(subset=["grp"]).sort_values(["grp", "count", "seg"], ascending=[True, False, True])
    ref["rank"] = ref.groupby("grp").cumcount() + 1
    ref = ref[ref["rank"] <= 2]
    assert got == sorted(zip(ref["grp"], ref["seg"], ref["count"], ref["rank"]))


def test_share_by_sums_to_100(sales):
    shares = A.share_by(A.count_by(sales, ["grp", "seg"]), ["grp"]).toPandas()
    for _, part in shares.groupby(shares["grp"].fillna("<null>")):
        assert math.isclose(part["share"].sum(), 100.0)


def test_compare_to_group_uses_row_means(sales):
    got = A.compare_to_group(sales.where("grp IS NOT NULL"), ["grp"], ["seg"], {"v": "v"}).toPandas()
    ref = pdf(sales).dropna(subset=["grp"])
    for _, r in got.iterrows():
        seg = ref[(ref.grp == r.grp) & (ref.seg == r.seg)]["v"].mean()
        allv = ref[ref.grp == r.grp]["v"].mean()
        assert math.isclose(r.avg_v_by_segment, seg) and math.isclose(r.avg_v_all, allv)


def test_rate_by_and_pivots(sales):
    rate = {r.grp: (r.total_count, r.matched_count, r.percentage) for r in
            A.rate_by(sales, ["grp"], F.col("v") > 2).collect()}
    ref = pdf(sales)
    hot = ref[ref.grp == "hot"]
    matched = int((hot["v"] > 2).sum())
    assert rate["hot"] == (len(hot), matched, round(matched * 100 / len(hot), 2))
    wide = A.pivot_counts(sales, ["grp"], "seg", ["x", "y", "q"]).where("grp = 'hot'").collect()[0]
    assert (wide.x, wide.y, wide.q) == (int((hot.seg == "x").sum()), int((hot.seg == "y").sum()), 0)
    long = A.unpivot_counts(A.pivot_counts(sales, ["grp"], "seg", ["x", "y"]), ["grp"], ["x", "y"], "seg")
    assert long.count() == 2 * sales.select("grp").distinct().count()
    observed = A.pivot_observed(sales.where("grp = 'hot'"), ["grp"], "seg", "i")
    assert sorted(observed.columns) == ["grp", "w", "x", "y", "z"]


def test_global_max_and_distinct(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "p double")
    assert math.isnan(A.global_max(df, "p").collect()[0][0])
    assert A.distinct_rows(df, ["p"]).count() == 3


def test_group_mean_window(sales):
    got = W.with_group_mean(sales, ["grp"], ["v"]).where("grp = 'hot'").select("avg_v").distinct()
    assert math.isclose(got.collect()[0][0], pdf(sales).query("grp == 'hot'")["v"].mean())


def test_joins(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    stats = spark.createDataFrame([("a", 10), (None, 30)], "k string, total int")
    assert [tuple(r) for r in J.attach_group_stats(left, stats, ["k"]).collect()] == [("a", 1, 10)]
    got = sorted((r.k or "", r.total) for r in J.join_with_default(left, stats, ["k"]).collect())
    assert got == [("", 0), ("a", 10), ("b", 0)]


def test_projections(spark):
    df = spark.createDataFrame([("1", None, float("nan")), ("2", "x", 1.0)], "a string, b string, c double")
    assert P.require_values(df, ["b", "c"]).count() == 1
    assert P.filter_present(df, ["c"]).count() == 2
    assert P.filter_values(df, "a", ["2"]).count() == 1
    assert P.filter_since(df, "a", "2").count() == 1
    assert P.rename_columns(df, {"a": "z", "nope": "q"}).columns == ["z", "b", "c"]
    assert P.project(df, ["c", "a"]).columns == ["c", "a"]
    assert P.fill_missing(df, "-", ["b"]).where("b = '-'").count() == 1


def test_bucket_and_label_expressions(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 7.99, 8.0, 11.99, 12.0, float("nan"), None]], "x double")
    labels = [r[0] for r in df.select(bucket_by_edges("x", [8, 12], ["lo", "mid", "hi"])).collect()]
    assert labels == ["lo", "lo", "mid", "mid", "hi", "hi", "hi"]
    start, end = bucket_by_width(F.lit(999.5), 1000)
    assert tuple(spark.range(1).select(start, end).collect()[0]) == (0, 999)
    vals = spark.createDataFrame([(v,) for v in [2000.0, -16.67, 0.0, -0.0, 0.5, None]], "v double")
    got = [r[0] for r in vals.select(signed_label("v", "$USD ")).collect()]
    assert got == ["$USD +2000.0", "$USD -16.67", "$USD 0.0", "$USD 0.0", "$USD +0.5", None]


def test_materialize_reads_back_the_same_rows(spark):
    from dealerflow.session import materialize
    df = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
    cut = materialize(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    assert "Exchange" not in cut._jdf.queryExecution().executedPlan().toString()
