"""Source mixing: the same mix however the table is cut, and no join that sends the draws to every task."""

from __future__ import annotations

from dealerflow.llm import mixing
from tests.llm.rows import documents, prose


def test_mix_does_not_depend_on_partitions(spark):
    rows = [(i, prose(20 + i % 90, i)) for i in range(120)] + [(7, prose(27, 7)), (8, "other words"), (None, prose(30, 3))]
    docs = documents(spark, rows, "a").union(documents(spark, [(1000 + i, text) for i, text in rows[:60]], "b"))
    found = []
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for shuffled, read in ((3, 2), (8, 5)):
            spark.conf.set("spark.sql.shuffle.partitions", shuffled)
            report = mixing.mix_report(docs.repartition(read), block_words=16, shard_blocks=8)
            found.append(sorted(map(str, report.collect())))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found[0] == found[1] and len(found[0]) == len(rows) + 60


def test_draws_are_shuffled(spark):
    taken = mixing.take_blocks(documents(spark, {1: prose(50, 1)}), (1,), 1.5, 2.0, 16, 8, 7)
    plan = taken._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [number" in plan
