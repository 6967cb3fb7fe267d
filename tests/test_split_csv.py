"""Large CSV files read in parts give the rows that the plain reader gives."""

from __future__ import annotations

import csv
import os
import random

import pytest

from dealerflow.sources import bronze, split_csv


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parts_of_any_size_give_the_same_rows(spark, scratch, monkeypatch, line_end):
    monkeypatch.setattr(split_csv, "BLOCK", 5)
    rng = random.Random(8)
    os.makedirs(f"{scratch}/files of one day")
    rows = []
    for name in ("a.csv", "b+ü 1%.csv"):
        # Made-up values full of what could be taken for the end of a row.
        mine = [["".join(rng.choices(['"', "\n", ",", "ü", "x", " ", "\r\n"], k=rng.randrange(9))) for _ in range(3)] for _ in range(60)]
        with open(f"{scratch}/files of one day/{name}", "w", encoding="utf-8", newline="") as file:
            out = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL)
            out.writerows([["vin", "description", "city"], *mine])
            file.write(line_end + "last,,")
        rows += [(*row, name) for row in [*mine, ["last", None, None]]]
    (open(f"{scratch}/files of one day/empty.csv", "w")).close()
    columns = ["vin", "description", "city", "source_file"]
    for part_size in (7, 64, 100_000):
        got = bronze.read_bronze(spark, f"{scratch}/files of one day", part_size=part_size).select(*columns).coalesce(8).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))
    if line_end == "\n":  # with other line ends, Spark changes those in values too
        plain = bronze.read_bronze(spark, f"{scratch}/files of one day", glob="*.csv").select(*columns).collect()
        assert sorted(map(str, map(tuple, plain))) == sorted(map(str, rows))
