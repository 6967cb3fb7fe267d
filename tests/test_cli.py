from __future__ import annotations

from dealerflow.__main__ import job_names


def test_cli_lists_jobs_not_helpers():
    names = job_names()
    assert "popular_models" in names and "refresh_gold" not in names
    assert "bronze" not in names and "read_table" not in names


def test_cli_run_writes_once_and_refuses_an_existing_target(spark, sf0001, tmp_path):
    import pytest

    from dealerflow.__main__ import main
    out = str(tmp_path / "damage")
    main(["run", "damage_by_size", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("size_category").distinct().count()
    with pytest.raises(Exception):
        main(["run", "damage_by_size", "--tables", sf0001, "--out", out])
    main(["run", "damage_by_size", "--tables", sf0001, "--out", out, "--mode", "overwrite"])
