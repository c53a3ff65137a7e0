"""The command-line runner lists every job and runs one."""

from martflow.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    jobs = available_jobs()
    assert {"top_products", "load_reconciliation", "parse_transaction_files", "similar_customers"} <= set(jobs)
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs) and all(len(line.split(None, 1)) == 2 for line in listed)


def test_reports_take_a_year_and_a_limit(spark, data_root, tmp_path):
    out = tmp_path / "growth"
    assert main(["store_quarterly_growth", f"{data_root}/sf0.001", "--year", "2021", "--limit", "5", "--out", str(out)]) == 0
    assert 0 < spark.read.parquet(str(out)).count() <= 5


def test_runs_a_job_into_a_new_folder(spark, data_root, tmp_path):
    out = tmp_path / "pairs"
    assert main(["top_product_pairs", f"{data_root}/sf0.001", "--out", str(out)]) == 0
    rows = spark.read.parquet(str(out)).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 5
