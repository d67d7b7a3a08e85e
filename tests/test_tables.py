"""Stored tables: which folder is current, which can go, and CSV exports for single jobs."""

import os
import threading

from brewbooks.plans import jobs
from brewbooks.plans.warehouse import ingest_raw_exports
from brewbooks.sources import EXPORTS, Warehouse, load_export


def test_the_write_that_finishes_last_is_current_for_all(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), prefix="finish")
    wh.write(spark.range(1), "raw", "t")
    first = wh.newest_run("raw", "t")
    wh.write(spark.range(2), "raw", "t")
    second = wh.newest_run("raw", "t")
    assert wh.replaced_runs("raw", "t", 1) == [] and wh.replaced_runs("raw", "t", 0) == [first]
    # as if the first write had finished after the second
    later = os.stat(f"{second.removeprefix('file:')}/_SUCCESS").st_mtime + 100
    os.utime(f"{first.removeprefix('file:')}/_SUCCESS", (later, later))
    assert wh.newest_run("raw", "t") == first
    wh.write(spark.range(3), "raw", "t")  # finishes before that, so it isn't current
    assert wh.read("raw", "t").count() == 1


def test_single_jobs_take_csv(spark, small_dir, tmp_path):
    for name in EXPORTS:
        raw = spark.read.parquet(f"{small_dir}/{name}.parquet")
        raw.write.csv(str(tmp_path / f"{name}.csv"), header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    for job in (jobs.shortage_detection, jobs.raw_duplicate_keys, jobs.clean_till):
        assert rows(job(spark, str(tmp_path))) == rows(job(spark, small_dir))
    whole, parts = (load_export(spark, str(tmp_path), "payroll_runs", line_breaks=b) for b in (True, False))
    assert rows(whole) == rows(parts)


def test_a_large_csv_file_is_read_by_many_tasks_unless_a_text_has_a_line_break(spark, tmp_path):
    header = "employee_id,employee_name,role,type,account,pay_date,amount"
    lines = [f'{i},"Ann ""A"", {i}",,"",Main,2024-01-02,1.50' for i in range(2000)]
    # made up for the test
    broken = '7,"two\nlines",Cook,Wage,Main,2024-01-02,2.50'
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for end, more, names in (("\n", [], "Ann"), ("\r\n", [], "Ann"), ("\n", [broken], "two\nlines")):
            (tmp_path / "payroll_runs.csv").write_bytes((end.join([header, *lines, *more]) + end).encode())
            got = load_export(spark, str(tmp_path), "payroll_runs")
            assert (got.rdd.getNumPartitions() > 1) == (not more)
            rows = got.collect()
            assert len(rows) == 2000 + len(more) and sum(r.employee_name.startswith(names) for r in rows) == (len(more) or 2000)
            assert sorted(rows, key=str) == sorted(load_export(spark, str(tmp_path), "payroll_runs", line_breaks=True).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tables_that_do_not_need_each_other_are_written_at_once(spark, small_dir, tmp_path):
    all_begun = threading.Barrier(5, timeout=60)

    class Waiting(Warehouse):
        def write(self, *args, **options):
            all_begun.wait()
            return super().write(*args, **options)

    assert ingest_raw_exports(spark, small_dir, Waiting(spark, str(tmp_path), "at_once")).count() == 5
