"""Stored tables, reruns, incremental merges and streams behave as one full rebuild would."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from brewbooks.functions import month_key, parse_date
from brewbooks.plans import incremental, jobs, warehouse
from brewbooks.sources import MissingColumnError, SchemaChangeError, Warehouse, load_export, read_export
from brewbooks.streaming import jobs as streams
from compare import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_refresh_is_repeatable_and_complete(spark, small_dir, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"))
    first = {(r.layer, r.table_name): r.row_count for r in warehouse.refresh_warehouse(spark, small_dir, wh).collect()}
    assert len(first) == 19
    summary = rows(wh.read("modelled", "fact_monthly_summary"))
    second = {(r.layer, r.table_name): r.row_count for r in warehouse.refresh_warehouse(spark, small_dir, wh).collect()}
    assert first == second
    assert rows(wh.read("modelled", "fact_monthly_summary")) == summary == rows(jobs.fact_monthly_summary(spark, small_dir))
    assert {v.name for v in spark.catalog.listTables() if v.name.startswith("vw_")} >= {"vw_shortage_detection", "vw_cash_runway"}
    payroll_total = wh.read("modelled", "fact_payroll").agg(F.sum("total_paid")).first()[0]
    assert payroll_total == wh.read("clean", "payroll_runs").agg(F.sum("amount")).first()[0]
    assert wh.count("modelled", "fact_sales") == wh.count("clean", "till_lines")


def test_views_follow_rebuilt_tables(spark, small_dir, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), prefix="views")
    warehouse.refresh_warehouse(spark, small_dir, wh)
    names = [v.removeprefix("vw_") for v in warehouse.publish_views(spark, wh)]
    assert len(names) == 10
    other = spark.newSession()
    for name in names:
        report = getattr(jobs, name)(spark, small_dir)
        view = other.table(f"views_modelled.vw_{name}")
        assert view.columns == report.columns
        assert rows(view) == rows(report), name
    summary = wh.read("modelled", "fact_monthly_summary")
    wh.write(summary.where("month_key >= '2023-01'"), "modelled", "fact_monthly_summary")
    kept = {r.month_key for r in summary.collect() if (r.month_key or "") >= "2023-01"}
    for session in (spark, spark.newSession()):
        assert {r.month_key for r in session.table("views_modelled.vw_cash_runway").collect()} == kept


def test_csv_exports_give_the_same_tables(spark, small_dir, tmp_path):
    exports, wh = tmp_path / "csv", Warehouse(spark, root=str(tmp_path / "wh"), prefix="from_csv")
    for name in warehouse.SOURCES:
        df = read_export(spark, os.path.join(small_dir, f"{name}.parquet"), name)
        df.write.csv(str(exports / f"{name}.csv"), header=True, quote='"', escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    warehouse.refresh_warehouse(spark, str(exports), wh, fmt="csv")
    for name, job in (("bank_main", jobs.clean_main), ("till_lines", jobs.clean_till), ("payroll_runs", jobs.clean_payroll)):
        assert rows(wh.read("clean", name)) == rows(job(spark, small_dir)), name


def test_a_reader_keeps_its_files_while_a_table_is_replaced(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), prefix="replaced")
    wh.write(spark.range(5), "clean", "t")
    reading = wh.read("clean", "t")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: wh.write(spark.range(n), "clean", "t"), range(10, 18)))
    assert reading.count() == 5
    assert wh.count("clean", "t") in range(10, 18)


def test_schema_change_is_refused_outside_facts(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"))
    wh.write(spark.range(3), "clean", "t")
    with pytest.raises(SchemaChangeError):
        wh.write(spark.range(3).withColumn("x", F.lit(1)), "clean", "t")
    assert wh.write(spark.range(3).withColumn("x", F.lit(1)), "modelled", "t2", allow_schema_change=True).count() == 3


def test_missing_required_column_fails(spark, small_dir, tmp_path):
    path = str(tmp_path / "bank_main.parquet")
    read_export(spark, os.path.join(small_dir, "bank_main.parquet"), "bank_main").drop("balance").write.parquet(path)
    with pytest.raises(MissingColumnError, match="balance"):
        read_export(spark, path, "bank_main")


def _year_batches(raw, date_col):
    keyed = raw.withColumn("_y", F.substring(month_key(parse_date(date_col)), 1, 4))
    years = sorted(r[0] for r in keyed.select("_y").distinct().collect() if r[0] is not None)
    out = [(y, keyed.filter(F.col("_y") == y).drop("_y")) for y in years]
    return out + [("undated", keyed.filter(F.col("_y").isNull()).drop("_y"))]


def test_upsert_in_any_order_equals_clean_ledger(spark, small_dir, tmp_path):
    raw = load_export(spark, small_dir, "bank_main")
    expected = rows(jobs.clean_main(spark, small_dir))
    batches = _year_batches(raw, "date")
    forward = incremental.upsert_ledger_batches(spark, batches, str(tmp_path / "a"))
    assert rows(forward) == expected
    backward = incremental.upsert_ledger_batches(spark, list(reversed(batches)), str(tmp_path / "b"))
    assert rows(backward) == expected
    ledger = incremental.ledger_table(spark, str(tmp_path / "a"))
    assert ledger.table().columns == jobs.clean_main(spark, small_dir).columns
    ledger.merge("first batch again", incremental.clean.typed_ledger_rows(batches[0][1]))
    assert rows(ledger.table()) == expected


def _typed_lines(spark, lines):
    values = [(i, "2024-01-02", text, "Sales", "Credit", 1.0, 5.0) for i, text in lines]
    raw = spark.createDataFrame(values, "transaction_id long, date string, description string, category string, type string, amount double, balance double")
    return incremental.clean.typed_ledger_rows(raw)


def test_a_batch_rewrites_only_the_id_ranges_it_has_rows_for(spark, tmp_path):
    count = lambda lines: lines.groupBy("part", "date").agg(F.count("*").alias("n"))
    ledger = incremental.ledger_table(spark, str(tmp_path), totals=count, width=10)
    files = lambda: {r.transaction_id: r.f for r in ledger.table().select("transaction_id", F.input_file_name().alias("f")).collect()}
    ledger.merge("a", _typed_lines(spark, [(1, "b"), (15, "b"), (-25, "b"), (None, "b")]))
    before = files()
    ledger.merge("b", _typed_lines(spark, [(15, "a"), (16, "a"), (None, "c")]))
    after = files()
    assert {i for i in before if before[i] == after[i]} == {1, -25}
    assert {r.transaction_id: r.description for r in ledger.table().collect()} == {1: "b", 15: "a", 16: "a", -25: "b", None: "b"}
    assert sum(r.n for r in ledger.totals().collect()) == 5
    ledger.merge("none", _typed_lines(spark, [(1, "b")]).limit(0))
    assert files() == after


def test_a_batch_leaves_rows_of_its_id_ranges_whose_ids_it_lacks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_SLICES", 3)
    count = lambda lines: lines.groupBy("part", "date").agg(F.count("*").alias("n"))
    ledger = incremental.ledger_table(spark, str(tmp_path), totals=count)
    files = lambda: {r.transaction_id: r.f for r in ledger.table().select("transaction_id", F.input_file_name().alias("f")).collect()}
    ledger.merge("a", _typed_lines(spark, [(1, "b"), (4, "b")]))
    ledger.merge("b", _typed_lines(spark, [(2, "b")]))
    before = files()
    ledger.merge("c", _typed_lines(spark, [(2, "a"), (3, "b")]))
    after = files()
    assert {i for i in before if before[i] == after[i]} == {1, 4}
    ledger.merge("d", _typed_lines(spark, [(5, "b")]))
    assert len(set(files().values())) == 3
    ledger.merge("e", _typed_lines(spark, [(6, "b")]))
    assert len({f.rpartition("/")[0] for f in files().values()}) == 1
    assert {r.transaction_id: r.description for r in ledger.table().collect()} == {1: "b", 2: "a", 3: "b", 4: "b", 5: "b", 6: "b"}
    assert sum(r.n for r in ledger.totals().collect()) == 6


def test_a_stopped_merge_changes_nothing_and_damage_is_an_error(spark, tmp_path):
    ledger = incremental.ledger_table(spark, str(tmp_path))
    ledger.merge("a", _typed_lines(spark, [(1, "b")]))
    add, ledger.log.add = ledger.log.add, lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        ledger.merge("b", _typed_lines(spark, [(1, "a"), (2, "a")]))
    ledger.log.add = add
    assert [r.description for r in ledger.table().collect()] == ["b"]
    ledger.merge("b", _typed_lines(spark, [(1, "a"), (2, "a")]))
    assert [r.description for r in ledger.table().collect()] == ["a", "a"]
    for file in tmp_path.glob("rows/*/part=0/*.parquet"):
        file.write_bytes(b"damaged for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        ledger.table().collect()


def test_incremental_summary_equals_full_rebuild(spark, small_dir, tmp_path):
    per = {
        "bank_main": dict(_year_batches(load_export(spark, small_dir, "bank_main"), "date")),
        "card_account": dict(_year_batches(load_export(spark, small_dir, "card_account"), "date")),
        "payroll_runs": dict(_year_batches(load_export(spark, small_dir, "payroll_runs"), "pay_date")),
    }
    names = sorted({b for d in per.values() for b in d if b != "undated"}) + ["undated"]
    batches = [(b, {s: d[b] for s, d in per.items() if b in d}) for b in names]
    got = incremental.incremental_monthly_summary(spark, batches, str(tmp_path / "s"))
    assert rows(got) == rows(jobs.fact_monthly_summary(spark, small_dir))
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "s" / "summary").glob("month_key=*/*.parquet")}
    store = incremental.MonthlySummaryStore(spark, str(tmp_path / "s"))
    latest = max(names[:-1])
    store.apply("latest year again", {s: d[latest] for s, d in per.items() if latest in d})
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "s" / "summary").glob("month_key=*/*.parquet")} == written


def test_stream_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    src = tmp_path / "exports"
    raw = read_export(spark, os.path.join(small_dir, "bank_main.parquet"), "bank_main")
    raw.filter("transaction_id % 2 = 0 OR transaction_id IS NULL").coalesce(1).write.parquet(str(src / "a"))
    location, checkpoint = str(tmp_path / "store"), str(tmp_path / "cp")
    first_file = next(p for p in os.listdir(src / "a") if p.endswith(".parquet"))
    os.rename(src / "a" / first_file, src / "bank_main-1.parquet")
    streams.stream_ledger_ingest(spark, str(src), location, checkpoint)
    raw.filter("transaction_id % 2 = 1").coalesce(1).write.parquet(str(src / "b"))
    second_file = next(p for p in os.listdir(src / "b") if p.endswith(".parquet"))
    os.rename(src / "b" / second_file, src / "bank_main-2.parquet")
    again = streams.stream_ledger_ingest(spark, str(src), location, checkpoint)
    assert rows(again) == rows(jobs.clean_main(spark, small_dir))


def test_hourly_and_daily_streams_give_the_batch_result(spark, small_dir, tmp_path):
    hours = jobs.clean_till(spark, small_dir).where("transaction_date IS NOT NULL AND hour IS NOT NULL").groupBy(*streams.HOUR).agg(
        F.count("*"), F.sum("transaction_qty"), F.coalesce(F.sum("revenue"), F.lit(0))
    )
    days = jobs.daily_account_balance(spark, small_dir).select("account_name", "date", "lines", "money_in", "money_out")
    for run in range(2):
        place = str(tmp_path / "hours"), str(tmp_path / "hours-checkpoint")
        assert rows(streams.stream_till_hourly_revenue(spark, small_dir, *place)) == rows(hours)
        place = str(tmp_path / "days"), str(tmp_path / "days-checkpoint")
        assert rows(streams.stream_daily_cash_totals(spark, small_dir, *place)) == rows(days)


def test_streams_give_the_batch_result_and_a_new_checkpoint_repeats_nothing(spark, small_dir, tmp_path):
    alerts = rows(jobs.shortage_detection(spark, small_dir).where("needs_ai_suggestion").select("month_key", "shortage_flag"))
    for checkpoint in ("first", "second"):
        streamed = streams.stream_shortage_alerts(spark, small_dir, str(tmp_path / "alerts"), str(tmp_path / checkpoint))
        assert rows(streamed.select("month_key", "shortage_flag")) == alerts
