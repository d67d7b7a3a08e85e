"""Spells of unbroken trade against a plain version, also when lines come late and the stream restarts."""

from datetime import datetime, timedelta

from brewbooks.plans import jobs
from brewbooks.streaming import jobs as streams


def _spells(lines):
    shops = {}
    for r in lines:
        if r.transaction_date and r.time_full:
            at = datetime.fromisoformat(f"{r.transaction_date} {r.time_full}")
            shops.setdefault(r.store_id, []).append((at, r.transaction_qty or 0, r.revenue or 0))
    out = []
    for shop, sold in shops.items():
        spell = []
        for line in sorted(sold):
            if spell and line[0] - spell[-1][0] >= timedelta(minutes=5):
                out.append((shop, spell))
                spell = []
            spell.append(line)
        out.append((shop, spell))
    return sorted(((shop, str(s[0][0]), str(s[-1][0]), len(s), sum(x[1] for x in s), sum(x[2] for x in s)) for shop, s in out), key=str)


def test_late_lines_and_a_restart_change_nothing(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{folder}/till_lines.parquet")
    # made up: a rush around midnight, told in three files in no order
    night = [(10**9 + i, "12/31/2022" if i < 9 else "2023-01-01", f"23:{42 + 2 * i}:00" if i < 9 else f"0:0{i - 9}:30", 1, 1) for i in range(14)]
    made_up = spark.createDataFrame(night, "transaction_id long, transaction_date string, transaction_time string, transaction_qty int, store_id int")
    rows = raw.unionByName(made_up, allowMissingColumns=True).cache()
    exports, location, checkpoint = tmp_path / "exports", str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def arrive(number: int) -> None:
        part = rows.where(f"pmod(hash(transaction_id, transaction_time), 3) = {number}").coalesce(1)
        part.write.parquet(str(tmp_path / f"part{number}"))
        exports.mkdir(exist_ok=True)
        next((tmp_path / f"part{number}").glob("*.parquet")).rename(exports / f"till_lines-{number}.parquet")

    arrive(2)
    arrive(0)
    streams.till_rush_sessions(spark, str(exports), location, checkpoint, max_files_per_trigger=1)
    arrive(1)
    found = streams.till_rush_sessions(spark, str(exports), location, checkpoint)
    rows.write.parquet(str(tmp_path / "whole" / "till_lines.parquet"))
    expected = _spells(jobs.clean_till(spark, str(tmp_path / "whole")).collect())
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert any(s[1] < "2023-01-01" < s[2] for s in expected)
