"""Alert history: spans of alert levels, revised by late rows and ended by time alone."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from millwright.operators import merge as M
from millwright.plans.sync import open_warehouse
from millwright.schemas import JOBLOG_SCHEMA
from millwright.streaming import episodes
from millwright.streaming.episodes import alert_history, stream_alert_history, update_episodes

T0 = dt.datetime(2024, 5, 1)
WEEK = dt.timedelta(days=7)


def log(spark, rows):
    """Made-up job-log rows: (log_id, machine, job number, start, seconds run in an hour, maintenance)."""
    names = JOBLOG_SCHEMA.fieldNames()
    full = [
        dict(log_id=i, machine=m, job_number=j, start_time=s, end_time=s and s + dt.timedelta(hours=1), state="CLOSED", running_time=run, maintenance_time=fix)
        for i, m, j, s, run, fix in rows
    ]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], JOBLOG_SCHEMA)


def spans_by_hand(rows, as_of):
    """Judge every machine at every moment at which its jobs can change."""
    newest = {}
    for row in sorted(rows, key=lambda r: r[0]):
        if row[1] is not None and row[3] is not None:
            newest[row[2], row[1], row[3]] = row
    out = []
    for machine in {key[1] for key in newest}:
        jobs = [r for r in newest.values() if r[1] == machine]
        spans, level = [], None
        for t in sorted({r[3] for r in jobs} | {r[3] + WEEK for r in jobs}):
            if t > as_of:
                break
            seen = [r for r in jobs if t - WEEK < r[3] <= t]
            now = None
            if len(seen) >= 3:
                high = sum(r[5] or 0 for r in seen) > 3600 * len(seen)
                low = 10 * sum(r[4] or 0 for r in seen) < 7 * 3600 * len(seen)
                now = {(True, True): "CRITICAL", (True, False): "HIGH_MAINTENANCE", (False, True): "LOW_EFFICIENCY"}.get((high, low))
            if now != level:
                if level:
                    spans[-1][2] = t
                if now:
                    spans.append([machine, t, None, now])
                level = now
        out += map(tuple, spans)
    return sorted(out, key=repr)


def stored(wh, as_of):
    return sorted(map(tuple, alert_history(wh, as_of).collect()), key=repr)


def test_late_rows_corrections_and_a_stop_give_the_history_of_one_pass(spark, tmp_path, monkeypatch):
    draw = random.Random(5)
    starts = [T0 + dt.timedelta(hours=12 * draw.randrange(80)) for _ in range(150)]
    rows = [(i, draw.choice("abc"), draw.choice(["J1", None]), s, draw.choice([2520, 1000, 3600, None]), draw.choice([0, 3600, 9000, None])) for i, s in enumerate(starts)]
    rows += [(200 + i, m, j, s, 3600, 0) for i, (_, m, j, s, _, _) in enumerate(rows[:20])]  # corrections
    rows += [(300, None, "J1", T0, 1, 1), (301, "a", "J1", None, 1, 1), rows[3], rows[3]]
    wh = open_warehouse(spark, str(tmp_path / "wh"))
    draw.shuffle(rows)
    update_episodes(wh, log(spark, rows[:90]), "one")
    finish = episodes.SyncAudit.finish

    def stop(self, *args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(episodes.SyncAudit, "finish", stop)
    with pytest.raises(RuntimeError):
        update_episodes(wh, log(spark, rows[90:]), "two")
    monkeypatch.setattr(episodes.SyncAudit, "finish", finish)
    for _ in range(2):  # the second delivery is skipped
        update_episodes(wh, log(spark, rows[90:]), "two")
    for as_of in (T0 + dt.timedelta(days=12, hours=12), T0 + dt.timedelta(days=90)):
        assert stored(wh, as_of) == spans_by_hand(rows, as_of) != []


def test_alerts_end_without_new_rows_and_streams_resume(spark, tmp_path):
    landing = str(tmp_path / "landing")
    wh = open_warehouse(spark, str(tmp_path / "wh"))

    def arrive(*rows):
        log(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stream_alert_history(spark, landing, wh, str(tmp_path / "checkpoint"))

    hours = [T0 + dt.timedelta(hours=h) for h in range(4)]
    arrive(*[(i, "a", f"J{i}", hours[i], 3600, 9000) for i in range(2)])
    assert stored(wh, T0 + WEEK) == []
    arrive((2, "a", "J2", hours[2], 3600, 9000), (3, "b", "J3", hours[3], 3600, 9000))
    assert stored(wh, hours[3]) == [("a", hours[2], None, "HIGH_MAINTENANCE")]
    assert stored(wh, T0 + WEEK) == [("a", hours[2], T0 + WEEK, "HIGH_MAINTENANCE")]
    arrive()
    assert stored(wh, T0 + 9 * WEEK) == [("a", hours[2], T0 + WEEK, "HIGH_MAINTENANCE")]


def test_no_task_takes_more_than_its_share_of_rows(spark):
    rows = spark.range(0, 5000, 1, 1)
    assert M.spread(rows, "id").rdd.getNumPartitions() == 1
    sizes = M.spread(rows, "id", rows_each=100).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) == 50 and sum(sizes) == 5000 and max(sizes) < 200
