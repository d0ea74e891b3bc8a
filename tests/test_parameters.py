"""Jobs with non-default parameters, against DuckDB over the same tables."""

from __future__ import annotations

from millwright.plans import cleaning, reports
from millwright.plans import sql as reference
from tests.conftest import AS_OF, assert_same_rows, data_root, duck_for


def duck(root):
    con = duck_for(root)
    con.execute(reference.macros())
    return con


def test_trends_and_detail_for_one_machine(spark):
    root = data_root("sf0.01")
    con = duck(root)
    trends = reports.maintenance_trends(spark, root, AS_OF, days=14, machine_id="000007").toPandas()
    expected = con.execute("""
        SELECT CAST(start_time AS DATE) AS date, count(*)::BIGINT AS jobs_count,
               count(*) FILTER (WHERE maintenance_time > 0)::BIGINT AS maintenance_jobs,
               r2(100.0 * count(*) FILTER (WHERE maintenance_time > 0) / count(*)) AS maintenance_rate_percent,
               r2(sum(maintenance_time) / 3600) AS maintenance_hours,
               r2(100 * avg(eff(running_time, job_duration))) AS efficiency_percent
        FROM job_records WHERE start_time >= TIMESTAMP '2025-03-03 06:00:00' AND machine_id = '000007'
        GROUP BY 1""").df()
    assert len(trends) > 0
    assert_same_rows(trends, expected)
    detail = reports.machine_detail(spark, root, AS_OF, machine_id="000007").toPandas()
    assert list(detail["machine_id"]) == ["000007"]


def test_summary_for_one_raw_machine(spark):
    root = data_root("sf0.01")
    got = reports.joblog_summary(spark, root, machine=" Machine 000007").toPandas()
    expected = duck(root).execute("""
        SELECT count(*)::BIGINT AS total_jobs, min(start_time) AS earliest_job, max(start_time) AS latest_job,
               coalesce(sum(parts_produced), 0)::BIGINT AS total_parts_produced,
               coalesce(avg(job_duration), 0.0) AS average_job_duration,
               coalesce(avg(setup_time), 0.0) AS average_setup_time
        FROM joblog WHERE machine = ' Machine 000007'""").df()
    assert got["total_jobs"][0] > 0
    assert_same_rows(got, expected)


def test_late_arrivals_with_lookback(spark):
    root = data_root("sf0.01")
    got = cleaning.late_arrivals(spark, root, lookback=3600).toPandas()
    expected = duck(root).execute("""
        WITH d AS (SELECT DISTINCT ON (log_id) log_id, start_time FROM joblog WHERE start_time IS NOT NULL),
        m AS (SELECT *, max(start_time) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS mark FROM d)
        SELECT log_id, start_time, mark, secs(start_time, mark) AS lag_seconds FROM m
        WHERE start_time < mark - INTERVAL 3600 SECOND""").df()
    assert 0 < len(got) < len(cleaning.late_arrivals(spark, root).toPandas())
    assert_same_rows(got, expected)
