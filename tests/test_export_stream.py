"""A backlog of many small export files is drained in few micro-batches."""

from __future__ import annotations

from millwright.plans import sync
from millwright.schemas import EXPORT_SCHEMA
from millwright.streaming import ingest


def test_many_files_share_a_micro_batch(spark, tmp_path, monkeypatch):
    names = EXPORT_SCHEMA.fieldNames()
    # Made-up lines, one per file; the last one has no machine.
    lines = [dict(line_id=i, machineid="0007" if i < 3 else None, jobnumber=f"J{i}", status="CLOSED", begin_time="2024-01-10 08:00:00") for i in range(4)]
    for line in lines:
        spark.createDataFrame([tuple(line.get(n) for n in names)], EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    monkeypatch.setattr(ingest, "MICRO_BATCHES", 1)
    wh = sync.open_warehouse(spark, str(tmp_path / "wh"))
    ingest.ingest_export_stream(spark, str(tmp_path / "landing"), wh, str(tmp_path / "checkpoint"), files_per_trigger=1)
    logs = wh.read("sync_logs").select("records_processed", "records_inserted", "records_failed").collect()
    assert [tuple(row) for row in logs] == [(4, 3, 1)]
    assert sorted(row["job_number"] for row in ingest.export_jobs(wh).collect()) == ["J0", "J1", "J2"]
