"""Incremental jobs: batch splits, restarts and reruns give the same stored result."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators import health, reports, search
from fleetlens.sources.fault_exports import parse_export_lines
from fleetlens.streaming import fault_exports, pump_health, search_index, telemetry_ingest, vibration_alerts
from fleetlens.tables import read_table
from tests.compare import assert_same_rows


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files in ``order``, oldest first."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


def _landing(scratch, name):
    path = os.path.join(scratch, name)
    os.makedirs(path, exist_ok=True)
    return path


def test_telemetry_ingest_batches_and_restart(spark, data_root, scratch_dir):
    tel = read_table(spark, f"{data_root}/odd", "pump_telemetry")
    src = _landing(scratch_dir, "telemetry")
    _split(tel, src, 4, ["received_at", "pump_id", "timestamp"])
    target, ck = f"{scratch_dir}/table", f"{scratch_dir}/ck"
    pattern = "*.parquet"
    # Two files per run, then a restart that picks up the rest, then a rerun that adds nothing.
    telemetry_ingest.ingest_telemetry_stream(spark, src, target, ck, max_files_per_trigger=1, pattern=pattern)
    telemetry_ingest.ingest_telemetry_stream(spark, src, target, ck, max_files_per_trigger=3, pattern=pattern)
    got = telemetry_ingest.read_ingested(spark, target)
    want = telemetry_ingest.first_copies(tel).select(*telemetry_ingest.INGESTED.fieldNames())
    assert_same_rows(got, want.collect())


def test_pump_health_stream_equals_batch(spark, data_root, scratch_dir):
    root = f"{data_root}/odd"
    tel, inc, flt = (read_table(spark, root, n) for n in ("pump_telemetry", "incident_log", "fault_history"))
    assets = read_table(spark, root, "asset_master")
    t_src, i_src, f_src = (_landing(scratch_dir, n) for n in ("t", "i", "f"))
    _split(tel, t_src, 3, ["received_at", "pump_id", "timestamp"])
    _split(inc, i_src, 2, ["incident_id"])
    _split(flt, f_src, 2, ["fault_history_id"])
    store = f"{scratch_dir}/health"
    pump_health.stream_pump_health(
        spark, t_src, i_src, f_src, assets, store, "2024-11-30", compact_every=2, max_files_per_trigger=1
    )
    want = health.pump_health_summary(tel, assets, inc, flt, "2024-11-30")
    assert_same_rows(pump_health.read_health(spark, store), want.collect(), rel=1e-9)


def test_vibration_alerts_match_hourly_averages(spark, data_root, scratch_dir):
    tel = read_table(spark, f"{data_root}/odd", "pump_telemetry")
    src = _landing(scratch_dir, "tel")
    _split(tel, src, 4, ["received_at", "pump_id", "timestamp"])
    store = f"{scratch_dir}/alerts"
    vibration_alerts.stream_vibration_alerts(spark, src, store, 5.5, max_files_per_trigger=1, compact_every=2)
    vibration_alerts.stream_vibration_alerts(spark, src, store, 5.5, compact_every=2)
    # Alerts raised at the end of any batch stay, so the final set contains the final
    # exceedances and every reported average is the final one.
    final = {(r.pump_id, r.hour): r.avg_vibration for r in health.vibration_trends(tel).collect()}
    got = vibration_alerts.read_alerts(spark, store).collect()
    keys = {(r.pump_id, r.hour) for r in got}
    over = {k for k, v in final.items() if v is not None and not (v <= 5.5)}
    assert over <= keys and len(keys) == len(got)
    for r in got:
        v = final[(r.pump_id, r.hour)]
        assert r.avg_vibration == v or (v != v and r.avg_vibration != r.avg_vibration) or abs(r.avg_vibration - v) < 1e-9


def test_fault_exports_load_once(spark, data_root, scratch_dir):
    lines = read_table(spark, f"{data_root}/odd", "fault_export_lines")
    src = _landing(scratch_dir, "exports")
    # Each export file lands whole: its lines go to one part.
    parts = lines.select("file_name", "file_modified").distinct().withColumn(
        "__part", F.ntile(3).over(Window.orderBy("file_modified", "file_name"))
    )
    keyed = lines.join(parts.select("file_name", "__part"), "file_name")
    for i in range(1, 4):
        keyed.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(src)
    store = f"{scratch_dir}/store"
    fault_exports.ingest_fault_exports(spark, src, store, max_files_per_trigger=1)
    # A rerun from a fresh checkpoint still loads no line twice.
    os.rename(f"{store}/checkpoint", f"{store}/old-checkpoint")
    fault_exports.ingest_fault_exports(spark, src, store, max_files_per_trigger=2)
    typed, quarantined = parse_export_lines(lines)
    assert_same_rows(fault_exports.read_typed_exports(spark, store), typed.collect())
    assert_same_rows(fault_exports.read_quarantine(spark, store), quarantined.collect())


def test_fault_history_merge_is_order_free_and_idempotent(spark, data_root, scratch_dir):
    history = read_table(spark, f"{data_root}/odd", "fault_history")
    typed, _ = parse_export_lines(read_table(spark, f"{data_root}/odd", "fault_export_lines"))
    table = f"{scratch_dir}/fh"
    files = [r.file_name for r in typed.select("file_name", "file_modified").distinct().orderBy("file_modified", "file_name").collect()]
    half = files[: len(files) // 2]
    fault_exports.update_fault_history_table(spark, table, history, typed.where(F.col("file_name").isin(half)))
    fault_exports.update_fault_history_table(spark, table, history, typed.where(~F.col("file_name").isin(half)))
    fault_exports.update_fault_history_table(spark, table, history, typed)
    once = fault_exports.merge_fault_history(history, typed).select(*fault_exports.FAULT_COLUMNS)
    assert_same_rows(fault_exports.read_fault_history(spark, table), once.collect())
    ids = history.where(F.col("fault_history_id").isNotNull()).select("fault_history_id").union(
        typed.where(F.col("fault_history_id").isNotNull()).select("fault_history_id")
    )
    assert once.count() == ids.distinct().count()


def test_index_refresh_equals_full_build(spark, data_root, scratch_dir):
    files = read_table(spark, f"{data_root}/odd", "report_files")
    src = _landing(scratch_dir, "reports")
    _split(files, src, 3, ["modified_at", "path"])
    store = f"{scratch_dir}/index"
    search_index.refresh_report_search_index(spark, src, store, max_files_per_trigger=1)
    search_index.refresh_report_search_index(spark, src, store)
    full = search.build_search_index(reports.maintenance_reports(files))
    stored = search_index.read_index(spark, store)
    assert_same_rows(stored.postings, full.postings.collect())
    assert_same_rows(stored.documents, full.documents.collect())


def test_telemetry_ingest_few_dates_keeps_first_copy(spark, scratch_dir):
    import datetime as dt

    from fleetlens import schemas

    # Made-up readings for the test: a copy re-sent later, a NaN and a null reading sent twice.
    t0 = dt.datetime(2024, 5, 1, 10, 0, 0)
    first = [
        ("P1", t0, 1.0, 2.0, 3.0, 4.0, t0),
        ("P1", t0, float("nan"), None, None, None, t0),
        ("P2", t0, None, None, None, None, t0),
    ]
    later = [
        ("P1", t0, 1.0, 2.0, 3.0, 4.0, t0 + dt.timedelta(days=2)),
        ("P1", t0, float("nan"), None, None, None, t0 + dt.timedelta(days=2)),
        ("P2", t0, None, None, None, None, t0 + dt.timedelta(days=3)),
        ("P3", t0 + dt.timedelta(days=1), 5.0, 5.0, 5.0, 5.0, t0 + dt.timedelta(days=3)),
    ]
    src = _landing(scratch_dir, "few")
    for rows in (first, later):
        spark.createDataFrame(rows, schemas.PUMP_TELEMETRY).coalesce(1).write.mode("append").parquet(src)
    target = f"{scratch_dir}/table"
    telemetry_ingest.ingest_telemetry_stream(spark, src, target, f"{scratch_dir}/ck", max_files_per_trigger=1)
    got = telemetry_ingest.read_ingested(spark, target).collect()
    assert len(got) == 4
    assert all(r.received_at == t0 for r in got if r.pump_id in ("P1", "P2"))


def test_generic_file_ingest_loads_each_file_once(spark, data_root, scratch_dir):
    from fleetlens import schemas
    from fleetlens.operators.quality import table_row_counts
    from fleetlens.streaming.file_ingest import ingest_new_files

    rows = read_table(spark, f"{data_root}/sf0.001", "asset_master").collect()
    src = _landing(scratch_dir, "csv")
    target, ck = f"{scratch_dir}/assets", f"{scratch_dir}/ck"
    for part in (rows[:20], rows[20:]):
        spark.createDataFrame(part, schemas.ASSET_MASTER).coalesce(1).write.mode("append").option("header", True).csv(src)
        ingest_new_files(spark, src, schemas.ASSET_MASTER, target, ck)
    loaded = ingest_new_files(spark, src, schemas.ASSET_MASTER, target, ck)
    counts = {r.table_name: r.row_count for r in table_row_counts({"loaded": loaded, "none": loaded.limit(0)}).collect()}
    assert counts == {"loaded": len(rows), "none": 0}
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_compacting_ingested_dates_keeps_rows(spark, data_root, scratch_dir):
    import glob

    tel = read_table(spark, f"{data_root}/sf0.001", "pump_telemetry")
    src = _landing(scratch_dir, "t")
    _split(tel, src, 3, ["received_at", "pump_id", "timestamp"])
    target = f"{scratch_dir}/table"
    telemetry_ingest.ingest_telemetry_stream(spark, src, target, f"{scratch_dir}/ck", max_files_per_trigger=1)
    before = telemetry_ingest.read_ingested(spark, target).collect()
    n_files = len(glob.glob(f"{target}/reading_date=*/*.parquet"))
    dates = sorted({r.reading_date for r in before})
    telemetry_ingest.compact_ingested(spark, target, dates)
    after = telemetry_ingest.read_ingested(spark, target)
    assert_same_rows(after, before)
    assert len(dates) <= len(glob.glob(f"{target}/reading_date=*/*.parquet")) < n_files
