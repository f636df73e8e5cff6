"""Steps that need much memory a row get more tasks as their tables grow."""

import datetime as dt

from fleetlens import session
from fleetlens.operators import training
from fleetlens.plans import jobs
from fleetlens.streaming import vibration_alerts
from fleetlens.streaming.batches import write_batch


def test_days_of_each_pump_are_made_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    assets = spark.createDataFrame([(f"P{i}",) for i in range(20)], "pump_id string")
    telemetry = spark.createDataFrame(
        [], "pump_id string, timestamp timestamp_ntz, received_at timestamp_ntz, pump_vibration_rms double, flow_rate_lps double, pipe_pressure_psi double, chlorine_level_ppm double"
    )
    incidents = spark.createDataFrame([("P1", dt.date(2024, 1, 5), "I1")], "pump_id string, date date, incident_id string")
    faults = spark.createDataFrame([], "pump_id string, fault_date date, fault_history_id string")
    rows = training.failure_training_set(assets, telemetry, incidents, faults, "2024-01-01", "2024-01-10")
    assert "REPARTITION_BY_NUM" in rows._jdf.queryExecution().toString() and rows.count() == 200
    assert rows.where("incident_follows").count() == 5


def test_hourly_state_is_read_in_many_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    hour = dt.datetime(2024, 1, 1, 5)
    hourly = spark.createDataFrame([(f"P{i}", hour, 1.0, 1, hour.date()) for i in range(35)], vibration_alerts.HOURLY)
    write_batch(hourly, f"{scratch_dir}/hourly", 0)
    state = vibration_alerts.state_of_days(spark, scratch_dir, 0, [hour.date()])
    assert state.rdd.getNumPartitions() == 4 and state.where("current").count() == 35


def test_readings_around_services_are_summed_in_many_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    found = jobs.service_outcomes(spark, sf001)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
