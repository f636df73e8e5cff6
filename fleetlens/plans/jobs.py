"""Jobs: each reads the fleet tables stored under ``source_dir`` and returns one result.

Every job takes ``(spark, source_dir)`` plus optional parameters. Jobs that evaluate
pumps at a date default to the fleet's review date ``DEFAULT_AS_OF`` so that reruns are
reproducible; pass ``as_of`` (or ``None`` for today) to evaluate another day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import analyses, backtest, daily, events, forecast, health, meaning, metrics, quality, reports, risk, search, services, sketches, training
from fleetlens.plans import views
from fleetlens.session import new_run_folder
from fleetlens.sources import files, loader
from fleetlens.streaming.batches import table_files
from fleetlens.streaming import fault_exports as fault_export_stream
from fleetlens.streaming import pump_health, search_index, telemetry_ingest, vibration_alerts
from fleetlens.tables import read_fleet_tables, read_table

DEFAULT_AS_OF = "2024-11-30"


def _health(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    t = read_fleet_tables(spark, source_dir)
    return health.pump_health_summary(t.telemetry, t.assets, t.incidents, t.faults, as_of)


def pump_health_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One health row per registered pump as of a date."""
    return _health(spark, source_dir, as_of)


def high_risk_pumps(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Health rows past any risk limit, with their main risk factor."""
    return risk.high_risk_pumps(_health(spark, source_dir, as_of))


def high_risk_by_vibration(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """High-risk pumps from the highest average vibration down."""
    return risk.high_risk_by_vibration(_health(spark, source_dir, as_of))


def failure_risk_score(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Integer failure-risk score of every pump."""
    return risk.failure_risk_score(_health(spark, source_dir, as_of))


def risk_category(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """HIGH, MEDIUM or LOW risk label of every pump."""
    return risk.risk_category(_health(spark, source_dir, as_of))


def recommended_action(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Maintenance action of every pump."""
    return risk.recommended_action(_health(spark, source_dir, as_of))


def failure_risk_prediction(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every pump with score, category and action."""
    return risk.failure_risk_prediction(_health(spark, source_dir, as_of))


def ranked_failure_risk(
    spark: SparkSession,
    source_dir: str,
    as_of=DEFAULT_AS_OF,
    categories: Sequence[str] | None = ("HIGH", "MEDIUM"),
) -> DataFrame:
    """Predictions limited to risk categories, highest score first."""
    return risk.ranked_failure_risk(_health(spark, source_dir, as_of), categories)


def fleet_risk_ranking(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship job: high and medium risk pumps ranked by failure-risk score."""
    return risk.ranked_failure_risk(_health(spark, source_dir, as_of), ("HIGH", "MEDIUM"))


def pumps_needing_attention(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Old pumps, repeated incidents or expired warranty."""
    return risk.pumps_needing_attention(_health(spark, source_dir, as_of))


def critical_out_of_warranty(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pumps with a critical incident whose warranty ended before the date."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.critical_out_of_warranty(t.incidents, t.assets, as_of)


def recent_critical_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """High and critical incidents with pump model and age, newest first."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.recent_critical_incidents(t.incidents, t.assets)


def recent_telemetry(spark: SparkSession, source_dir: str, lookback: str = "1 day") -> DataFrame:
    """Readings of the last day of data with pump model and age."""
    t = read_fleet_tables(spark, source_dir)
    return health.recent_telemetry(t.telemetry, t.assets, lookback)


def vibration_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average vibration per pump and clock hour."""
    t = read_fleet_tables(spark, source_dir)
    return health.vibration_trends(t.telemetry)


def fault_analysis_by_component(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged faults per affected component."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.fault_analysis_by_component(t.faults, t.fault_codes)


def top_vibration_pumps(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Registered pumps with the highest average vibration."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.top_vibration_pumps(t.telemetry, t.assets, k)


def telemetry_trend_risk(spark: SparkSession, source_dir: str, days: int = 30, min_slope: float = 0.01) -> DataFrame:
    """Per-day sensor slopes over the most recent days and a rising-vibration flag."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.telemetry_trend_risk(t.telemetry, days, min_slope)


def monthly_incidents_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per month and pump model."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.monthly_incidents_by_model(t.incidents, t.assets)


def model_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean flow and vibration per model over all readings."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.model_performance(t.telemetry, t.assets)


def service_age_correlation(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per model, correlation of service age with vibration, flow and incidents."""
    return analyses.service_age_correlation(_health(spark, source_dir, as_of))


def mean_time_between_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pump, incident count and mean days between incidents."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.mean_time_between_incidents(t.incidents)


def warranty_exposure_by_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per model, pumps out of warranty and the incidents and faults after expiry."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.warranty_exposure_by_model(t.incidents, t.faults, t.assets, as_of)


def fault_code_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly faults per code with the previous month's count and the change."""
    t = read_fleet_tables(spark, source_dir)
    return analyses.fault_code_trends(t.faults, t.fault_codes)


def telemetry_daily_rollup_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily per-pump rollup without writing it."""
    t = read_fleet_tables(spark, source_dir)
    return health.telemetry_daily_rollup(t.telemetry)


# Semantic-model metrics -------------------------------------------------------------


def telemetry_metrics(spark: SparkSession, source_dir: str, by=("pump model", ("timestamp", "month")), where=None) -> DataFrame:
    """The six sensor metrics grouped by dimensions of readings or their pumps."""
    names = ("avg_vibration", "max_vibration", "avg_flow_rate", "min_flow_rate", "avg_pressure", "avg_chlorine")
    return metrics.table_metrics(read_fleet_tables(spark, source_dir), names, by, where)


def incident_metrics(
    spark: SparkSession, source_dir: str, by=("failure type", "severity"), where="year(incident_date) = 2024"
) -> DataFrame:
    """Incident counts by incident or pump dimensions."""
    return metrics.table_metrics(read_fleet_tables(spark, source_dir), ("total_incidents",), by, where)


def fault_metrics(spark: SparkSession, source_dir: str, by=("component", "model"), where=None) -> DataFrame:
    """Fault counts by fault, pump and fault-code dimensions."""
    return metrics.table_metrics(read_fleet_tables(spark, source_dir), ("total_faults",), by, where)


def asset_metrics(spark: SparkSession, source_dir: str, by=("model",), where=None) -> DataFrame:
    """Pump count and average service age by pump dimensions, each distinct asset row once."""
    return metrics.table_metrics(read_fleet_tables(spark, source_dir), ("pumps", "avg_service_age"), by, where)


def cross_table_metrics(
    spark: SparkSession,
    source_dir: str,
    names=("incidents", "faults", "mean age", "avg_vibration"),
    by=("model",),
    where=None,
) -> DataFrame:
    """Metrics of several tables side by side per shared dimension."""
    return metrics.cross_table_metrics(read_fleet_tables(spark, source_dir), names, by, where)


def fact_rows(
    spark: SparkSession,
    source_dir: str,
    table: str = "faults",
    dimensions=("fault_date", "reset_method", "component", "fault_description", "model"),
    where=None,
) -> DataFrame:
    """Unaggregated facts with their dimensions under model names."""
    return metrics.fact_rows(read_fleet_tables(spark, source_dir), table, dimensions, where)


# Audits and events -------------------------------------------------------------------


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and repeated declared keys per table."""
    return quality.key_violations(read_fleet_tables(spark, source_dir))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child key values without a parent row per declared relationship."""
    return quality.orphan_rows(read_fleet_tables(spark, source_dir))


def telemetry_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily data-quality profile of each pump's sensor feed."""
    return quality.telemetry_quality_profile(read_fleet_tables(spark, source_dir).telemetry)


def sensor_gap_detection(spark: SparkSession, source_dir: str, max_gap: str = "7 days") -> DataFrame:
    """Silences longer than a limit between a pump's readings."""
    return quality.sensor_gap_detection(read_fleet_tables(spark, source_dir).telemetry, max_gap)


def incident_fault_precursors(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """Faults on the same pump in the days before each incident."""
    t = read_fleet_tables(spark, source_dir)
    return events.incident_fault_precursors(t.incidents, t.faults, days)


def reading_before_incident(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pump's last reading at or before each incident's day."""
    t = read_fleet_tables(spark, source_dir)
    return events.reading_before_incident(t.incidents, t.telemetry)


def recurring_faults(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Recurrence of faults after reset, per reset method."""
    return events.recurring_faults(read_fleet_tables(spark, source_dir).faults, days)


def failure_episodes(spark: SparkSession, source_dir: str, max_gap: int = 14) -> DataFrame:
    """Each pump's faults and incidents in episodes between quiet spells, with their worst impact."""
    t = read_fleet_tables(spark, source_dir)
    return events.failure_episodes(t.incidents, t.faults, max_gap)


def pump_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sensor, incident and fault metrics of each pump and day."""
    t = read_fleet_tables(spark, source_dir)
    return daily.pump_daily_metrics(t.telemetry, t.incidents, t.faults, t.assets)


def sensor_shift_before_incidents(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """How far sensors moved in the days before incidents, by incident type."""
    t = read_fleet_tables(spark, source_dir)
    return daily.sensor_shift_before_incidents(t.incidents, t.telemetry, days)


#: The first day of each month of 2024 that has a month of history.
BACKTEST_CUTOFFS = tuple(f"2024-{month:02}-01" for month in range(2, 13))


def failure_risk_backtest(spark: SparkSession, source_dir: str, cutoffs: Sequence[str] = BACKTEST_CUTOFFS, days: int = 30) -> DataFrame:
    """How many pumps of each risk category had an incident soon after past dates."""
    t = read_fleet_tables(spark, source_dir)
    return backtest.failure_risk_backtest(t.assets, t.telemetry, t.incidents, cutoffs, days)


# Reports -----------------------------------------------------------------------------


def _reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_rows(read_table(spark, source_dir, "report_files"))


def _distinct_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.maintenance_reports(read_table(spark, source_dir, "report_files"))


def report_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed header and trailer fields of each report."""
    return reports.report_fields(_reports(spark, source_dir))


def report_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headed sections of each report."""
    return reports.report_sections(_reports(spark, source_dir))


def reports_mentioning(
    spark: SparkSession,
    source_dir: str,
    phrases: Sequence[str] = ("bearing failure", "seal leak"),
    section: str | None = None,
) -> DataFrame:
    """Reports mentioning any phrase, optionally within one section."""
    return reports.reports_mentioning(_reports(spark, source_dir), phrases, section)


def reports_recommending_retirement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports whose RECOMMENDATIONS mention retirement."""
    return reports.reports_mentioning(_reports(spark, source_dir), ("retirement",), "RECOMMENDATIONS")


def cost_benefit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Costs stated in each report with cost avoided and repair-to-replacement ratio."""
    return reports.cost_benefit(_reports(spark, source_dir))


def overdue_services(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scheduled services missed or done late, with the incidents that happened meanwhile."""
    return services.overdue_services(_reports(spark, source_dir), read_fleet_tables(spark, source_dir).incidents, as_of)


def service_outcomes(spark: SparkSession, source_dir: str, until=DEFAULT_AS_OF, span: int = 30) -> DataFrame:
    """By service type, the change in vibration and the share of services that an incident followed."""
    t = read_fleet_tables(spark, source_dir)
    return services.service_outcomes(_reports(spark, source_dir), t.telemetry, t.incidents, until, span)


def replacement_cases(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pumps with grounds for replacement, with the evidence for each."""
    t = read_fleet_tables(spark, source_dir)
    return services.replacement_cases(t.assets, t.incidents, _reports(spark, source_dir), as_of)


def technician_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports and service hours per technician and month."""
    return reports.technician_workload(reports.report_fields(_reports(spark, source_dir)))


def report_id_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports whose header ids disagree with their path."""
    return reports.report_id_mismatches(_reports(spark, source_dir))


def incidents_without_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """High and critical incidents with no report filed."""
    t = read_fleet_tables(spark, source_dir)
    return reports.incidents_without_reports(t.incidents, _reports(spark, source_dir))


def pump_incident_history(spark: SparkSession, source_dir: str, pump_ids: Sequence[str] | None = None) -> DataFrame:
    """Each pump's incidents in order with gaps and report files."""
    t = read_fleet_tables(spark, source_dir)
    return reports.pump_incident_history(t.incidents, _reports(spark, source_dir), pump_ids)


DOSSIER_PUMPS = ("PUMP_000000001", "PUMP_000000002", "PUMP_000000003", "PUMP_000000004")


def pump_dossier(spark: SparkSession, source_dir: str, pump_ids: Sequence[str] = DOSSIER_PUMPS) -> DataFrame:
    """Dossier rows for the requested pumps."""
    t = read_fleet_tables(spark, source_dir)
    return reports.pump_dossier(t.telemetry, t.assets, _reports(spark, source_dir), pump_ids)


def high_vibration_with_reports(
    spark: SparkSession,
    source_dir: str,
    phrases: Sequence[str] = ("bearing failure",),
    as_of=DEFAULT_AS_OF,
    days: int = 180,
) -> DataFrame:
    """High-vibration pumps with a recent report mentioning the phrases."""
    return reports.high_vibration_with_reports(
        _health(spark, source_dir, as_of), _reports(spark, source_dir), phrases, as_of, days
    )


def maintenance_priorities(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Pumps ranked for maintenance with their latest report's recommendations."""
    return reports.maintenance_priorities(_health(spark, source_dir, as_of), _reports(spark, source_dir), as_of, k)


# Search ------------------------------------------------------------------------------



def search_reports(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top k reports per search request by BM25."""
    index = search.materialized_index(search.build_search_index(_reports(spark, source_dir)))
    return search.search_reports(index, read_table(spark, source_dir, "report_queries"), k)


def search_reports_filtered(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top k reports per request by BM25 within the request's pump and incident."""
    index = search.materialized_index(search.build_search_index(_reports(spark, source_dir)))
    return search.search_reports(index, read_table(spark, source_dir, "report_queries"), k, filtered=True)


def semantic_search(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top k reports per request by cosine similarity of term-count vectors."""
    return search.semantic_search(_reports(spark, source_dir), read_table(spark, source_dir, "report_queries"), k)


def search_reports_by_meaning(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top k reports per request by likeness of meaning, within the request's pump and incident."""
    return meaning.search_by_meaning(_distinct_reports(spark, source_dir), read_table(spark, source_dir, "report_queries"), k)


def embed_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each report with a vector of its words, weighted by rarity."""
    return search.embed_reports(_reports(spark, source_dir))


def report_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of near-identical reports."""
    return search.report_near_duplicates(_distinct_reports(spark, source_dir))


# Approximate statistics and forecasting ----------------------------------------------


def vibration_percentiles_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate vibration percentiles per model."""
    t = read_fleet_tables(spark, source_dir)
    return sketches.vibration_percentiles_by_model(t.telemetry, t.assets)


def daily_reporting_pumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct reporting pumps per day."""
    return sketches.daily_reporting_pumps(read_fleet_tables(spark, source_dir).telemetry)


def failure_forecast_model(spark: SparkSession, source_dir: str, horizon_days: int = 14) -> DataFrame:
    """Each pump's modelled chance of an incident within the horizon, with the held-out AUC."""
    t = read_fleet_tables(spark, source_dir)
    result = forecast.failure_forecast(t.telemetry, t.assets, t.incidents, horizon_days)
    return result.predictions.withColumn("holdout_auc", F.lit(result.holdout_auc).cast("double"))


def sensor_forecast(spark: SparkSession, source_dir: str, origin: str = "2024-12-17", horizon: int = 14) -> DataFrame:
    """Forecast daily sensor values of each pump for the days after a date, beside what came."""
    return daily.sensor_forecast(read_fleet_tables(spark, source_dir).telemetry, origin, horizon)


# Loads, writes and incremental jobs --------------------------------------------------
# Each writes under a fresh folder of the shared checkpoint root unless a target is given.


def _target(spark: SparkSession, name: str, target: str | None) -> str:
    return target or new_run_folder(spark, name)


def load_fleet_tables(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the six sources into typed tables and report their row counts."""
    sources = {name: read_table(spark, source_dir, name) for _, name in loader.LOADED_TABLES}
    return loader.load_fleet_tables(spark, sources, _target(spark, "fleet_tables", target))


def load_constrained_tables(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the structured tables so that their keys and relationships hold; counts loaded and rejected rows."""
    return loader.load_constrained_tables(read_fleet_tables(spark, source_dir), _target(spark, "constrained_tables", target))


def failure_training_set(
    spark: SparkSession, source_dir: str, first_day="2024-02-01", last_day="2024-12-01", window: int = 30, horizon: int = 30, target: str | None = None
) -> DataFrame:
    """Write the table that failure models are trained on, and return it."""
    t = read_fleet_tables(spark, source_dir)
    rows = training.failure_training_set(t.assets, t.telemetry, t.incidents, t.faults, first_day, last_day, window, horizon)
    return files.write_table(rows, _target(spark, "failure_training_set", target))


def load_maintenance_reports(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the reports table from the landed report files."""
    return loader.load_maintenance_reports(read_table(spark, source_dir, "report_files"), _target(spark, "reports", target))


def list_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing of the landing area's report and export files."""
    return files.landing_listing(read_table(spark, source_dir, "report_files"), read_table(spark, source_dir, "fault_export_lines"))


def telemetry_daily_rollup(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the daily per-pump rollup partitioned by reading_date and return it."""
    rollup = health.telemetry_daily_rollup(read_fleet_tables(spark, source_dir).telemetry)
    return views.write_daily_rollup(rollup, _target(spark, "daily_rollup", target))


def publish_health_views(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Register tables and views by name and write the dated health snapshot."""
    t = read_fleet_tables(spark, source_dir)
    views.register_views(spark, t, read_table(spark, source_dir, "report_files"), as_of)
    return views.publish_health_snapshot(spark.table("PUMP_HEALTH_SUMMARY"), _target(spark, "health_snapshots", target), as_of)


def ingest_fault_exports(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Load landed export lines once each into typed fault rows (quarantine kept aside)."""
    store = _target(spark, "fault_exports", store)
    source, pattern = table_files(spark, source_dir, "fault_export_lines")
    fault_export_stream.ingest_fault_exports(spark, source, store, pattern=pattern)
    return fault_export_stream.read_typed_exports(spark, store).drop("file_modified")


def upsert_fault_history(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Merge the typed export rows into the stored fault history, newest version per id."""
    store = _target(spark, "fault_history_merge", store)
    source, pattern = table_files(spark, source_dir, "fault_export_lines")
    fault_export_stream.ingest_fault_exports(spark, source, f"{store}/exports", pattern=pattern)
    table = f"{store}/fault_history"
    fault_export_stream.update_fault_history_table(
        spark,
        table,
        read_table(spark, source_dir, "fault_history"),
        fault_export_stream.read_typed_exports(spark, f"{store}/exports"),
    )
    return fault_export_stream.read_fault_history(spark, table)


def stream_telemetry_ingest(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Ingest readings as a stream into a date-partitioned table without repeats."""
    store = _target(spark, "telemetry_ingest", store)
    source, pattern = table_files(spark, source_dir, "pump_telemetry")
    telemetry_ingest.ingest_telemetry_stream(spark, source, f"{store}/table", f"{store}/checkpoint", pattern=pattern)
    return telemetry_ingest.read_ingested(spark, f"{store}/table")


def stream_pump_health(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Maintain the health summary from streams of readings, incidents and faults."""
    store = _target(spark, "pump_health_stream", store)
    (telemetry, t), (incidents, i), (faults, f) = (
        table_files(spark, source_dir, table) for table in ("pump_telemetry", "incident_log", "fault_history")
    )
    patterns = {"telemetry": t, "incidents": i, "faults": f}
    pump_health.stream_pump_health(
        spark, telemetry, incidents, faults, read_table(spark, source_dir, "asset_master"), store, as_of, patterns
    )
    return pump_health.read_health(spark, store)


def stream_vibration_alerts(spark: SparkSession, source_dir: str, limit: float = 5.5, store: str | None = None) -> DataFrame:
    """Alerts for pump-hours whose average vibration exceeds the limit."""
    store = _target(spark, "vibration_alerts", store)
    source, pattern = table_files(spark, source_dir, "pump_telemetry")
    vibration_alerts.stream_vibration_alerts(spark, source, store, limit, pattern=pattern)
    return vibration_alerts.read_alerts(spark, store)


def build_report_search_index(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Write the keyword index (postings and documents) of all reports; returns the postings."""
    store = _target(spark, "search_index", store)
    index = search.build_search_index(_reports(spark, source_dir))
    index.postings.write.mode("overwrite").parquet(f"{store}/postings")
    index.documents.write.mode("overwrite").parquet(f"{store}/documents")
    return spark.read.parquet(f"{store}/postings").select("term", "file_name", "tf")


def refresh_report_search_index(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Add newly landed reports to the stored index; returns the stored postings."""
    store = _target(spark, "search_index_refresh", store)
    source, pattern = table_files(spark, source_dir, "report_files")
    search_index.refresh_report_search_index(spark, source, store, pattern=pattern)
    return search_index.read_index(spark, store).postings


def saved_query_results(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run each saved query over the registered views and count the rows of its result."""
    t = read_fleet_tables(spark, source_dir)
    views.register_views(spark, t, read_table(spark, source_dir, "report_files"), as_of)
    return views.saved_query_results(spark)
