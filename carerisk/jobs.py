"""Ready-to-run jobs over a folder of raw tables.

Every function here takes a ``SparkSession`` and the folder that holds the
raw Parquet tables (``hospital_info.parquet``, ``readmission_records.parquet``,
``api_pages.parquet``, ``dataset_registry.parquet``,
``dashboard_selections.parquet``, ``payment_adjustments.parquet``) and returns a lazy DataFrame.  The star
tables are derived from the raw tables inside the same plan, so every job
reads whole tables and its work grows with them.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.plans import analyses, dashboard, forecast, history, load, model, payments, quality, refresh, reports
from carerisk.session import shared_dir
from carerisk.streaming import arrivals, pages, upsert
from carerisk.sources import api_pages, buckets, files, snapshots
from carerisk.sources.tables import (
    API_PAGES, DASHBOARD_SELECTIONS, DATASET_REGISTRY, HOSPITAL_INFO, PAYMENT_ADJUSTMENTS, READMISSION_RECORDS, read_table,
)


def raw_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(hospital_info, readmission_records)``."""
    return read_table(spark, root, HOSPITAL_INFO), read_table(spark, root, READMISSION_RECORDS)


def star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(dim_hospital, fact_measure_summary, fact_readmission_detail)`` from raw tables."""
    return load.star_from_raw(*raw_tables(spark, root))


# --- loads ------------------------------------------------------------------

def load_dim_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Replace the facility dimension in the shared folder and return it."""
    return refresh.load_dim_hospital(spark, read_table(spark, root, HOSPITAL_INFO), shared_dir(spark, "warehouse", "dim_hospital"))


def load_measure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replace the measure-group summary in the shared folder and return it."""
    return refresh.load_measure_summary(spark, read_table(spark, root, HOSPITAL_INFO),
                                        shared_dir(spark, "warehouse", "fact_measure_summary"))


def load_readmission_detail(spark: SparkSession, root: str) -> DataFrame:
    """Replace the readmission fact in the shared folder and return it."""
    return refresh.load_readmission_detail(spark, *raw_tables(spark, root), shared_dir(spark, "warehouse", "fact_readmission_detail"))


def load_payment_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Replace the payment fact in the shared folder and return it."""
    return refresh.load_payment_adjustments(
        spark, read_table(spark, root, PAYMENT_ADJUSTMENTS), load.load_dim_hospital(read_table(spark, root, HOSPITAL_INFO), load.load_time()),
        shared_dir(spark, "warehouse", "fact_payment_adjustment"))


# --- the nine analyses --------------------------------------------------------

def worse_by_state(spark: SparkSession, root: str) -> DataFrame:
    dim, summary, _ = star(spark, root)
    return analyses.worse_by_state(dim, summary)


def performance_by_ownership(spark: SparkSession, root: str) -> DataFrame:
    dim, summary, _ = star(spark, root)
    return analyses.performance_by_ownership(dim, summary)


def performance_by_rating(spark: SparkSession, root: str) -> DataFrame:
    dim, summary, _ = star(spark, root)
    return analyses.performance_by_rating(dim, summary)


def watch_list(spark: SparkSession, root: str) -> DataFrame:
    dim, summary, _ = star(spark, root)
    return analyses.watch_list(dim, summary)


def missing_readmission_data(spark: SparkSession, root: str) -> DataFrame:
    dim, summary, _ = star(spark, root)
    return analyses.missing_readmission_data(dim, summary)


def highest_risk_facilities(spark: SparkSession, root: str) -> DataFrame:
    dim, _, detail = star(spark, root)
    return analyses.highest_risk_facilities(dim, detail)


def risk_by_condition(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return analyses.risk_by_condition(detail)


def state_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return analyses.state_risk_exposure(detail)


def risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    dim, _, detail = star(spark, root)
    return analyses.risk_tiers(dim, detail)


# --- further reports over the star schema -------------------------------------

def duplicate_facility_names(spark: SparkSession, root: str) -> DataFrame:
    dim, _, _ = star(spark, root)
    return reports.duplicate_facility_names(dim)


def state_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    dim, _, detail = star(spark, root)
    return reports.state_mismatch_report(dim, detail)


def measure_group_coverage(spark: SparkSession, root: str) -> DataFrame:
    dim, summary, _ = star(spark, root)
    return reports.measure_group_coverage(dim, summary)


def summary_detail_agreement(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_detail_agreement(*star(spark, root))


def condition_ratio_histogram(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return reports.condition_ratio_histogram(detail)


def watch_list_risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    return reports.watch_list_risk_tiers(*star(spark, root))


def readmission_volume_by_condition(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return reports.readmission_volume_by_condition(detail)


def national_kpis(spark: SparkSession, root: str) -> DataFrame:
    dim, _, detail = star(spark, root)
    return reports.national_kpis(dim, detail)


def state_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_scorecard(*star(spark, root))


def facility_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.facility_profile(*star(spark, root))


def condition_by_state_matrix(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return reports.condition_by_state_matrix(detail)


def period_ratio_change(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return reports.period_ratio_change(detail)


def ratio_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return reports.ratio_consistency_check(detail)


def weighted_ratio_by_state(spark: SparkSession, root: str) -> DataFrame:
    dim, _, detail = star(spark, root)
    return reports.weighted_ratio_by_state(dim, detail)


def rating_ratio_correlation(spark: SparkSession, root: str) -> DataFrame:
    dim, _, detail = star(spark, root)
    return reports.rating_ratio_correlation(dim, detail)


def facility_excess_readmissions(spark: SparkSession, root: str) -> DataFrame:
    """Readmissions beyond the expected number per facility, to size the capacity at stake."""
    dim, _, detail = star(spark, root)
    return reports.facility_excess_readmissions(dim, detail)


def facility_tier_history(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's risk tier in every readmission snapshot."""
    info, readm = raw_tables(spark, root)
    return history.facility_tier_history(readm, load.load_dim_hospital(info, load.load_time()))


def facility_tier_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether each facility's risk tier rose or fell from one snapshot to the next."""
    info, _ = raw_tables(spark, root)
    return history.facility_tier_trend(facility_tier_history(spark, root), load.load_dim_hospital(info, load.load_time()))


def facility_rank_in_state(spark: SparkSession, root: str) -> DataFrame:
    dim, _, detail = star(spark, root)
    return reports.facility_rank_in_state(dim, detail)


def approx_distinct_facilities_by_state(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return reports.approx_distinct_facilities_by_state(detail)


def approx_ratio_quantiles_by_condition(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return reports.approx_ratio_quantiles_by_condition(detail)


def ratio_median_by_state(spark: SparkSession, root: str) -> DataFrame:
    _, _, detail = star(spark, root)
    return reports.ratio_median_by_state(detail)


# --- what the readmission penalty costs -----------------------------------------

def facility_financial_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Payments that each facility loses to the penalty per fiscal year, beside its risk tier."""
    dim, _, detail = star(spark, root)
    paid = payments.typed_payments(payments.assess_payments(read_table(spark, root, PAYMENT_ADJUSTMENTS), dim))
    return payments.facility_financial_exposure(paid, dim, analyses.risk_tiers_unordered(dim, detail))


def state_financial_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Payments lost to the penalty per fiscal year and state."""
    return payments.state_financial_exposure(facility_financial_exposure(spark, root))


def tier_penalty_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often and how strongly the facilities of each risk tier were really penalised."""
    return payments.tier_penalty_agreement(facility_financial_exposure(spark, root))


# --- modeling dataset and dashboard -------------------------------------------

def modeling_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The one-row-per-facility modeling dataset (lazy plan)."""
    dim, _, detail = star(spark, root)
    return dashboard.build_modeling_dataset(dim, detail)


def build_modeling_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Derive the modeling dataset once, export it as headered CSV for the dashboard and return the stored rows."""
    shared_dir(spark)
    dataset = modeling_dataset(spark, root).checkpoint()
    dashboard.write_modeling_csv(dataset, shared_dir(spark, "exports", f"modeling_dataset_{_input_tag(root)}"))
    return dataset


def read_modeling_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the modeling dataset to the shared folder and read it back typed."""
    path = shared_dir(spark, "exports", f"modeling_dataset_{uuid.uuid4().hex}")
    dashboard.write_modeling_csv(modeling_dataset(spark, root), path)
    return dashboard.read_modeling_csv(spark, path)


def selections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DASHBOARD_SELECTIONS)


# The selection a dashboard opens with when a report is asked for without one.
DEFAULT_STATES = ("TX", "CA")
DEFAULT_OWNERSHIPS: tuple[str, ...] = ()
DEFAULT_TIERS = ("High", "Medium")


def facet_options(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.facet_options(modeling_dataset(spark, root))


def apply_facets(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.apply_facets(modeling_dataset(spark, root), DEFAULT_STATES, DEFAULT_OWNERSHIPS,
                                  DEFAULT_TIERS)


def selection_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.selection_kpis(modeling_dataset(spark, root), selections(spark, root))


def selection_kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.kpi_labels(selection_kpis(spark, root))


def state_high_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.state_high_risk_summary(modeling_dataset(spark, root))


def facility_table(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.facility_table(apply_facets(spark, root))


def facility_lookup(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.facility_lookup(modeling_dataset(spark, root), selections(spark, root))


def complete_modeling_rows(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.complete_modeling_rows(modeling_dataset(spark, root))


def risk_tier_rollup(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.risk_tier_rollup(modeling_dataset(spark, root))


def ownership_tier_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.ownership_tier_crosstab(modeling_dataset(spark, root))


def rating_tier_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.rating_tier_crosstab(modeling_dataset(spark, root))


# --- raw data quality -----------------------------------------------------------

def raw_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_duplicate_report(*raw_tables(spark, root))


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_column_profile(*raw_tables(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(*raw_tables(spark, root))


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_coverage(*raw_tables(spark, root))


def facility_presence_spans(spark: SparkSession, root: str) -> DataFrame:
    return quality.facility_presence_spans(*raw_tables(spark, root))


def type_length_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.type_length_violations(*raw_tables(spark, root))


def null_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_key_violations(*raw_tables(spark, root))


def duplicate_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_violations(*raw_tables(spark, root))


def orphan_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    info, readm = raw_tables(spark, root)
    return quality.orphan_detail_rows(readm, info, load.load_dim_hospital(info))


# --- facility history -------------------------------------------------------------

def dim_hospital_history(spark: SparkSession, root: str) -> DataFrame:
    """The facility history table kept under the shared folder, rebuilt only where records changed."""
    return history.refresh_history(spark, read_table(spark, root, HOSPITAL_INFO),
                                   _stream_work(spark, "dim_hospital_history", root, HOSPITAL_INFO, restart=False))


def snapshot_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_rating_changes(read_table(spark, root, HOSPITAL_INFO))


# --- captured API pages -------------------------------------------------------------

def unwrap_api_pages(spark: SparkSession, root: str) -> DataFrame:
    return api_pages.unwrap_api_pages(read_table(spark, root, API_PAGES))


def page_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return api_pages.page_fetch_outcomes(read_table(spark, root, API_PAGES))


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    return api_pages.flatten_records(unwrap_api_pages(spark, root))


def snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Save JSON and CSV snapshots of every complete dataset run under the shared folder."""
    out = shared_dir(spark, "snapshots", _input_tag(root))
    return snapshots.ingest_snapshots(spark, read_table(spark, root, DATASET_REGISTRY),
                                      read_table(spark, root, API_PAGES), out)


# --- risk-tier model -----------------------------------------------------------------

def _complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete modeling rows, checkpointed: the model stages reuse them many times."""
    shared_dir(spark)
    return dashboard.complete_modeling_rows(modeling_dataset(spark, root)).checkpoint()


def stratified_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return model.stratified_holdout_split(_complete_rows(spark, root))


def one_hot_features(spark: SparkSession, root: str) -> DataFrame:
    rows = _complete_rows(spark, root)
    return model.one_hot_features(rows, rows)


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    return model.balanced_class_weights(stratified_holdout_split(spark, root).checkpoint())


def _fitted(spark: SparkSession, root: str):
    rows = _complete_rows(spark, root)
    split = model.stratified_holdout_split(rows).checkpoint()
    weights = model.balanced_class_weights(split)
    fitted = model.fit_risk_tier_model(model.training_rows(rows, split), weights)
    return rows, split, fitted


def fit_risk_tier_model(spark: SparkSession, root: str) -> DataFrame:
    _, _, fitted = _fitted(spark, root)
    fitted.save(shared_dir(spark, "models", f"risk_tier_{uuid.uuid4().hex}"))
    return model.coefficients(spark, fitted)


def predict_risk_tier(spark: SparkSession, root: str) -> DataFrame:
    rows, split, fitted = _fitted(spark, root)
    return model.predict_risk_tier(fitted, rows, split)


def risk_tier_probabilities(spark: SparkSession, root: str) -> DataFrame:
    rows, _, fitted = _fitted(spark, root)
    return model.risk_tier_probabilities(fitted, rows)


def holdout_classification_report(spark: SparkSession, root: str) -> DataFrame:
    rows, split, fitted = _fitted(spark, root)
    test = model.test_rows(rows, split)
    return model.classification_report(model.score(fitted, test))


def train_and_evaluate_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Split, encode, weight, fit, evaluate and save the classifier; return the holdout report.

    The model and report are stored under the shared folder, named by a
    content hash of the modeling rows, so a rerun on the same data reuses
    the saved model instead of training again.
    """
    rows = _complete_rows(spark, root)
    version = model.dataset_version(rows)
    model_path = shared_dir(spark, "models", f"risk_tier_{version}")
    report_path = shared_dir(spark, "reports", f"holdout_{version}")
    split = model.stratified_holdout_split(rows).checkpoint()
    if files.exists(spark, f"{model_path}.saved"):
        fitted = model.TierModel.load(model_path)
    else:
        fitted = model.fit_risk_tier_model(model.training_rows(rows, split), model.balanced_class_weights(split))
        fitted.save(model_path)
        files.write_text(spark, f"{model_path}.saved", version)
    report = model.classification_report(model.score(fitted, model.test_rows(rows, split)))
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


# --- forecast of the next tier ---------------------------------------------------------

def build_forecast_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's characteristics and results as of every snapshot, beside its tier in the next one."""
    info, readm = raw_tables(spark, root)
    results = history.snapshot_results(readm, load.load_dim_hospital(info, load.load_time()))
    return forecast.build_forecast_dataset(results, history.dim_hospital_history(info))


def forecast_risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Learn from past snapshots which tier comes next, save model and test report, and forecast the tiers to come."""
    out = shared_dir(spark, "forecasts", uuid.uuid4().hex)
    rows = forecast.with_roles(build_forecast_dataset(spark, root).checkpoint())
    fitted = forecast.fit_forecast(rows)
    fitted.save(f"{out}/model")
    tiers = forecast.forecast_tiers(fitted, rows)
    tiers.write.parquet(f"{out}/forecasts")
    stored = spark.read.parquet(f"{out}/forecasts")
    model.classification_report(stored.where("role = 'test'"), "next_tier", "forecast_tier").write.parquet(f"{out}/report")
    return stored


# --- entry jobs that write tables -----------------------------------------------------

def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Load the star tables into the shared folder; one manifest row per table."""
    info, readm = raw_tables(spark, root)
    return refresh.load_star_schema(spark, info, readm, shared_dir(spark, "warehouse", "star"))


def refresh_all_analyses(spark: SparkSession, root: str) -> DataFrame:
    """Load, run the nine analyses and write each under the shared folder; return the manifest."""
    info, readm = raw_tables(spark, root)
    return refresh.refresh_all_analyses(spark, info, readm, shared_dir(spark, "warehouse"))


def refresh_financial_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Load the star tables and the payment supplement, then write the penalty reports; one row per report."""
    return refresh.refresh_financial_exposure(spark, *raw_tables(spark, root), read_table(spark, root, PAYMENT_ADJUSTMENTS),
                                              shared_dir(spark, "exposure", _input_tag(root)))


def refresh_from_download(spark: SparkSession, root: str) -> DataFrame:
    """Turn the captured download into snapshots, star tables and the modeling dataset behind the dashboard."""
    return refresh.refresh_from_download(spark, read_table(spark, root, DATASET_REGISTRY), read_table(spark, root, API_PAGES),
                                         shared_dir(spark, "download", _input_tag(root)))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every dashboard view for the saved selections; return one row per view."""
    info, readm = raw_tables(spark, root)
    return refresh.dashboard_refresh(spark, info, readm, selections(spark, root),
                                     shared_dir(spark, "dashboard"))


# --- streaming ---------------------------------------------------------------------------

#: Raised when the tables that streaming jobs keep get other columns.
STREAM_LAYOUT = 1


def _input_tag(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]


def _stream_work(spark: SparkSession, name: str, root: str, *tables: str, restart: bool = True) -> str:
    """A job's work folder (checkpoints, state, outputs) for one input folder.

    A rerun over the same folder resumes from its checkpoints, also in a new
    application.  When a file that was seen before has changed or gone, the
    job starts over in a new work folder, because file streams tell files by
    name only; jobs that compare the rows themselves pass ``restart=False``.
    Tables of another layout than :data:`STREAM_LAYOUT` are started over likewise.
    The size of the files at the start decides how many buckets the job's tables have.
    """
    base = shared_dir(spark, "stream-tables", f"{name}_{_input_tag(root)}")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{root.rstrip('/')}/{t}*.parquet" for t in tables]).select("path", "length", "modificationTime").collect()
    now = {r.path: f"{r.length} {r.modificationTime}" for r in listed}
    known = json.loads(files.read_text(spark, f"{base}/_INPUT") or '{"run": 0, "files": {}}')
    outdated = known["files"] and known.get("layout") != STREAM_LAYOUT
    if restart and (outdated or any(now.get(path) != state for path, state in known["files"].items())):
        known["run"] += 1
    files.write_text(spark, f"{base}/_INPUT", json.dumps({"run": known["run"], "layout": STREAM_LAYOUT, "files": now}))
    work = f"{base}/{known['run']}"
    buckets.bucket_count(spark, work, sum(r.length for r in listed))
    return work


def stream_dim_hospital_upsert(spark: SparkSession, root: str) -> DataFrame:
    work = _stream_work(spark, "dim_hospital", root, HOSPITAL_INFO)
    upsert.stream_hospital_state(
        spark, root, f"{work}/state/hospital_info", work,
        on_batch=lambda _, touched: upsert.refresh_dim_buckets(spark, work, touched))
    return upsert.read_dim(spark, work)


def stream_readmission_upsert(spark: SparkSession, root: str) -> DataFrame:
    work = _stream_work(spark, "readmission_detail", root, HOSPITAL_INFO, READMISSION_RECORDS)
    upsert.stream_hospital_state(
        spark, root, f"{work}/state/hospital_info", work,
        on_batch=lambda _, touched: upsert.refresh_fact_buckets(spark, work, touched))
    upsert.stream_readmission_state(
        spark, root, f"{work}/state/readmission_records", work,
        on_batch=lambda _, touched: upsert.refresh_fact_buckets(spark, work, touched))
    return upsert.read_fact(spark, work)


def stream_risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    work = _stream_work(spark, "risk_tiers", root, HOSPITAL_INFO, READMISSION_RECORDS)
    upsert.stream_hospital_state(
        spark, root, f"{work}/state/hospital_info", work,
        on_batch=lambda _, touched: upsert.refresh_tier_buckets(spark, work, touched))
    upsert.stream_readmission_state(
        spark, root, f"{work}/state/readmission_records", work,
        on_batch=lambda _, touched: upsert.refresh_tier_buckets(spark, work, touched))
    return upsert.read_tiers(spark, work)


def stream_state_exposure(spark: SparkSession, root: str) -> DataFrame:
    work = _stream_work(spark, "state_exposure", root, HOSPITAL_INFO, READMISSION_RECORDS)
    upsert.stream_hospital_state(
        spark, root, f"{work}/state/hospital_info", work,
        on_batch=lambda _, touched: upsert.refresh_exposure(spark, work, touched))
    upsert.stream_readmission_state(
        spark, root, f"{work}/state/readmission_records", work,
        on_batch=lambda _, touched: upsert.refresh_exposure(spark, work, touched))
    return upsert.read_exposure(spark, work)


def stream_hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.stream_hourly_arrivals(spark, root, _stream_work(spark, "hourly_arrivals", root, READMISSION_RECORDS))


def stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    return pages.stream_page_ingest(spark, root, _stream_work(spark, "page_ingest", root, API_PAGES))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Why raw rows are not loaded: rejected rows and facilities per star table and reason."""
    info, readm = raw_tables(spark, root)
    return quality.quarantine_summary(load.build_star(info, readm).quarantine)


def facility_name_choices(spark: SparkSession, root: str, states=("TX", "CA"), ownerships=(), tiers=("High", "Medium")) -> DataFrame:
    """The sorted facility names that the look-up offers within one selection."""
    return dashboard.facility_name_choices(modeling_dataset(spark, root), states, ownerships, tiers)
