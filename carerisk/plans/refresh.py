"""Entry jobs that write tables: the star load, the analysis refresh and the dashboard refresh.

Outputs are versioned folders under a root given by the caller.  A load
writes all of its tables into a new version folder and then points the
``_CURRENT`` file at it, so readers always see three tables of the same
load; a stopped load leaves only an unreferenced folder behind.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.functions.rules import HOSPITAL_RULES, READMISSION_RULES
from carerisk.plans import analyses, dashboard, load, payments
from carerisk.plans import model as tier_model
from carerisk.session import shared_dir
from carerisk.sources import files, snapshots
from carerisk.sources.api_pages import page_counts, unwrap_api_pages
from carerisk.sources.tables import GROUP_FIELDS, MEASURE_GROUPS

STAR_TABLES = ("dim_hospital", "fact_measure_summary", "fact_readmission_detail")
QUARANTINE = "quarantine"

# Typed columns of the star tables and of the quarantine.
STAR_SCHEMAS = {
    "dim_hospital": (
        "facility_id string, facility_name string, address string, citytown string, countyparish string, "
        "state string, zip_code string, telephone_number string, hospital_type string, hospital_ownership string, "
        "emergency_services boolean, hospital_overall_rating smallint, hospital_overall_rating_footnote string, "
        "meets_criteria_for_birthing_friendly_designation string, loaded_at timestamp_ntz"),
    "fact_measure_summary": (
        "facility_id string, measure_group string, facility_measure_count smallint, group_measure_count smallint, "
        "count_better smallint, count_no_different smallint, count_worse smallint, group_footnote string"),
    "fact_readmission_detail": (
        "facility_id string, measure_name string, state string, excess_readmission_ratio decimal(6,4), "
        "predicted_readmission_rate decimal(6,4), expected_readmission_rate decimal(6,4), "
        "number_of_discharges int, number_of_readmissions int, start_date date, end_date date, footnote string"),
    QUARANTINE: "table_name string, facility_id string, snapshot_stamp string, reason string, record string, raw_rows long",
}
PAYMENTS = "fact_payment_adjustment"
SCHEMAS = STAR_SCHEMAS | {
    PAYMENTS: ("facility_id string, fiscal_year smallint, payment_adjustment_factor decimal(6,4), "
               "base_operating_payments decimal(14,2), release_stamp string"),
}


def current_star_version(spark: SparkSession, star_root: str) -> str | None:
    """The folder of the last completed load under ``star_root``, if any."""
    version = files.read_text(spark, f"{star_root.rstrip('/')}/_CURRENT")
    return f"{star_root.rstrip('/')}/{version}" if version else None


def read_loaded(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the current load, with its typed columns in table order."""
    folder = current_star_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no completed load under {root}")
    columns = [c.strip().split(" ")[0] for c in re.split(r",(?![^()]*\))", SCHEMAS[name])]
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}").select(*columns)


def read_star(spark: SparkSession, star_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables of the current load."""
    return tuple(read_loaded(spark, star_root, name) for name in STAR_TABLES)


def _write(table: DataFrame, folder: str, name: str) -> None:
    """Write a table of a load; the summary by group, so that the analyses read only the readmission group's files."""
    writer = table.write.mode("overwrite")
    if name == "fact_measure_summary":
        writer = writer.partitionBy("measure_group")
    writer.parquet(f"{folder}/{name}")


def _new_version(star_root: str, loaded_at: _dt.datetime) -> tuple[str, str]:
    version = f"load_{loaded_at.strftime('%Y%m%dT%H%M%S%f')}_{uuid.uuid4().hex[:8]}"
    return version, f"{star_root.rstrip('/')}/{version}"


def create_tables(spark: SparkSession, star_root: str) -> str:
    """Create the star tables, empty and typed, when no load exists yet; return the current folder."""
    current = current_star_version(spark, star_root)
    if current is not None:
        return current
    folder = f"{star_root.rstrip('/')}/empty"
    for name, schema in STAR_SCHEMAS.items():
        _write(spark.createDataFrame([], schema), folder, name)
    files.write_text(spark, f"{star_root.rstrip('/')}/_CURRENT", "empty")
    return folder


def _replace_table(spark: SparkSession, root: str, name: str, table: DataFrame, quarantine: DataFrame,
                   loaded_at: _dt.datetime) -> DataFrame:
    """Write one table and its quarantine as a new version, switch to it and return the stored rows."""
    version, folder = _new_version(root, loaded_at)
    _write(table, folder, name)
    _write(quarantine, folder, QUARANTINE)
    files.write_text(spark, f"{root.rstrip('/')}/_CURRENT", version)
    return read_loaded(spark, root, name)


def load_dim_hospital(spark: SparkSession, hospital_info: DataFrame, root: str) -> DataFrame:
    """Replace the facility dimension under ``root``, with the quarantine of rejected facilities; return it."""
    shared_dir(spark)
    loaded_at = load.load_time()
    assessed = load.assess_hospitals(hospital_info).checkpoint()
    dim = load.typed_dim(assessed.filter(F.col("reject_reason").isNull()), loaded_at)
    return _replace_table(spark, root, "dim_hospital", dim, load.dim_quarantine(assessed), loaded_at)


def load_measure_summary(spark: SparkSession, hospital_info: DataFrame, root: str) -> DataFrame:
    """Replace the measure-group summary under ``root``, with the quarantine of rejected groups; return it."""
    shared_dir(spark)
    groups = load.assess_measure_groups(load.assess_hospitals(hospital_info)).checkpoint()
    summary = load.typed_summary(groups.filter(F.col("reject_reason").isNull()))
    return _replace_table(spark, root, "fact_measure_summary", summary, load.summary_quarantine(groups), load.load_time())


def load_readmission_detail(spark: SparkSession, hospital_info: DataFrame, readmission_records: DataFrame, root: str) -> DataFrame:
    """Replace the readmission fact under ``root``, with the quarantine of rejected rows; return it."""
    shared_dir(spark)
    assessed = load.assess_readmissions(readmission_records, load.load_dim_hospital(hospital_info)).checkpoint()
    detail = load.typed_detail(assessed.filter(F.col("reject_reason").isNull()))
    return _replace_table(spark, root, "fact_readmission_detail", detail, load.detail_quarantine(assessed), load.load_time())


def load_payment_adjustments(spark: SparkSession, supplement: DataFrame, dim: DataFrame, root: str) -> DataFrame:
    """Replace the payment fact under ``root``, with the quarantine of rejected rows; return it."""
    shared_dir(spark)
    assessed = payments.assess_payments(supplement, dim).checkpoint()
    return _replace_table(spark, root, PAYMENTS, payments.typed_payments(assessed), payments.payment_quarantine(assessed),
                          load.load_time())


def load_star_schema(spark: SparkSession, hospital_info: DataFrame, readmission_records: DataFrame,
                     star_root: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Build, validate and write the three star tables and the quarantine; return a manifest.

    Assessed rows are stored once in the shared folder, then split into tables
    and quarantine.  The dimension is written first and read back for the
    readmission fact's reference check.
    """
    shared_dir(spark)
    create_tables(spark, star_root)
    loaded_at = loaded_at or load.load_time()
    version, folder = _new_version(star_root, loaded_at)
    hospitals = load.assess_hospitals(hospital_info).checkpoint()
    _write(load.typed_dim(hospitals.filter(F.col("reject_reason").isNull()), loaded_at), folder, "dim_hospital")
    groups = load.assess_measure_groups(hospitals)
    _write(load.typed_summary(groups.filter(F.col("reject_reason").isNull())), folder, "fact_measure_summary")
    readm = load.assess_readmissions(readmission_records, spark.read.parquet(f"{folder}/dim_hospital")).checkpoint()
    _write(load.typed_detail(readm.filter(F.col("reject_reason").isNull())), folder, "fact_readmission_detail")
    _write(load.dim_quarantine(hospitals).unionByName(load.summary_quarantine(groups)).unionByName(load.detail_quarantine(readm)),
           folder, QUARANTINE)
    files.write_text(spark, f"{star_root.rstrip('/')}/_CURRENT", version)
    return star_manifest(spark, folder)


def star_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written per star table of one load folder, and raw rows quarantined (for the summary, reshaped ones)."""
    written = None
    for name in STAR_TABLES:
        part = spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written")
        written = part if written is None else written.unionByName(part)
    quarantined = spark.read.parquet(f"{folder}/{QUARANTINE}").groupBy("table_name").agg(
        F.sum("raw_rows").alias("rows_quarantined"))
    out = written.join(quarantined, "table_name", "left")
    return out.select("table_name", "rows_written",
                      F.coalesce("rows_quarantined", F.lit(0)).cast("long").alias("rows_quarantined"))


def refresh_all_analyses(spark: SparkSession, hospital_info: DataFrame, readmission_records: DataFrame,
                         root: str) -> DataFrame:
    """Load the star schema, run the nine analyses and write each to its own folder.

    Each result is written with ``overwrite`` from its ordered plan, so a
    rerun replaces partial output; the manifest counts the written rows.
    """
    star_root = f"{root.rstrip('/')}/star"
    load_star_schema(spark, hospital_info, readmission_records, star_root)
    dim, summary, detail = read_star(spark, star_root)
    manifest = None
    for name in analyses.ANALYSES:
        path = f"{root.rstrip('/')}/analyses/{name}"
        result = analyses.run_analysis(name, dim, summary, detail)  # already in report order
        result.write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("analysis"), "rows")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def _write_report(result: DataFrame, path: str) -> DataFrame:
    """Replace a report's folder and return the stored rows."""
    result.write.mode("overwrite").parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)


def refresh_financial_exposure(spark: SparkSession, hospital_info: DataFrame, readmission_records: DataFrame,
                               supplement: DataFrame, root: str) -> DataFrame:
    """Load the star tables and the payment fact, then write the penalty reports per facility, state and risk tier.

    Returns one row per report with its row count.  A rerun replaces partial outputs.
    """
    base = root.rstrip("/")
    load_star_schema(spark, hospital_info, readmission_records, f"{base}/star")
    dim, _, detail = read_star(spark, f"{base}/star")
    paid = load_payment_adjustments(spark, supplement, dim, f"{base}/{PAYMENTS}")
    exposure = _write_report(payments.facility_financial_exposure(paid, dim, analyses.risk_tiers_unordered(dim, detail)),
                             f"{base}/reports/facility_financial_exposure")
    reports = {"facility_financial_exposure": exposure}
    for report in (payments.state_financial_exposure, payments.tier_penalty_agreement):
        reports[report.__name__] = _write_report(report(exposure), f"{base}/reports/{report.__name__}")
    counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows") for name, rows in reports.items()]
    return reduce(DataFrame.unionByName, counts)


def dashboard_refresh(spark: SparkSession, hospital_info: DataFrame, readmission_records: DataFrame,
                      selections: DataFrame, root: str) -> DataFrame:
    """Export and reload the modeling dataset, train and evaluate once, and write every view.

    Views: facet options, per-selection KPIs and labels, the state map, facility lookups with the model's predicted
    tier and probabilities, and the holdout report.  Returns one row per
    view with its row count.
    """
    base = root.rstrip("/")
    dim, _, detail = load.star_from_raw(hospital_info, readmission_records)
    csv_path = f"{base}/modeling_dataset_csv"
    dashboard.write_modeling_csv(dashboard.build_modeling_dataset(dim, detail), csv_path)
    m = dashboard.read_modeling_csv(spark, csv_path)
    complete = dashboard.complete_modeling_rows(m)
    version = tier_model.dataset_version(complete)
    model_path = f"{base}/models/risk_tier_{version}"
    split = tier_model.stratified_holdout_split(complete)
    if files.exists(spark, f"{model_path}.saved"):
        fitted = tier_model.TierModel.load(model_path)
    else:
        fitted = tier_model.fit_risk_tier_model(tier_model.training_rows(complete, split),
                                                tier_model.balanced_class_weights(split))
        fitted.save(model_path)
        files.write_text(spark, f"{model_path}.saved", version)
    lookups = dashboard.facility_lookup(m, selections)
    lookup_rows = m.join(lookups.select("facility_id").distinct(), "facility_id")
    scored = tier_model.risk_tier_probabilities(fitted, dashboard.complete_modeling_rows(lookup_rows))
    views = {
        "facet_options": dashboard.facet_options(m),
        "selection_kpis": dashboard.selection_kpis(m, selections),
        "selection_kpi_labels": dashboard.kpi_labels(dashboard.selection_kpis(m, selections)),
        "state_high_risk_summary": dashboard.state_high_risk_summary(m),
        "facility_lookup": lookups,
        "lookup_probabilities": lookups.select("selection_id", "facility_id").join(scored, "facility_id"),
        "holdout_report": tier_model.classification_report(
            tier_model.score(fitted, tier_model.test_rows(complete, split))),
    }
    manifest = None
    for name, df in views.items():
        path = f"{base}/views/{name}"
        df.write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


#: The columns that each raw table takes from the records of its registered dataset.
DOWNLOADED = {
    "hospital_general_info": [r.name for r in HOSPITAL_RULES] + [f"{g}_{f}" for g in MEASURE_GROUPS for f in GROUP_FIELDS],
    "hrrp_readmissions": ["facility_name"] + [r.name for r in READMISSION_RULES],
}


def downloaded_rows(registry: DataFrame, records: DataFrame, dataset_name: str) -> DataFrame:
    """A raw table from unwrapped records: one column per expected key, NULL where a record lacks it."""
    ids = registry.filter(F.col("dataset_name") == dataset_name).select("dataset_id")
    return records.join(ids, "dataset_id", "left_semi").select(
        F.col("run_stamp").alias("snapshot_stamp"), F.lit(None).cast("timestamp").alias("received_at"),
        *[F.try_element_at("record", F.lit(c)).alias(c) for c in DOWNLOADED[dataset_name]])


def refresh_from_download(spark: SparkSession, registry: DataFrame, pages: DataFrame, out_root: str) -> DataFrame:
    """From captured pages to the dashboard: snapshots, star tables, and the exported modeling dataset.

    Everything is written under ``out_root``; the modeling dataset is returned.
    Only complete runs count, so a facility is taken from the latest of them.
    """
    base = out_root.rstrip("/")
    shared_dir(spark)
    counts = page_counts(pages)
    records = unwrap_api_pages(pages, counts).checkpoint()
    snapshots.ingest_snapshots(spark, registry, pages, f"{base}/snapshots", counts, records)
    info, readm = (downloaded_rows(registry, records, name).checkpoint() for name in DOWNLOADED)
    load_star_schema(spark, info, readm, f"{base}/star")
    dim, _, detail = read_star(spark, f"{base}/star")
    dataset = dashboard.build_modeling_dataset(dim, detail)
    dashboard.write_modeling_csv(dataset, f"{base}/modeling_dataset")
    return dataset
