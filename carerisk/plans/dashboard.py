"""The data behind the readmission-risk dashboard.

Everything starts from the modeling dataset: one row per facility with its
attributes, discharge volume, condition counts and risk tier.  The dashboard
views are lazy plans over it; saved selections (state, ownership and tier
lists, plus an optional facility name) are applied to every selection at
once with equi-joins, never by looping over selections on the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerisk.functions.numeric import percent
from carerisk.plans.analyses import facility_condition_counts, tier

MODEL_COLUMNS = (
    "facility_id", "facility_name", "state", "hospital_ownership", "hospital_type",
    "emergency_services", "hospital_overall_rating", "total_discharges", "conditions_reported",
    "conditions_over_expected", "risk_tier",
)
EM_DASH = "—"  # shown instead of a share when a selection has no rows
CSV_NULL_MARKERS = ("NA", "N/A", "NULL", "None", "nan")  # cells read back as NULL

# The facet columns a selection filters on, with the selection field holding its list.
FACETS = (("state", "states"), ("hospital_ownership", "ownerships"), ("risk_tier", "tiers"))


def build_modeling_dataset(dim: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per facility present in both the dimension and the readmission fact."""
    counts = facility_condition_counts(detail)
    return counts.join(dim, "facility_id").select(
        "facility_id", "facility_name", "state", "hospital_ownership", "hospital_type",
        "emergency_services", "hospital_overall_rating", "total_discharges", "conditions_reported",
        "conditions_over_expected", tier(F.col("conditions_over_expected")).alias("risk_tier"))


# --------------------------------------------------------------------------
# CSV export and import
# --------------------------------------------------------------------------

_CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_modeling_csv(model: DataFrame, path: str) -> None:
    """Write the modeling dataset as headered CSV part files (NULL as an empty cell)."""
    model.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def _csv_null(c: Column) -> Column:
    return F.when(c.isin(*CSV_NULL_MARKERS) | (c == ""), F.lit(None).cast("string")).otherwise(c)


def read_modeling_csv(spark, path: str) -> DataFrame:
    """Read a modeling-dataset CSV back with its intended types.

    Every cell is read as text first, so ids keep their leading zeros; empty
    cells and the usual null markers become NULL; integers are parsed
    through a decimal so ``12.0`` is still 12.  A missing path raises.
    """
    raw = (spark.read.options(header="true", escape='"', quote='"', multiLine="true",
                              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
           .schema(", ".join(f"`{c}` string" for c in MODEL_COLUMNS)).csv(path))
    t = {c: _csv_null(F.col(c)) for c in MODEL_COLUMNS}

    def whole(c: str, type_name: str) -> Column:
        return t[c].try_cast("decimal(38,0)").cast(type_name)

    lower_em = F.lower(t["emergency_services"])
    return raw.select(
        t["facility_id"].alias("facility_id"), t["facility_name"].alias("facility_name"),
        t["state"].alias("state"), t["hospital_ownership"].alias("hospital_ownership"),
        t["hospital_type"].alias("hospital_type"),
        F.when(lower_em == "true", F.lit(True)).when(lower_em == "false", F.lit(False)).alias("emergency_services"),
        whole("hospital_overall_rating", "smallint").alias("hospital_overall_rating"),
        whole("total_discharges", "bigint").alias("total_discharges"),
        whole("conditions_reported", "bigint").alias("conditions_reported"),
        whole("conditions_over_expected", "bigint").alias("conditions_over_expected"),
        t["risk_tier"].alias("risk_tier"))


# --------------------------------------------------------------------------
# Facets and filters
# --------------------------------------------------------------------------

def facet_options(model: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL choices of the state and ownership filters (one pass)."""
    pairs = model.selectExpr(
        "inline(array(named_struct('facet', 'state', 'value', state), "
        "named_struct('facet', 'hospital_ownership', 'value', hospital_ownership)))")
    return pairs.filter(F.col("value").isNotNull()).distinct().orderBy("facet", "value")


def apply_facets(model: DataFrame, states=(), ownerships=(), tiers=()) -> DataFrame:
    """Rows matching every non-empty selection list; an empty list applies no filter, NULL matches nothing."""
    out = model
    for column, values in (("state", states), ("hospital_ownership", ownerships), ("risk_tier", tiers)):
        if values:
            out = out.filter(F.col(column).isin(*sorted({v for v in values if v is not None})))
    return out


def facility_name_choices(model: DataFrame, states=(), ownerships=(), tiers=()) -> DataFrame:
    """The distinct facility names within one selection, sorted."""
    names = apply_facets(model, states, ownerships, tiers).select("facility_name")
    return names.filter(F.col("facility_name").isNotNull()).distinct().orderBy("facility_name")


def _selection_keys(selections: DataFrame) -> DataFrame:
    """Each selection exploded into its match keys, one per combination of list entries.

    For each facet a key is ``(any, value)``: ``any`` is true when the
    selection's list is empty (matches every row, NULL included).
    """
    out = selections
    for column, field in FACETS:
        values = F.array_distinct(F.filter(F.col(field), lambda v: v.isNotNull()))
        keys = F.when(F.size(F.col(field)) == 0,
                      F.array(F.struct(F.lit(True).alias("any"), F.lit(None).cast("string").alias("value"))))
        keys = keys.otherwise(F.transform(values, lambda v: F.struct(F.lit(False).alias("any"), v.alias("value"))))
        out = out.withColumn(f"_k_{column}", F.explode(keys))
    return out.select("selection_id", *[F.col(f"_k_{c}.any").alias(f"{c}_any") for c, _ in FACETS],
                      *[F.col(f"_k_{c}.value").alias(f"{c}_key") for c, _ in FACETS])


def _with_match_keys(groups: DataFrame) -> DataFrame:
    """Each row repeated once per facet pattern (each facet: its own value, or any).

    Built as one ``inline`` of an array of the 2^3 patterns, so the rows are
    produced in a single pass.
    """
    patterns = []
    for flags in itertools.product((False, True), repeat=len(FACETS)):
        fields = []
        for (column, _), is_any in zip(FACETS, flags):
            fields.append(f"'{column}_any', {str(is_any).lower()}")
            fields.append(f"'{column}_key', " + ("CAST(NULL AS STRING)" if is_any else f"`{column}`"))
        patterns.append("named_struct(" + ", ".join(fields) + ")")
    return groups.selectExpr("*", f"inline(array({', '.join(patterns)}))")


def _match_selections(selections: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (selection, group) where the group's facet values pass the selection's lists."""
    keys = _selection_keys(selections)
    on = [c for column, _ in FACETS for c in (f"{column}_any", f"{column}_key")]
    cond = None
    for column, _ in FACETS:
        term = (keys[f"{column}_any"] == _g(groups, column, "any")) & keys[f"{column}_key"].eqNullSafe(
            _g(groups, column, "key"))
        cond = term if cond is None else cond & term
    return keys.join(groups, cond).drop(*[keys[c] for c in on])


def _g(groups: DataFrame, column: str, part: str) -> Column:
    return groups[f"{column}_{part}"]


def selection_kpis(model: DataFrame, selections: DataFrame) -> DataFrame:
    """Headline figures of every saved selection.

    The modeling rows are first reduced to counts per (state, ownership,
    tier) -- a set bounded by the number of distinct facet values, not by
    the rows -- and every selection is matched to those groups with one
    equi-join.
    """
    groups = model.groupBy(*[c for c, _ in FACETS]).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("risk_tier") == "High").alias("high"))
    matched = _match_selections(selections, _with_match_keys(groups))
    per_selection = matched.groupBy("selection_id").agg(
        F.sum("rows").alias("hospitals_shown"), F.sum("high").alias("high_risk"),
        F.count_distinct("state").alias("states_covered"))
    out = selections.select("selection_id").join(per_selection, "selection_id", "left")
    shown = F.coalesce(F.col("hospitals_shown"), F.lit(0)).cast("long")
    high = F.coalesce(F.col("high_risk"), F.lit(0)).cast("long")
    return out.select(
        "selection_id", shown.alias("hospitals_shown"), high.alias("high_risk"),
        percent(high, shown).alias("pct_high_risk"),
        F.coalesce(F.col("states_covered"), F.lit(0)).cast("long").alias("states_covered"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display labels of selection KPIs: thousands separators, one-decimal share or a dash."""
    pct = F.concat(F.format_number(F.col("pct_high_risk"), 1), F.lit("%"))
    return kpis.select(
        "selection_id",
        F.format_number(F.col("hospitals_shown"), 0).alias("shown_label"),
        F.format_number(F.col("high_risk"), 0).alias("high_label"),
        F.when(F.col("hospitals_shown") > 0, pct).otherwise(F.lit(EM_DASH)).alias("pct_label"),
        F.col("states_covered").cast("string").alias("states_label"))


def state_high_risk_summary(model: DataFrame) -> DataFrame:
    """Per state over all modeling rows: facilities and the share at high risk."""
    agg = model.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count("facility_id").alias("total_hospitals"),
        F.count_if(F.col("risk_tier") == "High").alias("high_risk_hospitals"))
    return (agg.select("state", "total_hospitals", "high_risk_hospitals",
                       percent(F.col("high_risk_hospitals"), F.col("total_hospitals")).alias("pct_high_risk"))
            .orderBy("state"))


def facility_table(filtered: DataFrame) -> DataFrame:
    """The facility table of a selection, most conditions over expected first."""
    return (filtered.orderBy(F.col("conditions_over_expected").desc_nulls_last(), F.col("facility_id").asc())
            .select("facility_name", "state", "hospital_ownership", "hospital_type", "hospital_overall_rating",
                    "conditions_reported", "conditions_over_expected", "risk_tier"))


def facility_lookup(model: DataFrame, selections: DataFrame) -> DataFrame:
    """For each selection naming a facility, the first matching facility within the selection.

    Modeling rows are reduced to the lowest-id row per (name, state,
    ownership, tier) before the selections are joined on the name, so a name
    shared by many facilities adds at most one candidate per facet group, and
    the modeling rows are read once.
    """
    shown = ["facility_id", "facility_name", "state", "hospital_ownership", "hospital_type",
             "hospital_overall_rating", "conditions_reported", "conditions_over_expected"]
    named = selections.filter(F.col("facility_name").isNotNull())
    first_rows = model.filter(F.col("facility_name").isNotNull()).groupBy(
        "facility_name", *[c for c, _ in FACETS]).agg(
        F.min_by(F.struct(*shown), F.col("facility_id")).alias("_row"))
    keyed = _with_match_keys(first_rows).withColumnRenamed("facility_name", "_name")
    keys = _selection_keys(named).join(named.select("selection_id", "facility_name"), "selection_id")
    cond = keys["facility_name"] == keyed["_name"]
    for column, _ in FACETS:
        cond = cond & (keys[f"{column}_any"] == keyed[f"{column}_any"]) & keys[f"{column}_key"].eqNullSafe(
            keyed[f"{column}_key"])
    matched = keys.join(keyed, cond).select(keys["selection_id"], keyed["_row"])
    first = matched.groupBy("selection_id").agg(F.min_by("_row", F.col("_row.facility_id")).alias("_row"))
    return first.select("selection_id", *[F.col(f"_row.{c}").alias(c) for c in shown])


def complete_modeling_rows(model: DataFrame) -> DataFrame:
    """Rows with all six classifier features and the label present."""
    needed = ["hospital_ownership", "hospital_type", "emergency_services", "hospital_overall_rating",
              "total_discharges", "conditions_reported", "risk_tier"]
    return model.dropna(subset=needed).select("facility_id", *needed)


def risk_tier_rollup(model: DataFrame) -> DataFrame:
    """Tier counts by state and ownership, with state subtotals and a grand total."""
    agg = model.rollup("state", "hospital_ownership").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("facilities"),
        F.count_if(F.col("risk_tier") == "High").alias("high_risk"),
        F.count_if(F.col("risk_tier") == "Medium").alias("medium_risk"),
        F.count_if(F.col("risk_tier") == "Low").alias("low_risk"))
    level = (F.when(F.col("_gid") == 0, F.lit("state_ownership"))
             .when(F.col("_gid") == 1, F.lit("state")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "state", "hospital_ownership", "facilities",
                      "high_risk", "medium_risk", "low_risk")


def _tier_counts() -> list[Column]:
    return [F.count_if(F.col("risk_tier") == "High").alias("high"),
            F.count_if(F.col("risk_tier") == "Medium").alias("medium"),
            F.count_if(F.col("risk_tier") == "Low").alias("low"),
            F.count(F.lit(1)).alias("total")]


def ownership_tier_crosstab(model: DataFrame) -> DataFrame:
    """Ownership type against risk tier."""
    return model.groupBy("hospital_ownership").agg(*_tier_counts())


def rating_tier_crosstab(model: DataFrame) -> DataFrame:
    """Star rating against risk tier, with the high-risk share per rating."""
    agg = model.groupBy("hospital_overall_rating").agg(*_tier_counts())
    return agg.withColumn("pct_high", percent(F.col("high"), F.col("total")))
