"""The data-quality check catalogue and the suite runner.

The catalogue holds 112 checks over the 16 models. The runner evaluates them
with one fused aggregation per model (all row-level rules of a model share a
single scan), plus one-row aggregates for the cross-table rules (row-count
parity, grain parity, uniqueness, referential integrity) that are joined onto
the model's row. The report has one row per check; only those 112 rows ever
reach the driver. Evidence for FAIL and INFO checks is a separate lazy
DataFrame, written out rather than collected.

A rule is broken only where its predicate is TRUE, so NULLs pass; the one
exception is a TRUE late flag with a missing date. Informational checks are
always INFO. A check that errors fails the whole Spark job, so it can never
be reported as PASS.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import quality as q
from starmart.operators.transforms import join_anti_orphans
from starmart.plans.sql import with_models
from starmart.schemas import (CALENDAR_END, CALENDAR_START, COUNTRY_BOX, MODELS,
                              ORDER_STATUSES)



@dataclass(frozen=True)
class Check:
    """One catalogue entry.

    ``fused`` are aggregate Columns over the checked model, evaluated in the
    model's shared aggregation. ``frame`` builds an extra one-row DataFrame
    (for rules that need another table or a grouping). ``ok`` is the pass
    condition as a SQL template over the metric names (``{violations} = 0``;
    ``{__rows}`` is the model's row count); ``evidence`` returns the rows
    behind the verdict.
    """

    kind: str
    rule: str
    informational: bool = False
    fused: Callable[[], list[tuple[str, Column]]] = field(default=lambda: [])
    frame: Callable[["ModelSource", DataFrame], DataFrame] | None = None
    ok: str | None = None
    evidence: Callable[["ModelSource", DataFrame], DataFrame] | None = None


class ModelSource:
    """Looks up models and raw tables by name (``Models`` or written tables)."""

    def __init__(self, models, raw):
        self.models = models
        self.raw = raw

    def __getitem__(self, name: str) -> DataFrame:
        if name in MODELS:
            return self.models[name]
        return self.raw[name]


# --- check constructors ---------------------------------------------------------

def _row_rule(kind: str, rule: str, pred: Callable[[], Column]) -> Check:
    return Check(kind, rule,
                 fused=lambda: [("violations", q.violations(pred()))],
                 ok="{violations} = 0",
                 evidence=lambda src, df: df.filter(pred()))


def parity(upstream: str) -> Check:
    return Check("row_count_parity", f"rows = rows of {upstream}",
                 frame=lambda src, df: src[upstream].agg(F.count(F.lit(1)).alias("upstream_rows")),
                 ok="{upstream_rows} = {__rows}",
                 evidence=lambda src, df: q.dq_row_count_parity(src[upstream], df))


def grain(upstream: str, key: Column, key_sql: str, op: str) -> Check:
    return Check("grain_parity", f"rows {op} distinct {key_sql} of {upstream}",
                 frame=lambda src, df: src[upstream].agg(
                     F.count_distinct(key).alias("distinct_upstream")),
                 ok="{__rows} = {distinct_upstream}" if op == "==" else
                 "{__rows} <= {distinct_upstream}",
                 evidence=lambda src, df: q.dq_grain_parity(src[upstream], key, df, op))


def row_count(op: str, n: int) -> Check:
    return Check("row_count", f"rows {op} {n}",
                 ok=f"{{__rows}} > {n}" if op == ">" else f"{{__rows}} = {n}",
                 evidence=lambda src, df: q.dq_row_count(df, op, n))


def not_null(*cols: str) -> Check:
    return _row_rule("not_null", f"{', '.join(cols)} not NULL", lambda: q.null_predicate(cols))


def unique(*keys: str, informational: bool = False) -> Check:
    return Check("unique", f"{', '.join(keys)} unique", informational=informational,
                 frame=lambda src, df: q.dq_unique(df, keys).agg(
                     F.count(F.lit(1)).alias("duplicate_keys")),
                 ok="{duplicate_keys} = 0",
                 evidence=lambda src, df: q.dq_unique(df, keys))


def fixed_length(col: str, n: int) -> Check:
    return _row_rule("fixed_length", f"{col} has length {n}",
                     lambda: q.fixed_length_predicate(col, n))


def in_range(cols: Sequence[str], min_value=None, max_value=None,
             min_exclusive: bool = False) -> Check:
    lo = "" if min_value is None else f"{'>' if min_exclusive else '>='} {min_value}"
    hi = "" if max_value is None else f"<= {max_value}"
    return _row_rule("range", f"{', '.join(cols)} {lo} {hi}".strip(),
                     lambda: q.range_predicate(cols, min_value, max_value, min_exclusive))


def bounding_box(lat: str = "lat", lng: str = "lng") -> Check:
    return _row_rule("bounding_box", f"{lat}, {lng} inside the country box",
                     lambda: q.bounding_box_predicate(lat, lng, COUNTRY_BOX))


def accepted_values(col: str, values: Sequence[str]) -> Check:
    return _row_rule("accepted_values", f"{col} in {', '.join(values)}",
                     lambda: q.accepted_values_predicate(col, values))


def date_order(earlier: str, later: str) -> Check:
    return _row_rule("date_order", f"{later} >= date of {earlier}",
                     lambda: q.date_order_predicate(earlier, later))


def derived_amount(total: str, parts: Sequence[str]) -> Check:
    return _row_rule("derived_amount", f"{total} = {' + '.join(parts)}",
                     lambda: q.derived_amount_predicate(total, parts))


def flag_without_cause(flag: str, actual: str, promised: str) -> Check:
    return _row_rule("flag_consistency", f"{flag} true only when {actual} > {promised}",
                     lambda: q.flagged_without_cause_predicate(flag, actual, promised))


def flag_missing(flag: str, actual: str, promised: str) -> Check:
    return _row_rule("flag_consistency", f"{flag} not false when {actual} > {promised}",
                     lambda: q.late_unflagged_predicate(flag, actual, promised))


def date_key_encodes(key: str, date: str) -> Check:
    return _row_rule("date_key", f"{key} encodes {date}", lambda: q.date_key_predicate(key, date))


def referential(fk: str, parent: str, pk: str) -> Check:
    bounded = parent == "dim_date"
    return Check("referential", f"{fk} exists in {parent}.{pk}",
                 frame=lambda src, df: join_anti_orphans(df, src[parent], fk, pk, bounded).agg(
                     F.count(F.lit(1)).alias("orphans")),
                 ok="{orphans} = 0",
                 evidence=lambda src, df: join_anti_orphans(df, src[parent], fk, pk, bounded))


def span(col: str, min_value: str, max_value: str) -> Check:
    lo, hi = F.to_date(F.lit(min_value)), F.to_date(F.lit(max_value))
    return Check("span", f"{col} spans {min_value} to {max_value}",
                 fused=lambda: [("observed_min", F.min(col)), ("observed_max", F.max(col))],
                 ok=f"{{observed_min}} = DATE '{min_value}' AND {{observed_max}} = DATE '{max_value}'",
                 evidence=lambda src, df: q.dq_span(df, col, lo, hi))


def distinct_profile(col: str) -> Check:
    return Check("profile_distinct", f"INFO: distinct {col}", informational=True,
                 evidence=lambda src, df: q.profile_distinct(df, col))


def frequency_profile(col: str) -> Check:
    return Check("profile_frequency", f"INFO: rows per {col}", informational=True,
                 evidence=lambda src, df: q.profile_frequency(df, col))


def numeric_profile(col: str, thresholds: Sequence[int]) -> Check:
    return Check("profile_numeric", f"INFO: {col} profile", informational=True,
                 evidence=lambda src, df: q.profile_numeric(df, col, thresholds))


def volume_profile(rule: str, condition: Callable[[], Column]) -> Check:
    return Check("profile_volume", f"INFO: {rule}", informational=True,
                 evidence=lambda src, df: q.profile_volume(df, condition(), "rows"))


# --- the catalogue ----------------------------------------------------------------

_SIZES = ("weight_g", "length_cm", "height_cm", "width_cm")


def catalogue(calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END)) -> dict[str, list[Check]]:
    """The 112 checks, per model, in their numbered order."""
    import datetime as dt

    start, end = calendar
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    geo_zip = F.lpad(F.col("geolocation_zip_code_prefix").cast("string"), 5, "0")

    def no_point() -> Column:
        return F.col("lat").isNull() | F.col("lng").isNull()

    return {
        "stg_customers": [
            parity("raw_customers"), not_null("customer_id"), unique("customer_id"),
            not_null("customer_unique_id"), fixed_length("zip_code_prefix", 5),
            fixed_length("state", 2), not_null("city", "state"), distinct_profile("state")],
        "stg_geolocation": [
            grain("raw_geolocation", geo_zip, "padded zip", "<="), not_null("zip_code_prefix"),
            unique("zip_code_prefix"), fixed_length("zip_code_prefix", 5), bounding_box(),
            fixed_length("state", 2), not_null("city", "state"), distinct_profile("state")],
        "stg_orders": [
            parity("raw_orders"), row_count(">", 0), not_null("order_id"), unique("order_id"),
            accepted_values("order_status", ORDER_STATUSES),
            date_order("purchased_at", "delivered_to_customer_date"),
            flag_without_cause("is_late_delivery", "delivered_to_customer_date",
                               "estimated_delivery_date"),
            flag_missing("is_late_delivery", "delivered_to_customer_date",
                         "estimated_delivery_date")],
        "stg_order_items": [
            parity("raw_order_items"), not_null("order_id", "product_id", "seller_id"),
            in_range(["price"], 0, min_exclusive=True), in_range(["freight_value"], 0),
            in_range(["price"], max_value=7000), in_range(["freight_value"], max_value=500),
            derived_amount("total_amount", ["price", "freight_value"]),
            in_range(["item_sequence_number"], 1, 21), not_null("shipping_limit_date"),
            in_range(["shipping_limit_date"], dt.date.fromisoformat(start),
                     dt.date.fromisoformat(end)),
            frequency_profile("item_sequence_number")],
        "stg_order_payments": [
            parity("raw_order_payments"), not_null("order_id"), not_null("payment_type"),
            in_range(["payment_value"], 0), in_range(["payment_value"], max_value=15000),
            in_range(["payment_installments"], 0), in_range(["payment_sequence_number"], 1),
            distinct_profile("payment_type")],
        "stg_order_reviews": [
            parity("raw_order_reviews"), not_null("review_id", "order_id"),
            unique("review_id", informational=True), in_range(["score"], 1, 5),
            in_range(["response_time_days"], 0), numeric_profile("response_time_days", (60, 180)),
            frequency_profile("score")],
        "stg_products": [
            parity("raw_products"), not_null("product_id"), unique("product_id"),
            not_null("category_name"),
            volume_profile("category_name is 'unknown'",
                           lambda: F.col("category_name") == "unknown"),
            in_range(list(_SIZES), 0), distinct_profile("category_name")],
        "stg_sellers": [
            parity("raw_sellers"), not_null("seller_id"), unique("seller_id"),
            fixed_length("zip_code_prefix", 5), fixed_length("state", 2),
            not_null("city", "state"), distinct_profile("state")],
        "dim_customers": [
            grain("stg_customers", F.col("customer_unique_id"), "customer_unique_id", "=="),
            not_null("customer_unique_id"), unique("customer_unique_id"),
            fixed_length("zip_code_prefix", 5), fixed_length("state", 2),
            not_null("city", "state"), bounding_box(),
            volume_profile("lat or lng is NULL", no_point)],
        "dim_date": [
            row_count("==", days), not_null("date_key", "full_date"), unique("date_key"),
            unique("full_date"), date_key_encodes("date_key", "full_date"),
            span("full_date", start, end)],
        "dim_products": [
            parity("stg_products"), not_null("product_id"), unique("product_id"),
            not_null("category_name"), in_range(list(_SIZES), 0)],
        "dim_sellers": [
            parity("stg_sellers"), not_null("seller_id"), unique("seller_id"),
            fixed_length("zip_code_prefix", 5), fixed_length("state", 2), bounding_box(),
            volume_profile("lat or lng is NULL", no_point)],
        "fact_order_items": [
            parity("stg_order_items"),
            not_null("order_id", "product_id", "seller_id", "customer_unique_id",
                     "order_date_key"),
            in_range(["price"], 0, min_exclusive=True), in_range(["freight_value"], 0),
            derived_amount("total_amount", ["price", "freight_value"]),
            date_key_encodes("order_date_key", "purchased_at"),
            referential("order_date_key", "dim_date", "date_key"),
            distinct_profile("order_status")],
        "fact_order_payments": [
            parity("stg_order_payments"),
            not_null("order_id", "customer_unique_id", "order_date_key"),
            in_range(["payment_value"], 0), in_range(["payment_installments"], 0),
            referential("order_date_key", "dim_date", "date_key"),
            distinct_profile("payment_type")],
        "fact_reviews": [
            parity("stg_order_reviews"),
            not_null("review_id", "order_id", "customer_unique_id", "review_date_key"),
            in_range(["score"], 1, 5), in_range(["response_time_days"], 0),
            referential("review_date_key", "dim_date", "date_key")],
        "rpt_order_items_summary": [
            parity("fact_order_items"),
            not_null("order_id", "customer_unique_id", "product_id", "seller_id"),
            derived_amount("total_amount", ["price", "freight_value"])],
    }


# --- runner ------------------------------------------------------------------------

def _prefix(i: int) -> str:
    return f"c{i}__"


class _MetricNames(dict):
    """Maps a check's metric names to the fused row's column names."""

    def __init__(self, i: int):
        super().__init__()
        self.i = i

    def __missing__(self, name: str) -> str:
        return f"`{name}`" if name.startswith("__") else f"`{_prefix(self.i)}{name}`"


def table_report(name: str, df: DataFrame, checks: Sequence[Check], src: ModelSource) -> DataFrame:
    """One row per check of one model: (table_name, check_no, status)."""
    fused: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    frames: list[DataFrame] = []
    for i, chk in enumerate(checks, 1):
        if chk.informational:
            continue
        fused += [c.alias(_prefix(i) + n) for n, c in chk.fused()]
        if chk.frame is not None:
            fr = chk.frame(src, df)
            frames.append(fr.toDF(*[_prefix(i) + c for c in fr.columns]))
    row = df.agg(*fused)
    for fr in frames:
        row = row.crossJoin(fr)
    statuses = []
    for i, chk in enumerate(checks, 1):
        if chk.informational:
            status = f"'{q.INFO}'"
        else:
            cond = chk.ok.format_map(_MetricNames(i))
            status = f"CASE WHEN coalesce({cond}, false) THEN '{q.PASS}' ELSE '{q.FAIL}' END"
        statuses.append(f"named_struct('check_no', CAST({i} AS BIGINT), 'status', {status})")
    return row.select(F.lit(name).alias("table_name"),
                      F.expr(f"inline(array({', '.join(statuses)}))"))


def quality_suite(src: ModelSource, checks: dict[str, list[Check]] | None = None) -> DataFrame:
    """The quality report: one row per catalogue check with its status."""
    checks = checks if checks is not None else catalogue()
    parts = [table_report(name, src[name], chks, src) for name, chks in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_evidence(src: ModelSource, statuses: Sequence[tuple[str, int, str]],
                     checks: dict[str, list[Check]] | None = None) -> DataFrame:
    """Evidence rows behind every FAIL and INFO check, each row as JSON.

    ``statuses`` are the (table_name, check_no, status) rows of a report,
    already computed (the report is small and bounded by the catalogue).
    """
    checks = checks if checks is not None else catalogue()
    spark = next(iter(src[n] for n in checks)).sparkSession
    parts = []
    for table, no, status in statuses:
        if status not in (q.FAIL, q.INFO):
            continue
        chk = checks[table][no - 1]
        if chk.evidence is None:
            continue
        ev = chk.evidence(src, src[table])
        parts.append(ev.select(
            F.lit(table).alias("table_name"), F.lit(no).cast("bigint").alias("check_no"),
            F.lit(status).alias("status"), F.lit(chk.kind).alias("kind"),
            F.lit(chk.rule).alias("rule"),
            F.to_json(F.struct(*[F.col(c) for c in ev.columns]),
                      {"ignoreNullFields": "false"}).alias("evidence")))
    if not parts:
        return spark.createDataFrame([], "table_name string, check_no bigint, status string, "
                                         "kind string, rule string, evidence string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_gate(report: DataFrame) -> DataFrame:
    """PASS, FAIL and INFO totals and the gate ('PASSED' when nothing failed)."""
    return report.agg(
        F.count_if(F.col("status") == q.PASS).alias("pass_count"),
        F.count_if(F.col("status") == q.FAIL).alias("fail_count"),
        F.count_if(F.col("status") == q.INFO).alias("info_count")).withColumn(
        "gate", F.when(F.col("fail_count") == 0, "PASSED").otherwise("FAILED"))


class QualityGateFailed(RuntimeError):
    """Raised after the summary is stored when any check failed."""


def enforce_gate(summary_row) -> None:
    """Raise ``QualityGateFailed`` when the gate row says FAILED."""
    if summary_row["gate"] != "PASSED":
        raise QualityGateFailed(
            f"quality gate FAILED: {summary_row['fail_count']} failing checks, "
            f"{summary_row['pass_count']} passing, {summary_row['info_count']} informational")


# --- the catalogue stated in plain SQL ------------------------------------------------
# One pass condition per check (None marks an informational check), written
# independently of the operators above and used to test the suite.

def _nulls(t: str, *cols: str) -> str:
    return f"(SELECT count_if({' OR '.join(f'{c} IS NULL' for c in cols)}) FROM {t}) = 0"


def _none(t: str, pred: str) -> str:
    return f"(SELECT count_if({pred}) FROM {t}) = 0"


def _same_rows(t: str, up: str) -> str:
    return f"(SELECT count(*) FROM {t}) = (SELECT count(*) FROM {up})"


def _unique(t: str, key: str) -> str:
    return (f"(SELECT count(*) FROM (SELECT {key} FROM {t} GROUP BY {key} "
            f"HAVING count(*) > 1)) = 0")


def _orphans(t: str, fk: str) -> str:
    return (f"(SELECT count(*) FROM {t} f WHERE NOT EXISTS "
            f"(SELECT 1 FROM dim_date d WHERE d.date_key = f.{fk})) = 0")


_BOX = "lat NOT BETWEEN -33.75 AND 5.27 OR lng NOT BETWEEN -73.99 AND -34.79"
_SIZES_NEG = "weight_g < 0 OR length_cm < 0 OR height_cm < 0 OR width_cm < 0"
_STATUSES = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
_TOTAL = "round(total_amount, 2) <> round(price + freight_value, 2)"

CATALOGUE_PASS_SQL: dict[str, list[str | None]] = {
    "stg_customers": [
        _same_rows("stg_customers", "raw_customers"), _nulls("stg_customers", "customer_id"),
        _unique("stg_customers", "customer_id"), _nulls("stg_customers", "customer_unique_id"),
        _none("stg_customers", "length(zip_code_prefix) <> 5"),
        _none("stg_customers", "length(state) <> 2"),
        _nulls("stg_customers", "city", "state"), None],
    "stg_geolocation": [
        "(SELECT count(*) FROM stg_geolocation) <= (SELECT count(DISTINCT lpad(CAST("
        "geolocation_zip_code_prefix AS VARCHAR), 5, '0')) FROM raw_geolocation)",
        _nulls("stg_geolocation", "zip_code_prefix"), _unique("stg_geolocation", "zip_code_prefix"),
        _none("stg_geolocation", "length(zip_code_prefix) <> 5"), _none("stg_geolocation", _BOX),
        _none("stg_geolocation", "length(state) <> 2"), _nulls("stg_geolocation", "city", "state"),
        None],
    "stg_orders": [
        _same_rows("stg_orders", "raw_orders"), "(SELECT count(*) FROM stg_orders) > 0",
        _nulls("stg_orders", "order_id"), _unique("stg_orders", "order_id"),
        _none("stg_orders", f"order_status NOT IN ({_STATUSES})"),
        _none("stg_orders", "delivered_to_customer_date < CAST(purchased_at AS DATE)"),
        _none("stg_orders", "is_late_delivery AND (delivered_to_customer_date IS NULL OR "
                            "estimated_delivery_date IS NULL OR "
                            "delivered_to_customer_date <= estimated_delivery_date)"),
        _none("stg_orders", "NOT is_late_delivery AND "
                            "delivered_to_customer_date > estimated_delivery_date")],
    "stg_order_items": [
        _same_rows("stg_order_items", "raw_order_items"),
        _nulls("stg_order_items", "order_id", "product_id", "seller_id"),
        _none("stg_order_items", "price <= 0"), _none("stg_order_items", "freight_value < 0"),
        _none("stg_order_items", "price > 7000"), _none("stg_order_items", "freight_value > 500"),
        _none("stg_order_items", _TOTAL),
        _none("stg_order_items", "item_sequence_number < 1 OR item_sequence_number > 21"),
        _nulls("stg_order_items", "shipping_limit_date"),
        _none("stg_order_items", "shipping_limit_date < DATE '2016-01-01' OR "
                                 "shipping_limit_date > DATE '2020-12-31'"), None],
    "stg_order_payments": [
        _same_rows("stg_order_payments", "raw_order_payments"),
        _nulls("stg_order_payments", "order_id"), _nulls("stg_order_payments", "payment_type"),
        _none("stg_order_payments", "payment_value < 0"),
        _none("stg_order_payments", "payment_value > 15000"),
        _none("stg_order_payments", "payment_installments < 0"),
        _none("stg_order_payments", "payment_sequence_number < 1"), None],
    "stg_order_reviews": [
        _same_rows("stg_order_reviews", "raw_order_reviews"),
        _nulls("stg_order_reviews", "review_id", "order_id"), None,
        _none("stg_order_reviews", "score < 1 OR score > 5"),
        _none("stg_order_reviews", "response_time_days < 0"), None, None],
    "stg_products": [
        _same_rows("stg_products", "raw_products"), _nulls("stg_products", "product_id"),
        _unique("stg_products", "product_id"), _nulls("stg_products", "category_name"), None,
        _none("stg_products", _SIZES_NEG), None],
    "stg_sellers": [
        _same_rows("stg_sellers", "raw_sellers"), _nulls("stg_sellers", "seller_id"),
        _unique("stg_sellers", "seller_id"), _none("stg_sellers", "length(zip_code_prefix) <> 5"),
        _none("stg_sellers", "length(state) <> 2"), _nulls("stg_sellers", "city", "state"), None],
    "dim_customers": [
        "(SELECT count(*) FROM dim_customers) = "
        "(SELECT count(DISTINCT customer_unique_id) FROM stg_customers)",
        _nulls("dim_customers", "customer_unique_id"),
        _unique("dim_customers", "customer_unique_id"),
        _none("dim_customers", "length(zip_code_prefix) <> 5"),
        _none("dim_customers", "length(state) <> 2"), _nulls("dim_customers", "city", "state"),
        _none("dim_customers", _BOX), None],
    "dim_date": [
        "(SELECT count(*) FROM dim_date) = 1827", _nulls("dim_date", "date_key", "full_date"),
        _unique("dim_date", "date_key"), _unique("dim_date", "full_date"),
        _none("dim_date", "date_key <> year(full_date) * 10000 + month(full_date) * 100 "
                          "+ day(full_date)"),
        "(SELECT min(full_date) = DATE '2016-01-01' AND max(full_date) = DATE '2020-12-31' "
        "FROM dim_date)"],
    "dim_products": [
        _same_rows("dim_products", "stg_products"), _nulls("dim_products", "product_id"),
        _unique("dim_products", "product_id"), _nulls("dim_products", "category_name"),
        _none("dim_products", _SIZES_NEG)],
    "dim_sellers": [
        _same_rows("dim_sellers", "stg_sellers"), _nulls("dim_sellers", "seller_id"),
        _unique("dim_sellers", "seller_id"), _none("dim_sellers", "length(zip_code_prefix) <> 5"),
        _none("dim_sellers", "length(state) <> 2"), _none("dim_sellers", _BOX), None],
    "fact_order_items": [
        _same_rows("fact_order_items", "stg_order_items"),
        _nulls("fact_order_items", "order_id", "product_id", "seller_id", "customer_unique_id",
               "order_date_key"),
        _none("fact_order_items", "price <= 0"), _none("fact_order_items", "freight_value < 0"),
        _none("fact_order_items", _TOTAL),
        _none("fact_order_items", "order_date_key <> year(purchased_at) * 10000 "
                                  "+ month(purchased_at) * 100 + day(purchased_at)"),
        _orphans("fact_order_items", "order_date_key"), None],
    "fact_order_payments": [
        _same_rows("fact_order_payments", "stg_order_payments"),
        _nulls("fact_order_payments", "order_id", "customer_unique_id", "order_date_key"),
        _none("fact_order_payments", "payment_value < 0"),
        _none("fact_order_payments", "payment_installments < 0"),
        _orphans("fact_order_payments", "order_date_key"), None],
    "fact_reviews": [
        _same_rows("fact_reviews", "stg_order_reviews"),
        _nulls("fact_reviews", "review_id", "order_id", "customer_unique_id", "review_date_key"),
        _none("fact_reviews", "score < 1 OR score > 5"),
        _none("fact_reviews", "response_time_days < 0"),
        _orphans("fact_reviews", "review_date_key")],
    "rpt_order_items_summary": [
        _same_rows("rpt_order_items_summary", "fact_order_items"),
        _nulls("rpt_order_items_summary", "order_id", "customer_unique_id", "product_id",
               "seller_id"),
        _none("rpt_order_items_summary", _TOTAL)],
}


def _status_rows() -> str:
    rows = []
    for table, conds in CATALOGUE_PASS_SQL.items():
        for i, cond in enumerate(conds, 1):
            status = "'INFO'" if cond is None else \
                f"CASE WHEN coalesce({cond}, false) THEN 'PASS' ELSE 'FAIL' END"
            rows.append(f"SELECT '{table}' AS table_name, CAST({i} AS BIGINT) AS check_no, "
                        f"{status} AS status")
    return "\nUNION ALL\n".join(rows)


QUALITY_SUITE_SQL = with_models(tuple(MODELS), _status_rows())
QUALITY_GATE_SQL = with_models(tuple(MODELS), f"""
SELECT CAST(count_if(status = 'PASS') AS BIGINT) AS pass_count,
       CAST(count_if(status = 'FAIL') AS BIGINT) AS fail_count,
       CAST(count_if(status = 'INFO') AS BIGINT) AS info_count,
       CASE WHEN count_if(status = 'FAIL') = 0 THEN 'PASSED' ELSE 'FAILED' END AS gate
FROM ({_status_rows()})""")


def quality_trend(results: DataFrame) -> DataFrame:
    """Checks that passed, failed and informed per run and model, and how many fail that passed before.

    ``results`` keeps every run's statuses (run_id, run_at, table_name, check_no,
    status). Runs follow each other by time, then id; a check is compared with
    its last earlier result, whichever run that was in.
    """
    times = results.groupBy("run_id").agg(F.max("run_at").alias("time"))
    before = F.lag("status").over(Window.partitionBy("table_name", "check_no").orderBy("time", "run_id"))
    return (results.drop("run_at").join(times, "run_id").withColumn("before", before)
            .groupBy("run_id", "table_name")
            .agg(F.first("time").cast("timestamp_ntz").alias("run_at"),
                 F.count_if(F.col("status") == "PASS").alias("pass_count"),
                 F.count_if(F.col("status") == "FAIL").alias("fail_count"),
                 F.count_if(F.col("status") == "INFO").alias("info_count"),
                 F.count_if((F.col("status") == "FAIL") & (F.col("before") == "PASS")).alias("newly_failing")))


QUALITY_TREND_SQL = """
WITH times AS (SELECT run_id, max(run_at) AS run_at FROM quality_results GROUP BY run_id),
results AS (SELECT r.run_id, t.run_at, r.table_name, r.status,
                   lag(r.status) OVER (PARTITION BY r.table_name, r.check_no ORDER BY t.run_at, r.run_id) AS before
            FROM quality_results r JOIN times t USING (run_id))
SELECT run_id, table_name, run_at, count(*) FILTER (status = 'PASS') AS pass_count,
       count(*) FILTER (status = 'FAIL') AS fail_count, count(*) FILTER (status = 'INFO') AS info_count,
       count(*) FILTER (status = 'FAIL' AND before = 'PASS') AS newly_failing
FROM results GROUP BY run_id, table_name, run_at"""
