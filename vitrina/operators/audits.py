"""Checkout audits, console errors and page-speed reports.

Audits are rows captured by a checkout walkthrough (one per run, site and
device); scoring is a sum of column conditions.  Page-speed reports are JSON
documents parsed once with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.periods import month_start
from vitrina.functions.values import value_of

# Browser error categories and the words that mark them, case ignored; the first category that matches wins.
ERROR_CATEGORIES = {
    "style_refused": ["Refused to apply style"],
    "script": ["is not defined", "is not a function", "is not valid JSON", "Uncaught", "Unhandled Promise Rejection",
               "[object Object]"],
    "http_500": ["500"],
    "http_429": ["429"],
    "http_404": ["404"],
    "fetch": ["Fetch API cannot load", "Connecting to", "Failed to fetch"],
    "image": ["Loading the image"],
    "stylesheet": ["Loading the stylesheet"],
}

# Lab audits read from a page-speed report (numeric value in milliseconds, or unitless).
LAB_AUDITS = ["first-contentful-paint", "largest-contentful-paint", "total-blocking-time",
              "cumulative-layout-shift", "speed-index", "interactive", "server-response-time"]
SCORE_CATEGORIES = ["performance", "accessibility", "best-practices", "seo"]
FIELD_METRICS = ["LARGEST_CONTENTFUL_PAINT_MS", "INTERACTION_TO_NEXT_PAINT", "CUMULATIVE_LAYOUT_SHIFT_SCORE",
                 "FIRST_CONTENTFUL_PAINT_MS"]

REPORT_SCHEMA = (
    "struct<lighthouseResult:struct<audits:map<string,struct<displayValue:string,numericValue:double>>,"
    "categories:map<string,struct<score:double>>>,"
    "loadingExperience:struct<overall_category:string,metrics:map<string,struct<percentile:double>>>,"
    "originLoadingExperience:struct<overall_category:string,metrics:map<string,struct<percentile:double>>>>")


def classify_errors(errors: DataFrame, text_col: str = "err_text") -> DataFrame:
    """Adds ``category`` to each browser error; the first category whose words it holds, else ``other``."""
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    category = F.lit("other")
    for name, words in reversed(ERROR_CATEGORIES.items()):
        category = F.when(F.exists(F.array(*[F.lit(w.lower()) for w in words]), lambda w: F.instr(text, w) > 0), name).otherwise(category)
    return errors.withColumn("category", category)


def last_runs(audits: DataFrame, runs: int = 3) -> DataFrame:
    """Audits of the latest run and the ``runs - 1`` run numbers before it."""
    return audits.filter(F.col("run_id") > value_of(audits.agg(F.max("run_id"))) - runs)


def score_checkouts(audits: DataFrame) -> DataFrame:
    """Score 0-100 from the captured checkout features, with the list of flags that cost points.

    Guest checkout 30; 1-10 form fields 15, more than 14 none, otherwise 8
    (unknown included); autocomplete on at least 70% of fields 15, at least
    30% 8; shipping cost shown 15; delivery date shown 10; free-shipping
    notice 5; no console errors 10.
    """
    c = F.col
    fields = c("form_fields")
    form = F.when(fields.between(1, 10), 15).when(fields > 14, 0).otherwise(8)
    auto = F.when(c("autocomplete_pct") >= 70, 15).when(c("autocomplete_pct") >= 30, 8).otherwise(0)

    def yes(col: str, points: int) -> Column:
        return F.when(F.coalesce(c(col), F.lit(False)), points).otherwise(0)

    no_errors = F.when(F.coalesce(c("console_errors"), F.lit(0)) == 0, 10).otherwise(0)
    score = yes("guest_checkout", 30) + form + auto + yes("shipping_cost_shown", 15) + \
        yes("shipping_date_shown", 10) + yes("free_shipping_notice", 5) + no_errors
    flags = F.array_compact(F.array(
        F.when(~F.coalesce(c("guest_checkout"), F.lit(False)), F.lit("no_guest_checkout")),
        F.when(F.col("login_wall"), F.lit("login_wall")),
        F.when(fields > 14, F.lit("long_form")),
        F.when(F.coalesce(c("autocomplete_pct"), F.lit(0)) < 30, F.lit("little_autocomplete")),
        F.when(~F.coalesce(c("shipping_cost_shown"), F.lit(False)), F.lit("no_shipping_cost")),
        F.when(F.col("cost_after_address"), F.lit("cost_after_address")),
        F.when(~F.coalesce(c("shipping_date_shown"), F.lit(False)), F.lit("no_delivery_date")),
        F.when(F.coalesce(c("console_errors"), F.lit(0)) > 0, F.lit("console_errors"))))
    return audits.withColumn("rubric_score", score.cast("int")).withColumn("flags", flags)


def best_audit(scored: DataFrame, runs: int = 3) -> DataFrame:
    """One audit per site from the last runs: reached checkout first, then score, then newest."""
    recent = last_runs(scored, runs)
    w = Window.partitionBy("property_name").orderBy(
        F.desc_nulls_last("reached_checkout"), F.desc_nulls_last("rubric_score"), F.desc("run_id"), F.asc("device"))
    return recent.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def audit_report(audits: DataFrame, runs: int = 3) -> DataFrame:
    """Each site's best audit of the last runs beside its distinct browser errors by category.

    A site without errors has one row without a category.
    """
    errors = last_runs(audits, runs).select("property_name", F.inline("errors")).select(
        "property_name", "err_text", "err_location", "stage").distinct()
    per = classify_errors(errors).groupBy("property_name", "category").agg(
        F.count(F.lit(1)).alias("errors"), F.max(F.coalesce("err_location", F.left("err_text", F.lit(60)))).alias("example"))
    best = best_audit(score_checkouts(audits), runs).select("property_name", F.col("audit_id").alias("best_audit_id"),
                                                            F.col("rubric_score").alias("score"))
    return best.join(per, "property_name", "left").select(
        F.col("property_name").alias("site"), "best_audit_id", "score", "category",
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"), "example")


def error_log(audits: DataFrame) -> DataFrame:
    """Browser errors numbered from 1 per run and site, by audit and then in the order in which they were seen.

    Audits are numbered by the errors before them, so only audits are sorted, not errors.
    """
    seen = audits.select("run_id", F.col("property_name").alias("site"), "audit_id", "device",
                         F.filter("errors", lambda e: e.isNotNull()).alias("errors")).filter(F.size("errors") > 0)
    order = Window.partitionBy("run_id", "site").orderBy("audit_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.size("errors")).over(order), F.lit(0))
    return seen.withColumn("before", before).select("*", F.posexplode("errors").alias("place", "e")).select(
        "run_id", "site", (F.col("before") + F.col("place") + 1).cast("long").alias("error_no"), "audit_id", "device", "e.*")


def checkout_obstacles(audits: DataFrame) -> DataFrame:
    """How many of a site's audited checkouts have each obstacle, per device and month."""
    def yes(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(False))

    obstacles = {
        "no_guest_checkout": ~yes("guest_checkout"),
        "login_wall": yes("login_wall"),
        "long_form": F.col("form_fields") > 14,
        "poor_autocomplete": F.coalesce("autocomplete_pct", F.lit(0)) < 30,
        "no_shipping_cost": ~yes("shipping_cost_shown"),
        "cost_after_address": yes("cost_after_address"),
        "no_delivery_date": ~yes("shipping_date_shown"),
        "browser_errors": F.col("console_errors") > 0,
    }
    per = audits.filter("reached_checkout").groupBy(
        F.col("property_name").alias("site"), F.lower(F.trim("device")).alias("device"), month_start("audit_date").alias("month")).agg(
        F.count("*").alias("audits"), *[F.count_if(condition).alias(name) for name, condition in obstacles.items()])
    return per.unpivot(["site", "device", "month", "audits"], list(obstacles), "obstacle", "affected").select(
        "site", "device", "month", "obstacle", "audits", "affected", (F.col("affected") / F.col("audits")).alias("share"))


def page_speed_metrics(reports: DataFrame, json_col: str = "report") -> DataFrame:
    """Lab metrics, category scores (x100) and field metrics per site, URL and device.

    Numeric values are preferred over display text; field data falls back
    from the URL to the origin; layout shift percentiles are divided by 100.
    A report that does not parse gives a row of NULL measures.
    """
    r = F.from_json(F.col(json_col), REPORT_SCHEMA)
    parsed = reports.withColumn("_r", r)
    lab = [F.try_element_at(F.col("_r.lighthouseResult.audits"), F.lit(a))["numericValue"]
           .alias(a.replace("-", "_")) for a in LAB_AUDITS]
    scores = [F.round(F.try_element_at(F.col("_r.lighthouseResult.categories"), F.lit(s))["score"] * 100, 0)
              .alias(f"score_{s.replace('-', '_')}") for s in SCORE_CATEGORIES]

    def field(metric: str) -> Column:
        url = F.try_element_at(F.col("_r.loadingExperience.metrics"), F.lit(metric))["percentile"]
        origin = F.try_element_at(F.col("_r.originLoadingExperience.metrics"), F.lit(metric))["percentile"]
        value = F.coalesce(url, origin)
        return (value / 100 if "LAYOUT_SHIFT" in metric else value).alias(f"field_{metric.lower()}")

    keep = [c for c in reports.columns if c != json_col]
    return parsed.select(*keep, *lab, *scores, *[field(m) for m in FIELD_METRICS],
                         F.coalesce(F.col("_r.loadingExperience.overall_category"),
                                    F.col("_r.originLoadingExperience.overall_category")).alias("field_category"))
