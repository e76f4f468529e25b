"""Rollups and audits across the ad reports: spend beside site traffic, budget
pacing, the effect of restatements, and which export runs are complete."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.strings import clean_string
from adtrail.functions.urls import query_fields
from adtrail.operators.reports import RUN_COLUMNS
from adtrail.operators.restate import run_order
from adtrail.plans.report_specs import REPORTS
from adtrail.plans.reports import LANDING_PAGES_RESTATED_SQL, flat_sql, latest_run_rollup, normalized
from adtrail.plans.traffic import URL_ATTRIBUTION_SQL, page_events
from adtrail.sources.tables import read_table
from adtrail.sql_snippets import clean_sql, latest_run_filter

VISIT_UTM = ("utm_source", "utm_medium", "utm_campaign")

# Export tables by the name of their count in the coverage audit.
RUN_TABLES = {
    "campaign_rows": "campaign_report",
    "ad_group_rows": "ad_group_report",
    "gender_rows": "gender_report",
    "geo_rows": "geo_report",
    "keyword_rows": "keyword_report",
    "landing_page_rows": "landing_page_report",
}


def landing_page_section_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ad clicks and cost per site section of the restated landing pages."""
    flat = normalized(spark, tables_dir, "landing_page_report", keep_run_columns=True)
    sums = {m: F.sum(m) for m in ("clicks", "cost_micros")}
    return latest_run_rollup(flat, REPORTS["landing_page_report"], ["date_", "url_first_level"], sums, sums)


def ad_cost_per_visit_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ad clicks and cost beside the site traffic of the same utm source, medium and campaign.

    Both sides are aggregated first and then stacked, so that groups found on
    one side only stay in and NULL matches NULL.
    """
    keys = ["date_", *VISIT_UTM]
    flat = normalized(spark, tables_dir, "landing_page_report", keep_run_columns=True)
    sums = {m: F.sum(m) for m in ("clicks", "cost_micros")}
    ads = latest_run_rollup(flat, REPORTS["landing_page_report"], keys, sums, sums).withColumn("ads", F.lit(True))

    events = page_events(spark, tables_dir)
    fields = query_fields("url_params", VISIT_UTM)
    visits = events.select("date_", "event_id", "user_id", *[clean_string(fields[k]).alias(k) for k in VISIT_UTM])
    visits = visits.groupBy(*keys).agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("user_id") > 0, F.col("user_id"))).alias("users"),
    )

    def ad_sum(column: str) -> Column:
        return F.when(F.max("ads"), F.max(column)).otherwise(0)

    both = ads.unionByName(visits, allowMissingColumns=True).groupBy(*keys).agg(
        ad_sum("clicks").alias("ad_clicks"),
        ad_sum("cost_micros").alias("cost_micros"),
        F.coalesce(F.max("events"), F.lit(0)).alias("events"),
        F.coalesce(F.max("users"), F.lit(0)).alias("users"),
    )
    return both.withColumn("cost_per_event", F.try_divide(F.col("cost_micros").cast("double"), F.col("events").cast("double")))


def campaign_budget_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's daily cost and the budget last in force that day, from the restated campaign table."""
    flat = normalized(spark, tables_dir, "campaign_report", keep_run_columns=True)
    hour = F.col("hour").try_cast("bigint")
    in_force = F.max(F.when(F.col("budget").isNotNull(), F.struct(hour.isNotNull().alias("timed"), hour.alias("hour"), "budget")))
    out = latest_run_rollup(
        flat, REPORTS["campaign_report"], ["account_id", "id", "date_"],
        {"cost_micros": F.sum("cost_micros"), "budget": F.max("amount_micros")},
        {"cost_micros": F.sum("cost_micros"), "budget_micros": in_force["budget"]},
    )
    share = F.try_divide(F.col("cost_micros").cast("double"), F.col("budget_micros").cast("double"))
    return out.withColumn("budget_share", share)


def report_restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much later export runs changed the clicks and cost of each account and day.

    Covers the account-day-hour partitions that two or more runs hold, and
    compares the earliest run of each with its latest.
    """
    flat = normalized(spark, tables_dir, "campaign_report", keep_run_columns=True)
    partition = list(REPORTS["campaign_report"].partition_by)
    runs = flat.groupBy(*partition, *RUN_COLUMNS).agg(F.sum("clicks").alias("clicks"), F.sum("cost_micros").alias("cost_micros"))
    run = F.struct(run_order().alias("run"), "clicks", "cost_micros")
    held = runs.groupBy(*partition).agg(F.count("*").alias("runs"), F.min(run).alias("first"), F.max(run).alias("last"))
    return held.where("runs > 1").groupBy("account_id", "date_").agg(
        F.count("*").alias("hours"),
        F.sum("first.clicks").alias("first_clicks"),
        F.sum("first.cost_micros").alias("first_cost_micros"),
        F.sum("last.clicks").alias("last_clicks"),
        F.sum("last.cost_micros").alias("last_cost_micros"),
        F.max("last.run.t").alias("restated_at"),
    )


def export_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that each export run delivered to each of the six reports, and how many reports it missed."""
    rows = functools.reduce(DataFrame.unionByName, [
        read_table(spark, tables_dir, table).select("account_id", *RUN_COLUMNS, F.lit(name).alias("report"))
        for name, table in RUN_TABLES.items()])
    counts = rows.groupBy("account_id", "export_id").agg(
        F.max("exported_at").alias("exported_at"), *[F.count_if(F.col("report") == name).alias(name) for name in RUN_TABLES])
    missing = functools.reduce(Column.__add__, [(F.col(name) == 0).cast("int") for name in RUN_TABLES])
    return counts.withColumn("missing_reports", missing)


def fold_keyword(text: Column | str) -> Column:
    """A keyword without case, padding and leading '+' modifiers; NULL if no word is left."""
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(text, r"(?:^|[\x00-\x20])[+\x00-\x20]*", " ")
    return F.nullif(F.lower(F.trim(spaced)), F.lit(""))


def keyword_text_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks of each folded keyword text and how many spellings it has, latest export run per partition."""
    flat = normalized(spark, tables_dir, "keyword_report", keep_run_columns=True)
    clicks = {"clicks": F.sum("clicks")}
    texts = latest_run_rollup(flat, REPORTS["keyword_report"], ["text"], clicks, clicks)
    return texts.groupBy(fold_keyword("text").alias("keyword_text")).agg(
        F.sum("clicks").alias("clicks"), F.count("text").alias("variants"))


def keyword_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords that two or more ad groups of an account bid on, and the ad group that pays least per click."""
    flat = normalized(spark, tables_dir, "keyword_report", keep_run_columns=True)
    sums = {m: F.sum(m) for m in ("clicks", "cost_micros")}
    texts = latest_run_rollup(flat, REPORTS["keyword_report"], ["account_id", "text", "ad_group_id", "campaign_id"], sums, sums)
    bids = texts.withColumn("keyword_text", fold_keyword("text")).where("keyword_text IS NOT NULL AND ad_group_id IS NOT NULL")
    groups = bids.groupBy("account_id", "keyword_text", "ad_group_id").agg(
        F.collect_set("campaign_id").alias("campaigns"), *[F.sum(m).alias(m) for m in sums])  # an ad group is in one campaign or a few
    per_click = F.try_divide(F.col("cost_micros").cast("double"), F.col("clicks").cast("double"))
    cheapest = F.min(F.when((F.col("clicks") > 0) & per_click.isNotNull(), F.struct(per_click.alias("price"), "ad_group_id")))
    return groups.groupBy("account_id", "keyword_text").agg(
        F.count(F.lit(1)).alias("ad_groups"), F.size(F.array_distinct(F.flatten(F.collect_list("campaigns")))).cast("long").alias("campaigns"),
        *[F.sum(m).alias(m) for m in sums], cheapest["ad_group_id"].alias("cheapest_ad_group_id")).where("ad_groups > 1")


# Reference SQL (DuckDB).
LANDING_PAGE_SECTION_DAILY_SQL = f"""
SELECT date_, url_first_level, sum(clicks) AS clicks, sum(cost_micros) AS cost_micros
FROM ({LANDING_PAGES_RESTATED_SQL}) GROUP BY date_, url_first_level
"""

AD_COST_PER_VISIT_DAILY_SQL = f"""
WITH ads AS (SELECT date_, utm_source, utm_medium, utm_campaign, sum(clicks) AS ad_clicks, sum(cost_micros) AS cost_micros
             FROM ({LANDING_PAGES_RESTATED_SQL}) GROUP BY ALL),
     attributed AS (SELECT DISTINCT e.event_id, e.date_, e.user_id, {clean_sql('a.utm_source')} AS utm_source,
                           {clean_sql('a.utm_medium')} AS utm_medium, {clean_sql('a.utm_campaign')} AS utm_campaign
                    FROM page_events e JOIN ({URL_ATTRIBUTION_SQL}) a USING (event_id)),
     visits AS (SELECT date_, utm_source, utm_medium, utm_campaign, count(DISTINCT event_id) AS events,
                       count(DISTINCT CASE WHEN user_id > 0 THEN user_id END) AS users
                FROM attributed GROUP BY ALL),
     paired AS (SELECT coalesce(a.date_, v.date_) AS date_, coalesce(a.utm_source, v.utm_source) AS utm_source,
                       coalesce(a.utm_medium, v.utm_medium) AS utm_medium, coalesce(a.utm_campaign, v.utm_campaign) AS utm_campaign,
                       CASE WHEN a.ad_clicks IS NULL THEN 0 ELSE a.ad_clicks END AS ad_clicks,
                       CASE WHEN a.ad_clicks IS NULL THEN 0 ELSE a.cost_micros END AS cost_micros,
                       coalesce(v.events, 0) AS events, coalesce(v.users, 0) AS users
                FROM ads a FULL JOIN visits v
                  ON a.date_ IS NOT DISTINCT FROM v.date_ AND a.utm_source IS NOT DISTINCT FROM v.utm_source
                 AND a.utm_medium IS NOT DISTINCT FROM v.utm_medium AND a.utm_campaign IS NOT DISTINCT FROM v.utm_campaign)
SELECT *, CASE WHEN events > 0 THEN cost_micros / events END AS cost_per_event FROM paired
"""

_CAMPAIGN_HOURS = f"""
SELECT *, CASE WHEN raw_hour IS NULL THEN NULL ELSE format('{{:02d}}', raw_hour) END AS hour
FROM ({flat_sql('campaign_report', clean_sql('campaign.id') + ' AS id, segments.hour AS raw_hour, metrics.clicks AS clicks, '
                'metrics.costMicros AS cost_micros, campaignBudget.amountMicros AS amount_micros')})
"""

CAMPAIGN_BUDGET_PACING_SQL = f"""
WITH f AS ({_CAMPAIGN_HOURS}),
     l AS (SELECT * FROM f QUALIFY {latest_run_filter('account_id, date_, hour')}),
     d AS (SELECT account_id, id, date_, sum(cost_micros) AS cost_micros,
                  last(amount_micros ORDER BY raw_hour NULLS FIRST, amount_micros)
                    FILTER (WHERE amount_micros IS NOT NULL) AS budget_micros
           FROM l GROUP BY account_id, id, date_)
SELECT *, CASE WHEN budget_micros <> 0 THEN cost_micros / budget_micros END AS budget_share FROM d
"""

RESTATEMENT_IMPACT_SQL = f"""
WITH runs AS (SELECT account_id, date_, hour, exported_at, export_id, sum(clicks) AS clicks, sum(cost_micros) AS cost_micros
              FROM ({_CAMPAIGN_HOURS}) GROUP BY ALL),
     placed AS (SELECT *, row_number() OVER (PARTITION BY account_id, date_, hour ORDER BY exported_at, export_id) AS place,
                       count(*) OVER (PARTITION BY account_id, date_, hour) AS runs
                FROM runs)
SELECT account_id, date_, count(*) FILTER (WHERE place = 1) AS hours,
       sum(clicks) FILTER (WHERE place = 1) AS first_clicks, sum(cost_micros) FILTER (WHERE place = 1) AS first_cost_micros,
       sum(clicks) FILTER (WHERE place = runs) AS last_clicks, sum(cost_micros) FILTER (WHERE place = runs) AS last_cost_micros,
       max(exported_at) FILTER (WHERE place = runs) AS restated_at
FROM placed WHERE runs > 1 GROUP BY account_id, date_
"""

EXPORT_RUN_COVERAGE_SQL = f"""
WITH r AS ({' UNION ALL '.join(f"SELECT account_id, export_id, exported_at, '{name}' AS report FROM {table}"
                               for name, table in RUN_TABLES.items())})
SELECT account_id, export_id, max(exported_at) AS exported_at,
       {', '.join(f"count(*) FILTER (WHERE report = '{name}') AS {name}" for name in RUN_TABLES)},
       6 - count(DISTINCT report) AS missing_reports
FROM r GROUP BY account_id, export_id
"""

KEYWORD_TEXT_NORMALIZED_SQL = f"""
WITH f AS ({flat_sql('keyword_report', clean_sql('adGroupCriterion.keyword."text"') + ' AS "text", coalesce(metrics.clicks, 0) AS clicks')}),
     l AS (SELECT * FROM f QUALIFY {latest_run_filter('account_id, date_')}),
     w AS (SELECT "text", clicks, list_transform(regexp_split_to_array("text", '[\\x00-\\x20]+'),
                                                 lambda x: lower(regexp_replace(x, '^[+]+', ''))) AS words FROM l)
SELECT nullif(array_to_string(list_filter(words, lambda x: x <> ''), ' '), '') AS keyword_text,
       sum(clicks) AS clicks, count(DISTINCT "text") AS variants
FROM w GROUP BY 1
"""

KEYWORD_OVERLAP_SQL = f"""
WITH f AS ({flat_sql('keyword_report', clean_sql('adGroupCriterion.keyword."text"') + ' AS "text", ' + clean_sql('adGroup.id') + ' AS ad_group_id, '
                     + clean_sql('campaign.id') + ' AS campaign_id, coalesce(metrics.clicks, 0) AS clicks, coalesce(metrics.costMicros, 0) AS cost_micros')}),
     l AS (SELECT * FROM f QUALIFY {latest_run_filter('account_id, date_')}),
     k AS (SELECT *, nullif(array_to_string(list_filter(list_transform(regexp_split_to_array("text", '[\\x00-\\x20]+'),
                                            lambda x: lower(regexp_replace(x, '^[+]+', ''))), lambda x: x <> ''), ' '), '') AS keyword_text FROM l),
     g AS (SELECT account_id, keyword_text, ad_group_id, sum(clicks) AS c, sum(cost_micros) AS m FROM k GROUP BY ALL),
     b AS (SELECT * FROM g WHERE c > 0 AND ad_group_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY account_id, keyword_text ORDER BY m / c, ad_group_id) = 1)
SELECT k.account_id, k.keyword_text, count(DISTINCT k.ad_group_id) AS ad_groups, count(DISTINCT k.campaign_id) AS campaigns,
       sum(k.clicks) AS clicks, sum(k.cost_micros) AS cost_micros, any_value(b.ad_group_id) AS cheapest_ad_group_id
FROM k LEFT JOIN b ON k.account_id IS NOT DISTINCT FROM b.account_id AND k.keyword_text = b.keyword_text
WHERE k.keyword_text IS NOT NULL AND k.ad_group_id IS NOT NULL
GROUP BY k.account_id, k.keyword_text HAVING count(DISTINCT k.ad_group_id) > 1
"""
