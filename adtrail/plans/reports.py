"""Ad-report jobs: normalize each export into its flat table, restate tables
by export run, and the daily rollups read from the restated tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.json import infer_text_types, json_to_columns
from adtrail.functions.naming import snake_name
from adtrail.operators.conform import flatten_to_schema as flatten_to_leaves
from adtrail.operators.gaps import daily_gaps
from adtrail.operators.reports import RUN_COLUMNS, ReportSpec, normalize_report, report_schema
from adtrail.operators.restate import apply_export_runs, latest_run_rows
from adtrail.plans.report_specs import REPORTS
from adtrail.session import new_work_path
from adtrail.sql_snippets import (
    clean_sql,
    date_sql,
    integer_text_sql,
    latest_run_filter,
    query_fields_sql,
    section_sql,
    strip_sql,
)
from adtrail.sources.published import PublishedTable
from adtrail.sources.tables import (
    read_parquet_drifted,
    read_parquet_merged,
    spread_input,
    table_path,
)


def normalized(spark: SparkSession, tables_dir: str, table: str, keep_run_columns: bool = False) -> DataFrame:
    """Flat rows of one export table (no write); few-split inputs are spread over the cores first."""
    parts = [normalize_report(spread_input(raw), REPORTS[table], keep_run_columns=keep_run_columns)
             for raw in read_parquet_drifted(spark, table_path(tables_dir, table))]
    return functools.reduce(DataFrame.unionByName, parts)


def report_table(spark: SparkSession, spec: ReportSpec, path: str) -> PublishedTable:
    """The published table of a report, with its declared column types and order."""
    return PublishedTable(spark, path, report_schema(spark, spec), spec.partition_by)


def report_job(spark: SparkSession, tables_dir: str, table: str, out_path: str | None = None) -> DataFrame:
    """Normalize an export table, replace the partitions it holds, and return the written table."""
    spec = REPORTS[table]
    written = report_table(spark, spec, out_path or new_work_path(spark, f"report_{spec.name}"))
    written.replace(normalized(spark, tables_dir, table))
    return written.read()


def report_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly campaign facts: 22 typed, cleaned columns partitioned by account, day and hour."""
    return report_job(spark, tables_dir, "campaign_report")


def report_ad_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ad-group facts with bids: 25 columns partitioned by account and day."""
    return report_job(spark, tables_dir, "ad_group_report")


def report_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gender-view facts: 11 columns partitioned by account and day."""
    return report_job(spark, tables_dir, "gender_report")


def report_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily facts per country, location type and device: 21 columns."""
    return report_job(spark, tables_dir, "geo_report")


def report_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily keyword facts with text, match type and quality scores: 35 columns."""
    return report_job(spark, tables_dir, "keyword_report")


def report_landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily landing-page facts with site section and campaign attribution: 33 columns."""
    return report_job(spark, tables_dir, "landing_page_report")


def restated_table(spark: SparkSession, tables_dir: str, table: str, path: str | None = None) -> PublishedTable:
    """Apply every export run of a table that isn't applied yet, and return the final table."""
    spec = REPORTS[table]
    written = report_table(spark, spec, path or new_work_path(spark, f"restated_{spec.name}"))
    apply_export_runs(normalized(spark, tables_dir, table, keep_run_columns=True), written)
    return written


def report_campaigns_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign table after every export run replaced the account-day-hour partitions it holds."""
    return restated_table(spark, tables_dir, "campaign_report").read()


def report_landing_pages_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-page table after every export run replaced the account-day partitions it holds."""
    return restated_table(spark, tables_dir, "landing_page_report").read()


def latest_run_rollup(flat: DataFrame, spec: ReportSpec, group_by: list[str], partial: dict, final: dict) -> DataFrame:
    """Aggregate the restated rows without writing them: pre-aggregate per
    (partition, run, group), keep each partition's latest run, then combine.
    The shuffle carries aggregates, not raw rows."""
    part = list(spec.partition_by)
    keys = part + [g for g in group_by if g not in part]
    pre = flat.groupBy(*keys, *RUN_COLUMNS).agg(*[e.alias(n) for n, e in partial.items()])
    kept = latest_run_rows(pre, part)
    return kept.groupBy(*group_by).agg(*[e.alias(n) for n, e in final.items()])


def report_daily_campaign_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivery totals per account and campaign from the restated campaign table."""
    flat = normalized(spark, tables_dir, "campaign_report", keep_run_columns=True)
    metrics = ["impressions", "clicks", "cost_micros", "conversions"]
    out = latest_run_rollup(
        flat, REPORTS["campaign_report"], ["account_id", "id", "date_"],
        {m: F.sum(m) for m in metrics},
        {**{m: F.sum(m) for m in metrics}, "hours": F.count_distinct("hour")},
    )
    return out.select("account_id", "id", "date_", *metrics, F.col("hours").cast("bigint"))


def geo_device_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks, impressions and cost per country and device, latest export run per partition."""
    flat = normalized(spark, tables_dir, "geo_report", keep_run_columns=True)
    metrics = ["clicks", "impressions", "cost_micros"]
    return latest_run_rollup(
        flat, REPORTS["geo_report"], ["date_", "country_criterion_id", "device"],
        {**{m: F.sum(m) for m in metrics}, "rows": F.count(F.lit(1))},
        {**{m: F.sum(m) for m in metrics}, "rows": F.sum("rows")},
    )


def keyword_match_type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily keyword clicks, cost and mean positive quality score per match type."""
    flat = normalized(spark, tables_dir, "keyword_report", keep_run_columns=True)
    q = F.col("historical_quality_score")
    out = latest_run_rollup(
        flat, REPORTS["keyword_report"], ["date_", "match_type"],
        {"clicks": F.sum("clicks"), "cost_micros": F.sum("cost_micros"),
         "q_sum": F.sum(F.when(q > 0, q).cast("bigint")), "q_n": F.count(F.when(q > 0, q))},
        {"clicks": F.sum("clicks"), "cost_micros": F.sum("cost_micros"),
         "q_sum": F.sum("q_sum"), "q_n": F.sum("q_n")},
    )
    return out.select(
        "date_", "match_type", "clicks", "cost_micros",
        F.when(F.col("q_n") > 0, F.col("q_sum") / F.col("q_n")).cast("double").alias("avg_quality_score"),
    )


def landing_page_utm_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ad clicks, impressions and cost per utm source and medium from the restated landing pages."""
    flat = normalized(spark, tables_dir, "landing_page_report", keep_run_columns=True)
    metrics = ["clicks", "impressions", "cost_micros"]
    return latest_run_rollup(
        flat, REPORTS["landing_page_report"], ["date_", "utm_source", "utm_medium"],
        {m: F.sum(m) for m in metrics}, {m: F.sum(m) for m in metrics},
    )


def report_partition_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each account's daily campaign partitions: the last date before each run of missing days."""
    flat = normalized(spark, tables_dir, "campaign_report")
    return daily_gaps(flat, ["account_id"], "date_")


# Reference SQL (DuckDB) of the rollups and gaps above, restating the report
# rules for the columns they read.
def flat_sql(table: str, columns: str) -> str:
    return f"SELECT {clean_sql('account_id')} AS account_id, export_id, exported_at, " \
           f"{date_sql('segments.\"date\"')} AS date_, {columns} FROM {table}"


GEO_DEVICE_DAILY_SPEND_SQL = f"""
WITH f AS ({flat_sql('geo_report', clean_sql('geographicView.countryCriterionId') + ' AS country_criterion_id, '
                       + clean_sql('segments.device') + ' AS device, coalesce(metrics.clicks, 0) AS clicks, '
                       'coalesce(metrics.impressions, 0) AS impressions, coalesce(metrics.costMicros, 0) AS cost_micros')}),
     l AS (SELECT * FROM f QUALIFY {latest_run_filter('account_id, date_')})
SELECT date_, country_criterion_id, device, sum(clicks) AS clicks, sum(impressions) AS impressions,
       sum(cost_micros) AS cost_micros, count(*) AS rows
FROM l GROUP BY date_, country_criterion_id, device
"""

KEYWORD_MATCH_TYPE_DAILY_SQL = f"""
WITH f AS ({flat_sql('keyword_report', clean_sql('adGroupCriterion.keyword.matchType') + ' AS match_type, '
                       'coalesce(metrics.clicks, 0) AS clicks, coalesce(metrics.costMicros, 0) AS cost_micros, '
                       'coalesce(metrics.historicalQualityScore, 0) AS q')}),
     l AS (SELECT * FROM f QUALIFY {latest_run_filter('account_id, date_')})
SELECT date_, match_type, sum(clicks) AS clicks, sum(cost_micros) AS cost_micros,
       avg(q) FILTER (WHERE q > 0) AS avg_quality_score
FROM l GROUP BY date_, match_type
"""

CAMPAIGN_DAILY_TOTALS_SQL = f"""
WITH f AS ({flat_sql('campaign_report', clean_sql('campaign.id') + ' AS id, '
                       "CASE WHEN segments.hour IS NULL THEN NULL ELSE format('{:02d}', segments.hour) END AS hour, "
                       'metrics.impressions AS impressions, metrics.clicks AS clicks, metrics.costMicros AS cost_micros, '
                       'coalesce(TRY_CAST(trunc(metrics.conversions) AS BIGINT), 0) AS conversions')}),
     l AS (SELECT * FROM f QUALIFY {latest_run_filter('account_id, date_, hour')})
SELECT account_id, id, date_, sum(impressions) AS impressions, sum(clicks) AS clicks,
       sum(cost_micros) AS cost_micros, sum(conversions) AS conversions, count(DISTINCT hour) AS hours
FROM l GROUP BY account_id, id, date_
"""

CAMPAIGN_PARTITION_GAPS_SQL = f"""
WITH f AS ({flat_sql('campaign_report', '1 AS one')}),
     d AS (SELECT DISTINCT account_id, date_ FROM f WHERE date_ IS NOT NULL),
     n AS (SELECT account_id, date_ AS last_date,
                  lead(date_) OVER (PARTITION BY account_id ORDER BY date_) AS next_date FROM d)
SELECT account_id, last_date FROM n WHERE date_diff('day', last_date, next_date) > 1
"""


def flatten_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign export leaves lifted and typed to the declared flat schema, before
    zero-filling and cleaning: shows how raw values map to their declared types."""
    raw = read_parquet_merged(spark, table_path(tables_dir, "campaign_report"))
    spec = REPORTS["campaign_report"]
    return flatten_to_leaves(raw, spec.leaves, keep=["account_id", "export_id", "exported_at"])


def url_params_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leftover landing-page URL parameters promoted to one typed column per key.

    The key set and types are inferred over the whole table from the JSON of
    the parameters not already promoted to attribution columns; each distinct
    expanded URL then gets one column per inferred key.
    """
    flat = normalized(spark, tables_dir, "landing_page_report").select("expanded_final_url", "url_params").distinct()
    fields: dict[str, tuple[list[str], T.DataType]] = {}
    for key in infer_text_types(flat, "url_params").fields:
        name = first = f"param_{snake_name(key.name)}"
        number = 1
        while name.lower() in {known.lower() for known in fields}:  # keys that differ in case or separators only
            number += 1
            name = f"{first}_{number}"
        fields[name] = ([key.name], key.dataType)
    return json_to_columns(flat, "url_params", fields)

LANDING_PAGE_UTM_DAILY_SQL = f"""
WITH f AS (
  SELECT {clean_sql('account_id')} AS account_id, export_id, exported_at,
         {date_sql('segments."date"')} AS date_,
         coalesce(metrics.clicks, 0) AS clicks, coalesce(metrics.impressions, 0) AS impressions,
         {integer_text_sql('metrics.costMicros')} AS cost_micros,
         CASE WHEN position('?' IN expandedLandingPageView.expandedFinalUrl) > 0
              THEN string_split(expandedLandingPageView.expandedFinalUrl, '?')[2] END AS q
  FROM landing_page_report),
     a AS (SELECT * FROM ({query_fields_sql('f', ('utm_source', 'utm_medium'), q='q')})),
     l AS (SELECT * FROM a QUALIFY {latest_run_filter('account_id, date_')})
SELECT date_, {clean_sql('utm_source')} AS utm_source, {clean_sql('utm_medium')} AS utm_medium,
       sum(clicks) AS clicks, sum(impressions) AS impressions, sum(cost_micros) AS cost_micros
FROM l GROUP BY ALL
"""


def _zero(expr: str, sql_type: str = "BIGINT") -> str:
    return f"coalesce(CAST({expr} AS {sql_type}), CAST(0 AS {sql_type}))"


GENDER_REPORT_SQL = f"""
SELECT {clean_sql('campaign.id')} AS campaign_id, {clean_sql('campaign.name')} AS campaign_name,
       {clean_sql('adGroup.id')} AS ad_group_id, {clean_sql('adGroup.name')} AS ad_group_name,
       {_zero('metrics.allConversions')} AS all_conversions, {_zero('metrics.clicks')} AS clicks,
       {_zero('metrics.costMicros')} AS cost_micros, {_zero('metrics.impressions')} AS impressions,
       {date_sql('segments."date"')} AS date_, {clean_sql('genderView.resourceName')} AS resource_name,
       {clean_sql('account_id')} AS account_id
FROM gender_report
"""

GEO_REPORT_SQL = f"""
SELECT {clean_sql('campaign.id')} AS campaign_id, {clean_sql('campaign.name')} AS campaign_name,
       {date_sql('campaign.startDate')} AS campaign_start_date,
       {clean_sql('adGroup.id')} AS ad_group_id, {clean_sql('adGroup.name')} AS ad_group_name,
       {_zero('metrics.allConversions')} AS all_conversions, {_zero('metrics.averageCpc', 'FLOAT')} AS average_cpc,
       {_zero('metrics.clicks')} AS clicks,
       {_zero('TRY_CAST(trunc(metrics.conversions) AS BIGINT)')} AS conversions,
       {_zero('metrics.costMicros')} AS cost_micros,
       {_zero('metrics.crossDeviceConversions', 'FLOAT')} AS cross_device_conversions,
       {_zero('metrics.ctr', 'FLOAT')} AS ctr, {_zero('metrics.impressions')} AS impressions,
       {_zero('metrics.interactions')} AS interactions, {_zero('metrics.videoViews')} AS video_views,
       {_zero('metrics.viewThroughConversions')} AS view_through_conversions,
       {date_sql('segments."date"')} AS date_, {clean_sql('segments.device')} AS device,
       {clean_sql('geographicView.countryCriterionId')} AS country_criterion_id,
       {clean_sql('geographicView.locationType')} AS location_type, {clean_sql('account_id')} AS account_id
FROM geo_report
"""


def _labels(expr: str) -> str:
    return clean_sql(f"CASE WHEN {expr} IS NULL THEN NULL ELSE CAST(to_json({expr}) AS VARCHAR) END")


def _trunc(expr: str) -> str:
    return _zero(f"TRY_CAST(trunc({expr}) AS BIGINT)")


AD_GROUP_REPORT_SQL = f"""
SELECT {clean_sql('campaign.baseCampaign')} AS campaign_base_campaign, {clean_sql('campaign.id')} AS campaign_id,
       {clean_sql('campaign.status')} AS campaign_status, {clean_sql('adGroup.baseAdGroup')} AS base_ad_group,
       {clean_sql('adGroup.campaign')} AS campaign, {_zero(integer_text_sql('adGroup.cpcBidMicros'))} AS cpc_bid_micros,
       {clean_sql('adGroup.id')} AS id, {_labels('adGroup.labels')} AS labels, {clean_sql('adGroup.name')} AS name,
       {clean_sql('adGroup.status')} AS status, {_zero('adGroup.targetCpaMicros')} AS target_cpa_micros,
       {_zero('metrics.absoluteTopImpressionPercentage', 'FLOAT')} AS absolute_top_impression_percentage,
       {_zero('metrics.allConversions')} AS all_conversions, {_zero('metrics.bounceRate', 'FLOAT')} AS bounce_rate,
       {_zero('metrics.clicks')} AS clicks, {_trunc('metrics.conversions')} AS conversions,
       {_zero('metrics.costMicros')} AS cost_micros,
       {_zero('metrics.crossDeviceConversions', 'FLOAT')} AS cross_device_conversions,
       {_zero('metrics.impressions')} AS impressions, {_zero('metrics.percentNewVisitors', 'FLOAT')} AS percent_new_visitors,
       {_zero('metrics.searchImpressionShare', 'FLOAT')} AS search_impression_share,
       {_zero('metrics.topImpressionPercentage', 'FLOAT')} AS top_impression_percentage,
       CAST(0 AS BIGINT) AS video_views,
       {date_sql('segments."date"')} AS date_, {clean_sql('account_id')} AS account_id
FROM ad_group_report
"""

CAMPAIGN_REPORT_SQL = f"""
SELECT {clean_sql('campaign.id')} AS id, {clean_sql('campaign.name')} AS name, {clean_sql('campaign.status')} AS status,
       {clean_sql('campaign.campaignGroup')} AS campaign_group,
       {clean_sql('campaign.advertisingChannelType')} AS advertising_channel_type,
       {clean_sql('campaign.baseCampaign')} AS base_campaign,
       {clean_sql('campaign.biddingStrategyType')} AS bidding_strategy_type,
       {clean_sql('campaign.experimentType')} AS experiment_type, {_labels('campaign.labels')} AS labels,
       {_trunc('metrics.allConversions')} AS all_conversions, metrics.clicks AS clicks,
       {_trunc('metrics.conversions')} AS conversions, metrics.costMicros AS cost_micros,
       metrics.impressions AS impressions,
       {_zero('metrics.searchImpressionShare', 'FLOAT')} AS search_impression_share,
       metrics.videoViews AS video_views, metrics.viewThroughConversions AS view_through_conversions,
       campaignBudget.amountMicros AS amount_micros, {clean_sql('segments.adNetworkType')} AS ad_network_type,
       {date_sql('segments."date"')} AS date_,
       CASE WHEN segments.hour IS NULL THEN NULL ELSE format('{{:02d}}', segments.hour) END AS hour,
       {clean_sql('account_id')} AS account_id
FROM campaign_report
"""

KEYWORD_REPORT_SQL = f"""
SELECT {clean_sql('campaign.baseCampaign')} AS campaign_base_campaign, {clean_sql('campaign.id')} AS campaign_id,
       {_labels('campaign.labels')} AS campaign_labels, {clean_sql('campaign.name')} AS campaign_name,
       {clean_sql('campaign.status')} AS campaign_status, {clean_sql('adGroup.baseAdGroup')} AS ad_group_base_ad_group,
       {clean_sql('adGroup.id')} AS ad_group_id, {_labels('adGroup.labels')} AS ad_group_labels,
       {clean_sql('adGroup.name')} AS ad_group_name, {clean_sql('adGroup.status')} AS ad_group_status,
       adGroup.targetCpaMicros AS ad_group_target_cpa_micros,
       {_zero('metrics.absoluteTopImpressionPercentage', 'FLOAT')} AS absolute_top_impression_percentage,
       {_zero('metrics.allConversions')} AS all_conversions, {_zero('metrics.averageCost', 'FLOAT')} AS average_cost,
       {_zero('metrics.averageCpc', 'FLOAT')} AS average_cpc, {_zero('metrics.clicks')} AS clicks,
       {_zero('metrics.costMicros')} AS cost_micros, {_zero('metrics.conversions', 'FLOAT')} AS conversions,
       {_zero('metrics.ctr', 'FLOAT')} AS ctr, {_zero('metrics.engagements')} AS engagements,
       {clean_sql('metrics.historicalCreativeQualityScore')} AS historical_creative_quality_score,
       {clean_sql('metrics.historicalLandingPageQualityScore')} AS historical_landing_page_quality_score,
       {_zero('metrics.historicalQualityScore', 'INTEGER')} AS historical_quality_score,
       {clean_sql('metrics.historicalSearchPredictedCtr')} AS historical_search_predicted_ctr,
       {_zero('metrics.impressions')} AS impressions, {_zero('metrics.interactions')} AS interactions,
       {_zero('metrics.searchImpressionShare', 'FLOAT')} AS search_impression_share,
       {_zero('metrics.searchTopImpressionShare', 'FLOAT')} AS search_top_impression_share,
       {_zero('metrics.videoViews')} AS video_views,
       {clean_sql('adGroupCriterion.criterionId')} AS ad_group_criterion_criterion_id,
       {date_sql('segments."date"')} AS date_, {clean_sql('keywordsView.resourceName')} AS resource_name,
       {clean_sql('account_id')} AS account_id, {clean_sql('adGroupCriterion.keyword."text"')} AS "text",
       {clean_sql('adGroupCriterion.keyword.matchType')} AS match_type
FROM keyword_report
"""

_PROMOTED = "('source', 'traffic_source_param', 'utm_source', 'utm_medium', 'utm_campaign', 'utm_term', 'utm_content')"

LANDING_PAGE_REPORT_SQL = f"""
WITH raw AS (
  SELECT *, expandedLandingPageView.expandedFinalUrl AS u,
         CASE WHEN position('?' IN expandedLandingPageView.expandedFinalUrl) > 0
              THEN string_split(expandedLandingPageView.expandedFinalUrl, '?')[2] END AS q
  FROM landing_page_report),
     parsed AS (SELECT * FROM ({query_fields_sql('raw', ('source', 'utm_source', 'utm_medium', 'utm_campaign', 'utm_term', 'utm_content'), q='q')})),
     pairs AS (
       SELECT *, list_transform(string_split(regexp_replace({strip_sql("regexp_extract(q, '([^?]+)[?]*$', 1)")},
                                  '[\\x00-\\x20]*&[\\x00-\\x20]*', '&', 'g'), '&'),
                                lambda e: string_split(e, '=')) AS kv
       FROM parsed)
SELECT {clean_sql('customer.id')} AS customer_id, {clean_sql('campaign.baseCampaign')} AS campaign_base_campaign,
       {clean_sql('campaign.id')} AS campaign_id, {clean_sql('campaign.name')} AS campaign_name,
       {clean_sql('campaign.servingStatus')} AS campaign_serving_status,
       {clean_sql('adGroup.baseAdGroup')} AS ad_group_base_ad_group, {clean_sql('adGroup.campaign')} AS ad_group_campaign,
       {clean_sql('adGroup.id')} AS ad_group_id, {_labels('adGroup.labels')} AS ad_group_labels,
       {clean_sql('adGroup.name')} AS ad_group_name,
       {_zero('metrics.allConversions')} AS all_conversions, {_zero('metrics.averageCpc', 'FLOAT')} AS average_cpc,
       {_zero('metrics.clicks')} AS clicks, {_trunc('metrics.conversions')} AS conversions,
       {integer_text_sql('metrics.costMicros')} AS cost_micros, {_zero('metrics.engagements')} AS engagements,
       {_zero('metrics.impressions')} AS impressions, {_zero('metrics.videoViews')} AS video_views,
       {clean_sql('segments.adNetworkType')} AS ad_network_type, {date_sql('segments."date"')} AS date_,
       {clean_sql('segments.device')} AS device, {clean_sql('landingPageView.unexpandedFinalUrl')} AS unexpanded_final_url,
       {clean_sql('landingPageView.resourceName')} AS resource_name, {clean_sql('u')} AS expanded_final_url,
       {clean_sql('account_id')} AS account_id, {clean_sql('source')} AS traffic_source_param,
       {clean_sql('utm_source')} AS utm_source, {clean_sql('utm_medium')} AS utm_medium,
       {clean_sql('utm_campaign')} AS utm_campaign, {clean_sql('utm_term')} AS utm_term,
       {clean_sql('utm_content')} AS utm_content,
       {section_sql("CASE WHEN u IS NULL THEN NULL WHEN position('.com' IN u) > 0 THEN split_part(u, '.com', -1) ELSE '' END")}
         AS url_first_level,
       {clean_sql("""CASE WHEN blank THEN NULL
             WHEN malformed THEN CAST(json_object('url_params_row', q) AS VARCHAR)
             ELSE CAST(to_json(map_from_entries(list_transform(
                    list_sort(list_filter(kv, lambda p: p[1] NOT IN """ + _PROMOTED + """)),
                    lambda p: {'k': p[1], 'v': p[2]}))) AS VARCHAR) END""")} AS url_params
FROM pairs
"""


def _restated_sql(report_sql: str, table: str, partition: str) -> str:
    """Rows of the latest export run holding each partition, from a report statement."""
    with_runs = report_sql.replace(f"FROM {table}", f", export_id AS _run, exported_at AS _run_at FROM {table}")
    with_runs = with_runs.replace("FROM pairs", ", export_id AS _run, exported_at AS _run_at FROM pairs")
    return f"""
SELECT * EXCLUDE (_run, _run_at) FROM ({with_runs})
QUALIFY _run = first_value(_run) OVER (PARTITION BY {partition} ORDER BY _run_at DESC, _run DESC)
"""


CAMPAIGNS_RESTATED_SQL = _restated_sql(CAMPAIGN_REPORT_SQL, "campaign_report", "account_id, date_, hour")
LANDING_PAGES_RESTATED_SQL = _restated_sql(LANDING_PAGE_REPORT_SQL, "landing_page_report", "account_id, date_")
