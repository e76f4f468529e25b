"""Specifications of the six ad reports: declared leaves and their types,
prefixed roots, zero-filled columns, partition columns and per-report steps."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import types as T

from adtrail.functions.strings import pad_int, parse_date
from adtrail.functions.urls import (
    TRAFFIC_SOURCE_COLUMN,
    UTM_KEYS,
    attribution_columns,
    leftover_params_json,
    parse_query,
    url_path,
    url_query,
    url_section,
)
from adtrail.operators.conform import Leaf
from adtrail.operators.reports import ReportSpec


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _schema(ddl: str) -> T.StructType:
    """Declared report schema from ``root struct<leaf:type, ...>, ...`` text (two levels, simple leaf types)."""
    roots = []
    for root, body in re.findall(r"(\w+) struct<((?:[^<>]|<[^<>]*>)*)>", ddl):
        leaves = []
        for item in re.split(r",\s*(?![^<]*>)", body.strip()):
            name, dtype = item.strip().split(":", 1)
            leaves.append(T.StructField(name.strip(), _TYPES[dtype.strip()]))
        roots.append(T.StructField(root, T.StructType(leaves)))
    return T.StructType(roots)


def _pad_hour(cols: dict[str, Column]) -> dict[str, Column]:
    return {**cols, "hour": pad_int(cols["hour"])}


def _start_date(cols: dict[str, Column]) -> dict[str, Column]:
    return {**cols, "campaign_start_date": parse_date(cols["campaign_start_date"])}


LANDING_URL_COLUMNS = (TRAFFIC_SOURCE_COLUMN, *UTM_KEYS, "url_first_level", "url_params")


def _landing_urls(cols: dict[str, Column]) -> dict[str, Column]:
    """Section and attribution of the expanded URL: the path after its last '.com'
    gives the section; the text between its first and second '?' gives the
    traffic source, the utm columns and the leftover parameters as JSON."""
    url = cols["expanded_final_url"]
    parsed = parse_query(url_query(url))
    attrs = attribution_columns(parsed)
    return {
        **cols,
        **{k: attrs[k] for k in (TRAFFIC_SOURCE_COLUMN, *UTM_KEYS)},
        "url_first_level": url_section(url_path(url)),
        "url_params": leftover_params_json(parsed["params"]),
    }


CAMPAIGNS = ReportSpec(
    name="campaigns",
    schema=_schema(
        "campaign struct<id:string, name:string, status:string, campaignGroup:string, "
        "advertisingChannelType:string, baseCampaign:string, biddingStrategyType:string, "
        "experimentType:string, labels:array<string>>, "
        "metrics struct<allConversions:bigint, clicks:bigint, conversions:bigint, costMicros:bigint, "
        "impressions:bigint, searchImpressionShare:float, videoViews:bigint, viewThroughConversions:bigint>, "
        "campaignBudget struct<amountMicros:bigint>, "
        "segments struct<adNetworkType:string, date:string, hour:bigint>"
    ),
    zero_fill=("all_conversions", "conversions", "search_impression_share"),
    partition_by=("account_id", "date_", "hour"),
    step=_pad_hour,
)

AD_GROUPS = ReportSpec(
    name="ad_groups",
    schema=_schema(
        "campaign struct<baseCampaign:string, id:string, status:string>, "
        "adGroup struct<baseAdGroup:string, campaign:string, cpcBidMicros:bigint, id:string, "
        "labels:array<string>, name:string, status:string, targetCpaMicros:bigint>, "
        "metrics struct<absoluteTopImpressionPercentage:float, allConversions:bigint, bounceRate:float, "
        "clicks:bigint, conversions:bigint, costMicros:bigint, crossDeviceConversions:float, "
        "impressions:bigint, percentNewVisitors:float, searchImpressionShare:float, "
        "topImpressionPercentage:float, videoViews:bigint>, "
        "segments struct<date:string>"
    ),
    prefixed=("campaign",),
    zero_fill=(
        "cpc_bid_micros", "target_cpa_micros", "absolute_top_impression_percentage", "all_conversions",
        "bounce_rate", "clicks", "conversions", "cost_micros", "cross_device_conversions", "impressions",
        "percent_new_visitors", "search_impression_share", "top_impression_percentage", "video_views",
    ),
)

GENDER = ReportSpec(
    name="gender",
    schema=_schema(
        "campaign struct<id:string, name:string>, adGroup struct<id:string, name:string>, "
        "metrics struct<allConversions:bigint, clicks:bigint, costMicros:bigint, impressions:bigint>, "
        "segments struct<date:string>, genderView struct<resourceName:string>"
    ),
    prefixed=("campaign", "adGroup"),
    zero_fill=("all_conversions", "clicks", "cost_micros", "impressions"),
)

GEO = ReportSpec(
    name="geo",
    schema=_schema(
        "campaign struct<id:string, name:string, startDate:string>, adGroup struct<id:string, name:string>, "
        "metrics struct<allConversions:bigint, averageCpc:float, clicks:bigint, conversions:bigint, "
        "costMicros:bigint, crossDeviceConversions:float, ctr:float, impressions:bigint, "
        "interactions:bigint, videoViews:bigint, viewThroughConversions:bigint>, "
        "segments struct<date:string, device:string>, "
        "geographicView struct<countryCriterionId:string, locationType:string>"
    ),
    prefixed=("campaign", "adGroup"),
    zero_fill=(
        "all_conversions", "average_cpc", "clicks", "conversions", "cost_micros", "cross_device_conversions",
        "ctr", "impressions", "interactions", "video_views", "view_through_conversions",
    ),
    step=_start_date,
)

KEYWORDS = ReportSpec(
    name="keywords",
    schema=_schema(
        "campaign struct<baseCampaign:string, id:string, labels:array<string>, name:string, status:string>, "
        "adGroup struct<baseAdGroup:string, id:string, labels:array<string>, name:string, status:string, "
        "targetCpaMicros:bigint>, "
        "metrics struct<absoluteTopImpressionPercentage:float, allConversions:bigint, averageCost:float, "
        "averageCpc:float, clicks:bigint, costMicros:bigint, conversions:float, ctr:float, "
        "engagements:bigint, historicalCreativeQualityScore:string, "
        "historicalLandingPageQualityScore:string, historicalQualityScore:int, "
        "historicalSearchPredictedCtr:string, impressions:bigint, interactions:bigint, "
        "searchImpressionShare:float, searchTopImpressionShare:float, videoViews:bigint>, "
        "adGroupCriterion struct<criterionId:string>, segments struct<date:string>, "
        "keywordsView struct<resourceName:string>"
    ),
    prefixed=("campaign", "adGroup", "adGroupCriterion"),
    zero_fill=(
        "absolute_top_impression_percentage", "all_conversions", "average_cost", "average_cpc", "clicks",
        "cost_micros", "conversions", "ctr", "engagements", "historical_quality_score", "impressions",
        "interactions", "search_impression_share", "search_top_impression_share", "video_views",
    ),
    tail_leaves=(
        Leaf("adGroupCriterion", ("keyword", "text"), "text", T.StringType()),
        Leaf("adGroupCriterion", ("keyword", "matchType"), "match_type", T.StringType()),
    ),
)

LANDING_PAGES = ReportSpec(
    name="landing_pages",
    schema=_schema(
        "customer struct<id:string>, "
        "campaign struct<baseCampaign:string, id:string, name:string, servingStatus:string>, "
        "adGroup struct<baseAdGroup:string, campaign:string, id:string, labels:array<string>, name:string>, "
        "metrics struct<allConversions:bigint, averageCpc:float, clicks:bigint, conversions:bigint, "
        "costMicros:bigint, engagements:bigint, impressions:bigint, videoViews:bigint>, "
        "segments struct<adNetworkType:string, date:string, device:string>, "
        "landingPageView struct<unexpandedFinalUrl:string, resourceName:string>, "
        "expandedLandingPageView struct<expandedFinalUrl:string>"
    ),
    prefixed=("customer", "campaign", "adGroup"),
    zero_fill=(
        "all_conversions", "average_cpc", "clicks", "conversions", "engagements", "impressions", "video_views",
    ),
    added_columns=LANDING_URL_COLUMNS,
    step=_landing_urls,
)

# Report specifications by the name of their export table.
REPORTS = {
    "campaign_report": CAMPAIGNS,
    "ad_group_report": AD_GROUPS,
    "gender_report": GENDER,
    "geo_report": GEO,
    "keyword_report": KEYWORDS,
    "landing_page_report": LANDING_PAGES,
}
