"""Plans that analyze prospects and their progress through the sales funnel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import lead_edits
from storepulse.plans.defaults import EXPORT_DATE
from storepulse.reports import leads, sketches
from storepulse.sources.sheets import DEALS, LEADS, VISITS
from storepulse.sources.tables import Tables


def lead_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each lead's visits, sales and days to close."""
    return leads.build_lead_journeys(
        *Tables(spark, folder).sheets(LEADS, VISITS, DEALS)
    )


def lead_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the leads converted within 30, 60 and 90 days per monthly cohort and channel."""
    return leads.compute_cohort_conversion(*Tables(spark, folder).sheets(LEADS, DEALS))


def conversion_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the funnel by channel, customer type and model of interest, with all subtotals."""
    return leads.conversion_cube(Tables(spark, folder).leads)


def follow_up_list(
    spark: SparkSession, folder: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """List prospects who were interested at their latest visit and haven't bought."""
    return leads.find_follow_up_leads(
        *Tables(spark, folder).sheets(VISITS, DEALS), run_date
    )


def lead_stage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals that each lead spent in each stage."""
    return lead_edits.build_stage_history(Tables(spark, folder).edits)


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long leads stay in each stage, to identify funnel bottlenecks."""
    return leads.stage_durations(lead_stage_history(spark, folder))


def prospect_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate leads into prospects by shared phone numbers or email addresses."""
    return leads.group_leads_by_contact(Tables(spark, folder).leads)


def approx_distinct_prospects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct prospect count per store, per month and overall."""
    return sketches.estimate_distinct_prospects(Tables(spark, folder).leads)
