"""Plans that measure the sheets' data quality and its impact on the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import cleaning, funnel
from storepulse.operators.skew import union_all
from storepulse.plans.defaults import resolve_output_tables, publish
from storepulse.reports import quality, store_names, stores
from storepulse.sources.sheets import DEALS, KPIS, LEADS, RESULTS, VISITS
from storepulse.sources.tables import Tables
from storepulse.storage.table_set import TableWrite, partitioned_write


def typed_leads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the leads as a typed table for analysts, partitioned by creation month."""
    typed_df = cleaning.typed_leads(Tables(spark, folder).leads)
    return publish("typed_leads", partitioned_write(typed_df, "created_month"), output)


def rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows rejected by cleaning and the funnel, and list each with its reason."""
    rejected = quality.rejected_rows(
        *Tables(spark, folder).sheets(RESULTS, KPIS, LEADS, VISITS)
    )
    quarantine = resolve_output_tables(spark, output)
    quarantine.commit(
        {f"{table}_rejected": TableWrite(df) for table, df in rejected.items()}
    )
    return union_all(
        quarantine.read(f"{table}_rejected").selectExpr(
            f"'{table}' AS dataset", "reason", "tienda", "cell"
        )
        for table in rejected
    )


def cell_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing and unparseable cells in each column of the five sheets."""
    return quality.profile_columns(Tables(spark, folder).export)


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each store's sales across monthly results, won leads and closed sales."""
    return stores.sales_reconciliation(
        *Tables(spark, folder).sheets(RESULTS, LEADS, DEALS)
    )


def store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which sheets contain each store, and whether the funnel and store rules cover it."""
    return stores.compute_store_coverage(Tables(spark, folder).export)


def store_name_variants(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the store name variants that differ only in case, accents or whitespace."""
    variants = store_names.find_name_variants(Tables(spark, folder).export)
    return publish("store_name_variants", TableWrite(variants), output)


def store_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match misspelled store names in leads and visits to known stores."""
    results, *other_sheets = Tables(spark, folder).sheets(RESULTS, LEADS, VISITS)
    return store_names.fuzzy_match_names(results, other_sheets)


def corrected_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute conversion rates after correcting misspelled store names in leads and visits."""
    results, *other_sheets = Tables(spark, folder).sheets(RESULTS, LEADS, VISITS)
    matches = store_names.fuzzy_match_names(results, other_sheets)
    corrections = store_names.build_name_corrections(
        matches, store_names.find_name_variants([results, *other_sheets])
    )
    leads, visits = (
        store_names.apply_name_corrections(df, corrections) for df in other_sheets
    )
    return funnel.conversion_rates(funnel.store_funnel(leads, visits))
