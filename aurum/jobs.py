"""Runnable jobs: each reads the stored tables under a folder and returns a result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``trades.parquet``, ``accounts.parquet`` and the raw export line tables, and
returns a lazy ``DataFrame``.  The analysis parameters use the defaults of
the plan functions; call those directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.plans import (
    acquisition,
    activity,
    approximate,
    cohorts,
    curation,
    funnel,
    history,
    models,
    pipeline,
    quality,
    revenue,
    segments,
)
from aurum.session import prepare, run_folder
from aurum.sources import exports, ingest
from aurum.sources.tables import ACCOUNTS, ORDER_EXPORTS, TRADES, USER_EXPORTS, read_table, table_path


def _trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, TRADES)


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, ACCOUNTS)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention(_trades(spark, folder))


def retention_grid(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_grid(cohorts.cohort_retention(_trades(spark, folder)))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.monthly_cohort_retention(_trades(spark, folder))


def cohort_cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_cumulative_revenue(_trades(spark, folder))


def channel_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.channel_cohort_retention(_trades(spark, folder), _accounts(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.conversion_funnel(_accounts(spark, folder), _trades(spark, folder))


def funnel_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.funnel_dropoff(
        funnel.conversion_funnel(_accounts(spark, folder), _trades(spark, folder))
    )


def days_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.days_to_second_order(_accounts(spark, folder), _trades(spark, folder))


def acquisition_channel_value(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.acquisition_channel_value(_accounts(spark, folder), _trades(spark, folder))


def activation_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.activation_lag_percentiles(_accounts(spark, folder), _trades(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue(_trades(spark, folder))


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.channel_revenue(_trades(spark, folder))


def value_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.value_tiers(_trades(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.daily_revenue(_trades(spark, folder))


def channel_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.channel_monthly_revenue(_trades(spark, folder))


def daily_gold_price(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.daily_gold_price(_trades(spark, folder))


def revenue_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_month_over_month(_trades(spark, folder))


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_running_total(_trades(spark, folder))


def fee_rate_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.fee_rate_breakdown(_trades(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_concentration(_trades(spark, folder))


def top_traders_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_traders_monthly(_trades(spark, folder))


def hourly_weekday_activity(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.hourly_weekday_activity(_trades(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_segments(_trades(spark, folder))


def user_rfm_labels(spark: SparkSession, folder: str) -> DataFrame:
    return segments.user_rfm_labels(_trades(spark, folder))


def rfm_quintile_scores(spark: SparkSession, folder: str) -> DataFrame:
    return segments.rfm_quintile_scores(_trades(spark, folder))


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_transitions(_trades(spark, folder))


def verification_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return segments.verification_comparison(_accounts(spark, folder), _trades(spark, folder))


def verification_comparison_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return segments.verification_comparison_by_user(
        _accounts(spark, folder), _trades(spark, folder)
    )


def verification_trading_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return segments.verification_trading_comparison(
        _accounts(spark, folder), _trades(spark, folder)
    )


def demographic_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return segments.demographic_breakdown(_accounts(spark, folder))


def tier_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return segments.tier_channel_mix(_trades(spark, folder), _accounts(spark, folder))


def deposit_withdrawal_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segments.deposit_withdrawal_summary(_accounts(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_profile(_accounts(spark, folder), _trades(spark, folder))


def channel_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return segments.channel_crosstab(_accounts(spark, folder), _trades(spark, folder))


def user_order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_order_rollup(_trades(spark, folder))


def user_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_monthly_activity(_trades(spark, folder))


def new_vs_returning_traders(spark: SparkSession, folder: str) -> DataFrame:
    return activity.new_vs_returning_traders(_trades(spark, folder))


def reactivated_traders(spark: SparkSession, folder: str) -> DataFrame:
    return activity.reactivated_traders(_trades(spark, folder))


def rolling_active_traders(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_active_traders(_trades(spark, folder))


def inter_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return activity.inter_order_gaps(_trades(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_summary(_trades(spark, folder), _accounts(spark, folder))


def timestamp_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.timestamp_profile(_trades(spark, folder), _accounts(spark, folder))


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_orders(_trades(spark, folder))


def orphan_trades(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_trades(_trades(spark, folder), _accounts(spark, folder))


def trade_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trade_value_mismatch(_trades(spark, folder))


def profile_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_order_reconciliation(_accounts(spark, folder), _trades(spark, folder))


def orders_before_registration(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orders_before_registration(_accounts(spark, folder), _trades(spark, folder))


def account_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.account_duplicates(_accounts(spark, folder))


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(prepare(spark), folder, name).select("file_name", "line_no", "line")


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order exports into a stored order table and return it."""
    report = ingest.load_orders(_lines(spark, folder, ORDER_EXPORTS), run_folder(spark, "orders"))
    return spark.read.parquet(report.table_path).select(*ingest.ORDER_COLUMNS)


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the user exports into a stored account table and return it."""
    report = ingest.load_users(_lines(spark, folder, USER_EXPORTS), run_folder(spark, "users"))
    return spark.read.parquet(report.table_path).select(*ingest.USER_COLUMNS)


def export_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_layouts(
        _lines(spark, folder, ORDER_EXPORTS), _lines(spark, folder, USER_EXPORTS)
    )


def order_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.order_parse_audit(_lines(spark, folder, ORDER_EXPORTS))


def user_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.user_parse_audit(_lines(spark, folder, USER_EXPORTS))


def approx_monthly_active_traders(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_monthly_active_traders(_trades(spark, folder))


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.order_value_percentiles(_trades(spark, folder))


def approx_value_tier_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_value_tier_bounds(_trades(spark, folder))


def heavy_hitter_traders(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.heavy_hitter_traders(_trades(spark, folder))


def dedup_trades(spark: SparkSession, folder: str) -> DataFrame:
    return history.dedup_trades(_trades(spark, folder))


def merge_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order rows file by file into a keyed table stored for this run."""
    return history.merge_trades(_trades(spark, folder), run_folder(spark, "merge_trades"))


def upsert_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the account rows into a stored account dimension and return it."""
    return history.merge_accounts(_accounts(spark, folder), run_folder(spark, "accounts_current"))


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the versioned account history for this run and return it."""
    return history.store_account_history(
        _accounts(spark, folder), run_folder(spark, "account_history")
    )


def write_trades_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order table partitioned by month and sorted by user and time; return it."""
    return history.write_trades_clustered(
        _trades(spark, folder), run_folder(spark, "trades_clustered")
    )


def run_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the eight standard analyses on the stored tables; write each result for this run."""
    return pipeline.run_analyses(
        prepare(spark),
        table_path(folder, TRADES),
        table_path(folder, ACCOUNTS),
        run_folder(spark, "analyses"),
    )


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load both raw export tables, then run the eight analyses on what was loaded."""
    return pipeline.nightly_refresh(
        prepare(spark),
        _lines(spark, folder, ORDER_EXPORTS),
        _lines(spark, folder, USER_EXPORTS),
        run_folder(spark, "nightly"),
    )


def user_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.user_kmeans_segments(_trades(spark, folder))


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.churn_propensity(_trades(spark, folder), _accounts(spark, folder))


def customer_lifetime_value_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_lifetime_value_model(_trades(spark, folder), _accounts(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.revenue_forecast(_trades(spark, folder))


def order_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return models.order_anomaly_scores(_trades(spark, folder))


def channel_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.channel_variants(_trades(spark, folder), _accounts(spark, folder))


def verification_upgrades(spark: SparkSession, folder: str) -> DataFrame:
    return history.verification_upgrades(_accounts(spark, folder))


def export_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.export_lateness(_trades(spark, folder))


def activation_curve(spark: SparkSession, folder: str) -> DataFrame:
    return acquisition.activation_curve(_accounts(spark, folder), _trades(spark, folder))


def touchpoint_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return acquisition.touchpoint_attribution(_accounts(spark, folder), _trades(spark, folder))


def monthly_close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return curation.monthly_close_restatements(_trades(spark, folder))


def curated_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Store trusted and quarantined orders as two tables for this run; return both."""
    return curation.store_curated_trades(
        _trades(spark, folder), _accounts(spark, folder), run_folder(spark, "curated_trades")
    )
