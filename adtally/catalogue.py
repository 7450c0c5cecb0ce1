"""Registry of jobs that can be run by name from the command line."""

from adtally.finance import close, forecasts, payouts, prices, reconciliation, sampling
from adtally.marts import revenue, traffic
from adtally.models import apps as app_models
from adtally.models import clicks, invoices, late_delivery, request_split, requests
from adtally.plans import (
    backfill,
    dashboard,
    incremental,
    intake,
    invoice_files,
    latest_delivery,
    loads,
    restatement,
    revenue_update,
    serving,
)
from adtally.quality import billing, lookups
from adtally.quality import marts as mart_checks
from adtally.quality import sources as source_checks
from adtally.quality import traffic as traffic_checks
from adtally.reports import apps, campaigns, changes, estimates
from adtally.reports import revenue as revenue_reports
from adtally.reports import traffic as traffic_reports
from adtally.sources.schemas import DELIVERY, PAYMENTS, REQUESTS
from adtally.streaming import campaigns as campaign_streams
from adtally.streaming import revenue as revenue_streams
from adtally.streaming import traffic as traffic_streams

# Each batch job takes a SparkSession and a source, and returns a DataFrame.
BATCH_JOBS = (
    loads.load_traffic_mart,
    loads.load_revenue_mart,
    dashboard.refresh_dashboard,
    dashboard.revenue_filtered_view,
    serving.dashboard_serving,
    intake.delivery_intake,
    invoice_files.load_invoice_files,
    latest_delivery.delivery_latest_merge,
    incremental.traffic_mart_incremental,
    revenue_update.revenue_mart_daily_update,
    restatement.revenue_mart_restatement,
    backfill.backfill_marts,
    traffic.daily_requests,
    traffic.daily_delivery,
    traffic.audience_share,
    traffic.split_requests,
    traffic.traffic_mart,
    traffic.traffic_mart_conserving,
    revenue.billable_delivery,
    revenue.campaign_delivery,
    revenue.campaign_invoices,
    revenue.payment_cutoffs,
    revenue.payment_allocation,
    revenue.monthly_format_rates,
    revenue.last_known_rates,
    revenue.revenue_forecast,
    revenue.revenue_mart,
    traffic_reports.click_through_rate,
    traffic_reports.fill_rate,
    traffic_reports.impression_frequency,
    traffic_reports.delivery_funnel,
    traffic_reports.paid_inventory_mix,
    revenue_reports.effective_cpm,
    revenue_reports.revenue_timeseries,
    revenue_reports.revenue_breakdown,
    revenue_reports.revenue_subtotals,
    revenue_reports.revenue_month_to_date,
    revenue_reports.dashboard_filter_values,
    revenue_reports.unfilled_request_value,
    apps.top_apps_by_revenue,
    apps.app_revenue_concentration,
    apps.app_rolling_metrics,
    apps.app_cohort_retention,
    campaigns.campaign_scorecard,
    campaigns.campaign_lineage,
    changes.revenue_change_drivers,
    estimates.approx_campaign_reach,
    estimates.approx_active_apps,
    estimates.approx_cpm_quantiles,
    estimates.approx_heavy_slots,
    close.month_end_close,
    reconciliation.invoice_reconciliation,
    reconciliation.invoice_key_repair,
    reconciliation.invoice_name_matching,
    prices.campaign_price_outliers,
    prices.price_volume_bridge,
    prices.unbilled_delivery_value,
    payouts.developer_statements,
    payouts.platform_share_scenarios,
    payouts.allocation_in_cents,
    forecasts.revenue_forecast_corrected,
    forecasts.forecast_rule_impact,
    forecasts.forecast_backtest,
    forecasts.revenue_vintages,
    sampling.revenue_audit_sample,
    source_checks.source_validation,
    source_checks.repeated_rows_report,
    source_checks.arrival_lag_profile,
    lookups.lookup_key_conflicts,
    lookups.unmapped_keys,
    lookups.placement_mapping_suggestions,
    billing.suspect_invoice_lines,
    billing.billing_terms_gaps,
    billing.campaign_booking_status,
    mart_checks.mart_totals_audit,
    mart_checks.audience_split_check,
    traffic_checks.request_anomalies,
    traffic_checks.click_outlier_apps,
    request_split.balanced_request_split,
    clicks.click_rate_factors,
    clicks.click_rate_model,
    invoices.unit_price_model,
    invoices.invoice_likelihood_model,
    requests.request_volume_forecast,
    late_delivery.delivery_nowcast,
    app_models.app_segments,
    app_models.app_format_recommendations,
)

# Serving jobs read marts written by other jobs and require their locations as arguments.
SERVING_JOBS = (serving.dashboard_request,)

# Maps each streaming job to the tables it reads as streams.
STREAMING_JOBS = {
    traffic_streams.keep_daily_delivery: (DELIVERY,),
    traffic_streams.keep_traffic_mart: (REQUESTS, DELIVERY),
    traffic_streams.keep_distinct_delivery: (DELIVERY,),
    revenue_streams.keep_revenue_accrual: (DELIVERY,),
    revenue_streams.keep_invoice_totals: (PAYMENTS,),
    campaign_streams.keep_sliding_click_rate: (DELIVERY,),
    campaign_streams.keep_campaign_runs: (DELIVERY,),
}
