"""Registry of jobs over the input tables, keyed by name. Each job takes a SparkSession and the table source."""

from tradespan.plans.closures import aftermath, coincidence, lengths
from tradespan.plans.dimension import catalog, core, publishing, steps, variants
from tradespan.plans.estate import counts, shops
from tradespan.plans.estimates import sampling, sketches
from tradespan.plans.loading import consolidation, csv_loads, daily, full_run
from tradespan.plans.maintenance import corrections, refresh, versions
from tradespan.plans.models import forecast, patterns, regimes, risk
from tradespan.plans.quality import declared, feeds
from tradespan.plans.sites import lineage
from tradespan.streaming import csv_ingest, dimension, lateness, receipts

JOBS = {
    job.__name__: job
    for job in (
        core.shop_dimension_from_table,
        core.shops_with_closed_periods,
        core.shops_open_at_quarter_start,
        core.dimension_preview,
        core.quarter_calendar,
        core.status_as_of,
        core.delivery_status_lookup,
        steps.activity_gaps,
        steps.closed_periods,
        steps.status_timeline,
        steps.status_streaks,
        steps.collapse_to_scd2,
        variants.status_history_idle_days,
        variants.gap_labelled_runs,
        variants.status_history_trailing_closure,
        variants.status_history_positive_days,
        variants.status_history_adaptive_threshold,
        variants.status_history_by_channel,
        variants.status_history_local_days,
        variants.entity_status_history,
        publishing.dimension_table_publish,
        publishing.dimension_csv_export,
        publishing.activity_fact_publish,
        catalog.shop_status_sql_catalog,
        full_run.shop_status_full_run,
        full_run.shop_dimension_from_csv,
        csv_loads.activity_csv_load,
        csv_loads.activity_csv_quarantine,
        csv_loads.activity_csv_strict_load,
        daily.activity_daily_compaction,
        consolidation.shop_feeds_consolidation,
        refresh.dimension_incremental_refresh,
        refresh.dimension_backfill_resume,
        corrections.activity_apply_corrections,
        corrections.dimension_after_corrections,
        versions.dimension_change_set,
        versions.dimension_bitemporal,
        versions.quarter_counts_restated,
        counts.open_shops_daily,
        counts.open_shops_on_report_dates,
        counts.rolling_active_shops,
        counts.estate_movement_monthly,
        counts.open_shops_area_totals,
        counts.shop_cohort_retention,
        counts.like_for_like_growth,
        shops.shop_quarter_uptime,
        shops.shop_quarter_status_matrix,
        shops.shop_daily_snapshot,
        shops.shop_lifecycle_summary,
        shops.silent_shops_watchlist,
        lengths.closure_threshold_sweep,
        lengths.longest_closures_per_region,
        lengths.closure_length_distribution,
        lengths.reopening_survival_curve,
        coincidence.district_peak_closures,
        coincidence.overlapping_closure_pairs,
        coincidence.closure_waves,
        aftermath.recurring_closures,
        aftermath.reopening_recovery,
        aftermath.closure_lost_trade,
        feeds.activity_quality_profile,
        feeds.csv_table_parity,
        feeds.activity_receipt_reconciliation,
        feeds.doubtful_closures,
        feeds.reported_status_agreement,
        declared.declared_status_counts,
        declared.period_table_audit,
        declared.period_table_repair,
        declared.declared_vs_observed_status,
        lineage.shop_lineage,
        lineage.site_status_history,
        sketches.approx_active_shops,
        sketches.approx_gap_quantiles,
        sketches.approx_heavy_shops,
        sampling.sampled_closure_estimate,
        risk.closure_risk_model,
        patterns.trading_pattern_clusters,
        forecast.daily_volume_forecast,
        regimes.volume_regime_periods,
        csv_ingest.stream_csv_ingest,
        dimension.stream_dimension_upsert,
        dimension.stream_quarter_open_counts,
        dimension.stream_closure_alerts,
        dimension.stream_dimension_change_feed,
        lateness.stream_out_of_order_rows,
        receipts.stream_daily_activity,
        receipts.stream_trading_sessions,
        receipts.stream_receipts_while_closed,
    )
}
