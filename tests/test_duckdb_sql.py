"""Each query with DuckDB SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from brewline import duckdb_sql
from brewline.jobs import extras, landings, layers, outlets, products, reports, supply
from brewline.streaming import billing

QUERIES = {
    "silver_billing_clean": layers.silver_billing_clean,
    "silver_invoice_facts": layers.silver_invoice_facts,
    "silver_credit_memo_facts": layers.silver_credit_memo_facts,
    "silver_customers": layers.silver_customers,
    "gold_dim_outlet": layers.gold_dim_outlet,
    "billing_customer_repair": layers.billing_customer_repair,
    "gold_fact_sales_daily": layers.gold_fact_sales_daily,
    "gold_fact_sales_daily_reporting": layers.gold_fact_sales_daily_reporting,
    "billing_type_counts": reports.billing_type_counts,
    "billing_duplicate_summary": reports.billing_duplicate_summary,
    "billing_duplicate_keys": reports.billing_duplicate_keys,
    "lines_per_document_histogram": reports.lines_per_document_histogram,
    "orphan_customer_summary": reports.orphan_customer_summary,
    "top_orphan_customers": reports.top_orphan_customers,
    "known_unknown_outlet_share": reports.known_unknown_outlet_share,
    "customer_status_counts": reports.customer_status_counts,
    "check_net_value_preserved": reports.check_net_value_preserved,
    "check_outlet_coverage": reports.check_outlet_coverage,
    "product_sales_rollup": reports.product_sales_rollup,
    "material_key_coverage": reports.material_key_coverage,
    "net_sales_after_credits": reports.net_sales_after_credits,
    "gold_reconciliation": reports.gold_reconciliation,
    "billing_rescued_records": reports.billing_rescued_records,
    "inactive_outlet_sales": reports.inactive_outlet_sales,
    "quarantine_summary": reports.quarantine_summary,
    "silver_materials": layers.silver_materials,
    "silver_dim_product": layers.silver_dim_product,
    "silver_dim_distributor": layers.silver_dim_distributor,
    "gold_dim_date": layers.gold_dim_date,
    "gold_dim_outlet_reporting": layers.gold_dim_outlet_reporting,
    "dry_days_not_poya": reports.dry_days_not_poya,
    "calendar_flag_counts": reports.calendar_flag_counts,
    "distributor_summary_stats": reports.distributor_summary_stats,
    "distributor_value_counts": reports.distributor_value_counts,
    "customer_duplicate_versions": reports.customer_duplicate_versions,
    "region_spelling_audit": reports.region_spelling_audit,
    "sold_materials": reports.sold_materials,
    "unsold_materials": reports.unsold_materials,
    "material_sales_status": reports.material_sales_status,
    "dry_day_liquor_sales": reports.dry_day_liquor_sales,
    "outlet_join_fanout": reports.outlet_join_fanout,
    "monthly_sales_by_region_brand": reports.monthly_sales_by_region_brand,
    "approx_outlets_per_material": reports.approx_outlets_per_material,
    "billing_cleaning_funnel": reports.billing_cleaning_funnel,
    "outlet_cleaning_funnel": reports.outlet_cleaning_funnel,
    "weather_observations_per_document": reports.weather_observations_per_document,
    "billing_parse_failures": reports.billing_parse_failures,
    "landing_file_inventory": reports.landing_file_inventory,
    "raw_format_samples": reports.raw_format_samples,
    "orders_with_assumed_zone": reports.orders_with_assumed_zone,
    "order_summary_stats": reports.order_summary_stats,
    "order_sync_counts": reports.order_sync_counts,
    "order_cleaning_funnel": reports.order_cleaning_funnel,
    "order_invoice_reconciliation": reports.order_invoice_reconciliation,
    "billing_null_profile": reports.billing_null_profile,
    "bronze_layer_summary": reports.bronze_layer_summary,
    "bronze_load_audit": reports.bronze_load_audit,
    "check_bronze_billing_count": reports.check_bronze_billing_count,
    "weather_nested_summary": reports.weather_nested_summary,
    "silver_layer_summary": reports.silver_layer_summary,
    "distributor_header_check": supply.distributor_header_check,
    "distributor_region_coverage": supply.distributor_region_coverage,
    "order_line_fulfilment": supply.order_line_fulfilment,
    "outlet_history": outlets.outlet_history,
    "products_bought_together": products.products_bought_together,
    "weather_daily_sales": supply.weather_daily_sales,
    "orphan_customer_recovery": outlets.orphan_customer_recovery,
    "outlet_credit_exposure": outlets.outlet_credit_exposure,
    "sales_by_region_at_sale": outlets.sales_by_region_at_sale,
    "promotion_uplift": products.promotion_uplift,
    "bronze_billing_append": landings.bronze_billing_append,
    "billing_log_compaction": billing.billing_log_compaction,
    "silver_weather_daily": extras.silver_weather_daily,
    "billing_landing_latency": extras.billing_landing_latency,
    "invoice_currency_unit_mix": extras.invoice_currency_unit_mix,
}


def test_every_sql_file_is_checked():
    assert set(duckdb_sql.all_queries()) <= set(QUERIES)


# DuckDB type names and the Spark types they stand for.
_SPARK_TYPE = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DATE": "date", "BOOLEAN": "boolean",
               "DOUBLE": "double", "TIMESTAMP WITH TIME ZONE": "timestamp"}
