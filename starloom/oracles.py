"""Reference SQL for queries whose result plain SQL can state exactly (DuckDB dialect, over
views named like the landed tables). Tests compare each job with its statement."""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from starloom.jobs import contacts_and_baskets, dimensions, dml, functions, integrity, order_flow, reports, staging, tables
    from starloom.streaming import sales

    return {
        "open_order_backlog": order_flow.OPEN_ORDER_BACKLOG_SQL,
        "order_intake_profile": order_flow.ORDER_INTAKE_PROFILE_SQL,
        "employee_sales_by_year": reports.EMPLOYEE_SALES_BY_YEAR_SQL,
        "shipper_delivery_performance": reports.SHIPPER_DELIVERY_PERFORMANCE_SQL,
        "customer_first_last_order": reports.CUSTOMER_FIRST_LAST_ORDER_SQL,
        "top_products_by_revenue": reports.TOP_PRODUCTS_BY_REVENUE_SQL,
        "big_customers": reports.BIG_CUSTOMERS_SQL,
        "customers_above_average_spend": reports.CUSTOMERS_ABOVE_AVERAGE_SPEND_SQL,
        "order_line_stats_by_product": reports.ORDER_LINE_STATS_BY_PRODUCT_SQL,
        "products_with_line_totals": reports.PRODUCTS_WITH_LINE_TOTALS_SQL,
        "country_customer_supplier_overlap": reports.COUNTRY_CUSTOMER_SUPPLIER_OVERLAP_SQL,
        "customers_with_order_counts": reports.CUSTOMERS_WITH_ORDER_COUNTS_SQL,
        "order_recency_report": reports.ORDER_RECENCY_REPORT_SQL,
        "category_monthly_sales": reports.CATEGORY_MONTHLY_SALES_SQL,
        "contact_text_rewrite": functions.CONTACT_TEXT_REWRITE_SQL,
        "order_date_arithmetic": functions.ORDER_DATE_ARITHMETIC_SQL,
        "line_amount_rounding": functions.LINE_AMOUNT_ROUNDING_SQL,
        "employee_null_handling": functions.EMPLOYEE_NULL_HANDLING_SQL,
        "orders_between_and_in": functions.ORDERS_BETWEEN_AND_IN_SQL,
        "orders_by_param_window": functions.ORDERS_BY_PARAM_WINDOW_SQL,
        "purge_invalid_lines": dml.PURGE_INVALID_LINES_SQL,
        "delete_lines_of_unattributed_orders": dml.DELETE_LINES_OF_UNATTRIBUTED_ORDERS_SQL,
        "reprice_category_products": dml.REPRICE_CATEGORY_PRODUCTS_SQL,
        "route_staged_sales": dml.ROUTE_STAGED_SALES_SQL,
        "order_line_orphans": integrity.ORDER_LINE_ORPHANS_SQL,
        "order_line_check_violations": integrity.ORDER_LINE_CHECK_VIOLATIONS_SQL,
        "stage_customers": staging.STAGE_CUSTOMERS_SQL,
        "stage_employees": staging.STAGE_EMPLOYEES_SQL,
        "stage_shippers": staging.STAGE_SHIPPERS_SQL,
        "stage_sales": staging.STAGE_SALES_SQL,
        "stage_sales_rejects": staging.STAGE_SALES_REJECTS_SQL,
        "customer_conform_violations": integrity.CUSTOMER_CONFORM_VIOLATIONS_SQL,
        "landed_key_violations": integrity.LANDED_KEY_VIOLATIONS_SQL,
        "new_customer_keys": dimensions.NEW_CUSTOMER_KEYS_SQL,
        "assign_surrogate_keys": dimensions.ASSIGN_SURROGATE_KEYS_SQL,
        "dim_date_build": dimensions.DIM_DATE_BUILD_SQL,
        "customers_in_city_ci": functions.CUSTOMERS_IN_CITY_CI_SQL,
        "customer_name_search": functions.CUSTOMER_NAME_SEARCH_SQL,
        "rename_country_values": dml.RENAME_COUNTRY_VALUES_SQL,
        "insert_literal_shippers": dml.INSERT_LITERAL_SHIPPERS_SQL,
        "snapshot_table_as": tables.SNAPSHOT_TABLE_AS_SQL,
        "compact_customer_landing": tables.COMPACT_CUSTOMER_LANDING_SQL,
        "current_customers_view": tables.CURRENT_CUSTOMERS_VIEW_SQL,
        "contact_directory": contacts_and_baskets.CONTACT_DIRECTORY_SQL,
        "ship_place_coverage": contacts_and_baskets.SHIP_PLACE_COVERAGE_SQL,
        "products_bought_together": contacts_and_baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
        "customer_cohort_retention": contacts_and_baskets.CUSTOMER_COHORT_RETENTION_SQL,
    }
