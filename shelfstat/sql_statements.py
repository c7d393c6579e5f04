"""Jobs that have a plain-SQL statement of their result, with that statement.

The statements are written for DuckDB over the raw tables registered as
views under their own names. They state what a report returns, with the
default parameters, and serve as an independent check of the DataFrame
plans.
"""

from __future__ import annotations

from shelfstat.operators import audits, insights
from shelfstat.operators import inventory as inv
from shelfstat.operators import procurement as proc
from shelfstat.operators import sales
from shelfstat.operators import workforce as staff

STATEMENTS = {
    "trace_sales_to_lots": (insights.trace_sales_to_lots, insights.TRACE_SALES_TO_LOTS_SQL),
    "products_bought_together": (insights.products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "card_retention": (insights.card_retention, insights.CARD_RETENTION_SQL),
    "product_ledger": (inv.product_ledger, inv.PRODUCT_LEDGER_SQL),
    "stock_on_hand": (inv.stock_on_hand, inv.STOCK_ON_HAND_SQL),
    "product_sell_through": (inv.product_sell_through, inv.PRODUCT_SELL_THROUGH_SQL),
    "top_product_by_department": (inv.top_product_by_department, inv.TOP_PRODUCT_BY_DEPARTMENT_SQL),
    "reorder_list": (inv.reorder_list, inv.REORDER_LIST_SQL),
    "manufacturer_best_worst": (inv.manufacturer_best_worst, inv.MANUFACTURER_BEST_WORST_SQL),
    "stock_by_manufacturer": (inv.stock_by_manufacturer, inv.STOCK_BY_MANUFACTURER_SQL),
    "slowest_product": (inv.slowest_product, inv.SLOWEST_PRODUCT_SQL),
    "department_stock_value": (inv.department_stock_value, inv.DEPARTMENT_STOCK_VALUE_SQL),
    "stock_by_shelving": (inv.stock_by_shelving, inv.STOCK_BY_SHELVING_SQL),
    "flow_by_unit": (inv.flow_by_unit, inv.FLOW_BY_UNIT_SQL),
    "department_stock": (inv.department_stock, inv.DEPARTMENT_STOCK_SQL),
    "department_category_stock": (inv.department_category_stock, inv.DEPARTMENT_CATEGORY_STOCK_SQL),
    "price_band_by_department": (inv.price_band_by_department, inv.PRICE_BAND_BY_DEPARTMENT_SQL),
    "product_catalog": (inv.product_catalog, inv.PRODUCT_CATALOG_SQL),
    "sold_share_by_country": (inv.sold_share_by_country, inv.SOLD_SHARE_BY_COUNTRY_SQL),
    "department_inventory_health": (inv.department_inventory_health, inv.DEPARTMENT_INVENTORY_HEALTH_SQL),
    "manufacturer_scorecard": (inv.manufacturer_scorecard, inv.MANUFACTURER_SCORECARD_SQL),
    "monthly_stock_by_department": (inv.monthly_stock_by_department, inv.MONTHLY_STOCK_BY_DEPARTMENT_SQL),
    "stock_cover_days": (inv.stock_cover_days, inv.STOCK_COVER_DAYS_SQL),
    "daily_product_sales": (sales.daily_product_sales, sales.DAILY_PRODUCT_SALES_SQL),
    "department_daily_sales": (sales.department_daily_sales, sales.DEPARTMENT_DAILY_SALES_SQL),
    "receipt_pricing": (sales.receipt_pricing, sales.RECEIPT_PRICING_SQL),
    "discount_cost": (sales.discount_cost, sales.DISCOUNT_COST_SQL),
    "top_receipt_lines": (sales.top_receipt_lines, sales.TOP_RECEIPT_LINES_SQL),
    "latest_sales": (sales.latest_sales, sales.LATEST_SALES_SQL),
    "customer_ranking": (sales.customer_ranking, sales.CUSTOMER_RANKING_SQL),
    "peak_sales_products": (sales.peak_sales_products, sales.PEAK_SALES_PRODUCTS_SQL),
    "card_top_products": (sales.card_top_products, sales.CARD_TOP_PRODUCTS_SQL),
    "weekend_sales_share": (sales.weekend_sales_share, sales.WEEKEND_SALES_SHARE_SQL),
    "days_since_last_sale": (sales.days_since_last_sale, sales.DAYS_SINCE_LAST_SALE_SQL),
    "daily_department_sales": (sales.daily_department_sales, sales.DAILY_DEPARTMENT_SALES_SQL),
    "manufacturers_by_supply": (proc.manufacturers_by_supply, proc.MANUFACTURERS_BY_SUPPLY_SQL),
    "largest_delivery": (proc.largest_delivery, proc.LARGEST_DELIVERY_SQL),
    "average_delivery_size": (proc.average_delivery_size, proc.AVERAGE_DELIVERY_SIZE_SQL),
    "department_delivery_ranking": (proc.department_delivery_ranking, proc.DEPARTMENT_DELIVERY_RANKING_SQL),
    "most_perishable_by_delivery": (proc.most_perishable_by_delivery, proc.MOST_PERISHABLE_BY_DELIVERY_SQL),
    "delivery_value_log": (proc.delivery_value_log, proc.DELIVERY_VALUE_LOG_SQL),
    "category_deliveries": (proc.category_deliveries, proc.CATEGORY_DELIVERIES_SQL),
    "delivery_weekdays": (proc.delivery_weekdays, proc.DELIVERY_WEEKDAYS_SQL),
    "discounted_share_of_last_lot": (proc.discounted_share_of_last_lot, proc.DISCOUNTED_SHARE_OF_LAST_LOT_SQL),
    "expired_stock": (proc.expired_stock, proc.EXPIRED_STOCK_SQL),
    "sales_since_last_delivery": (proc.sales_since_last_delivery, proc.SALES_SINCE_LAST_DELIVERY_SQL),
    "period_profit": (proc.period_profit, proc.PERIOD_PROFIT_SQL),
    "monthly_profit_by_department": (proc.monthly_profit_by_department, proc.MONTHLY_PROFIT_BY_DEPARTMENT_SQL),
    "average_age_by_job": (staff.average_age_by_job, staff.AVERAGE_AGE_BY_JOB_SQL),
    "cashier_throughput": (staff.cashier_throughput, staff.CASHIER_THROUGHPUT_SQL),
    "cashier_top_product": (staff.cashier_top_product, staff.CASHIER_TOP_PRODUCT_SQL),
    "cashier_customer_by_visits": (staff.cashier_customer_by_visits, staff.CASHIER_CUSTOMER_BY_VISITS_SQL),
    "best_cashier": (staff.best_cashier, staff.BEST_CASHIER_SQL),
    "cashier_scorecard": (staff.cashier_scorecard, staff.CASHIER_SCORECARD_SQL),
    "retire_workers": (staff.retire_workers, staff.RETIRE_WORKERS_SQL),
    "seniority_raise": (staff.seniority_raise, staff.SENIORITY_RAISE_SQL),
    "loyalty_upgrade": (staff.loyalty_upgrade, staff.LOYALTY_UPGRADE_SQL),
    "check_worker_dates": (audits.check_worker_dates, audits.CHECK_WORKER_DATES_SQL),
    "check_delivery_receiver": (audits.check_delivery_receiver, audits.CHECK_DELIVERY_RECEIVER_SQL),
    "check_receipt_cashier": (audits.check_receipt_cashier, audits.CHECK_RECEIPT_CASHIER_SQL),
    "check_lot_expiry": (audits.check_lot_expiry, audits.CHECK_LOT_EXPIRY_SQL),
    "check_delivery_sequence": (audits.check_delivery_sequence, audits.CHECK_DELIVERY_SEQUENCE_SQL),
    "check_duplicate_lots": (audits.check_duplicate_lots, audits.CHECK_DUPLICATE_LOTS_SQL),
    "check_receipt_sequence": (audits.check_receipt_sequence, audits.CHECK_RECEIPT_SEQUENCE_SQL),
    "check_domains": (audits.check_domains, audits.CHECK_DOMAINS_SQL),
    "check_unique_keys": (audits.check_unique_keys, audits.CHECK_UNIQUE_KEYS_SQL),
    "check_foreign_keys": (audits.check_foreign_keys, audits.CHECK_FOREIGN_KEYS_SQL),
}
