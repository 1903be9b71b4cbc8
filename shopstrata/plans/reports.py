"""Data extracts and sales reports."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.jobs.reporting import control_totals, publish_reports
from shopstrata.operators import reports, sales
from shopstrata.plans.year_end import YEAR_END
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the non-cancelled orders used for scoring."""
    return sales.filter_valid_orders(Export(spark, data_dir).orders).drop("order_id")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the products with their category names."""
    shop = Export(spark, data_dir)
    return sales.build_product_catalog(shop.products, shop.categories)


def large_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered orders with a total above 50 and their customer names, newest first."""
    shop = Export(spark, data_dir)
    return reports.large_delivered_orders(shop.orders, shop.customers)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten customers with the highest revenue."""
    shop = Export(spark, data_dir)
    return reports.top_customers(shop.orders, shop.customers)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with more than three valid orders, sorted by average order value."""
    shop = Export(spark, data_dir)
    return reports.repeat_customers(shop.orders, shop.customers)


def product_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and order line revenue by city and product."""
    shop = Export(spark, data_dir)
    catalog = sales.build_product_catalog(shop.products, shop.categories)
    return reports.product_sales_by_city(
        shop.orders, shop.order_lines, shop.customers, catalog
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-end recency, frequency and monetary value for all customers, including non-buyers."""
    shop = Export(spark, data_dir)
    return reports.rfm_metrics(shop.orders, shop.customers, YEAR_END)


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose revenue exceeds the average revenue per buyer."""
    shop = Export(spark, data_dir)
    return reports.above_average_customers(shop.orders, shop.customers)


def sales_reports_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six reports and the scored-customer view, and return control totals for each."""
    return control_totals(
        publish_reports(Export(spark, data_dir), Warehouse(spark, output_dir), YEAR_END)
    )
