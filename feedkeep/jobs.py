"""Runnable jobs: each takes a session and the folder holding the landing-zone
tables (``landed_files``, ``order_rows``, ``order_item_rows``, ``product_rows``
as Parquet) and returns the job's result as a DataFrame.

Jobs pin the session time zone to UTC, the zone the feeds are written in.
"""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.functions.paths import path_uri
from feedkeep.operators.normalize import type_text_lines
from feedkeep.operators.validate import Rule, check_range
from feedkeep.plans import accounts as account_plans
from feedkeep.plans import baskets as basket_plans
from feedkeep.plans import catalog as catalog_plans
from feedkeep.plans import changes as change_plans
from feedkeep.plans import items as item_plans
from feedkeep.plans import models as model_plans
from feedkeep.plans import orders as order_plans
from feedkeep.plans import quality as quality_plans
from feedkeep.plans import reach as reach_plans
from feedkeep.plans import schemas as schema_plans
from feedkeep.plans import summaries as summary_plans
from feedkeep.plans import timeline as timeline_plans
from feedkeep.plans.ingest import load_batch
from feedkeep.plans.withdraw import withdraw_files
from feedkeep.session import fresh_work_dir, shared_dir, use_utc
from feedkeep.sinks.tables import create_table
from feedkeep.sources.landing import LandingTables
from feedkeep.spec import ORDERS

log = logging.getLogger(__name__)


def _landing(spark: SparkSession, tables_dir: str) -> LandingTables:
    return LandingTables(use_utc(spark), tables_dir)


# -- current orders ---------------------------------------------------------------

def orders_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and revenue of current orders, with NULL and negative amounts."""
    return order_plans.daily_revenue(_landing(spark, tables_dir).current_orders())


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintiles per customer."""
    return order_plans.rfm_segments(_landing(spark, tables_dir).current_orders())


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of customers by the week of their first order."""
    return order_plans.cohort_retention(_landing(spark, tables_dir).current_orders())


def promo_code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per normalised promotion code."""
    return order_plans.promo_code_usage(_landing(spark, tables_dir).current_orders())


def first_orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning customers per day."""
    return order_plans.first_orders_per_day(_landing(spark, tables_dir).current_orders())


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders far above their customer's usual amounts."""
    return order_plans.amount_outliers(_landing(spark, tables_dir).current_orders())


def revenue_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the highest revenue."""
    return order_plans.revenue_top_users(_landing(spark, tables_dir).current_orders())


def user_order_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, first and last order time, mean days between orders."""
    return order_plans.user_order_intervals(_landing(spark, tables_dir).current_orders())


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders by weekday and hour of day."""
    return order_plans.hourly_order_profile(_landing(spark, tables_dir).current_orders())


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day orders and revenue per date with orders."""
    return order_plans.rolling_revenue(_landing(spark, tables_dir).current_orders(), 7)


def user_cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running revenue of each customer through each order."""
    return order_plans.user_cumulative_revenue(_landing(spark, tables_dir).current_orders())


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per day."""
    return order_plans.approx_daily_users(_landing(spark, tables_dir).current_orders())


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per day."""
    return order_plans.approx_amount_quantiles(_landing(spark, tables_dir).current_orders())


# -- current order items ----------------------------------------------------------

def product_reorder_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, how many current order items were reorders."""
    return item_plans.product_reorder_rate(_landing(spark, tables_dir).current_items())


def department_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, orders and customers per department of the current catalog."""
    t = _landing(spark, tables_dir)
    return item_plans.department_sales(t.current_items(), t.current_products())


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have each basket size."""
    return item_plans.basket_size_distribution(_landing(spark, tables_dir).current_items())


def daily_basket_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders, items and mean basket size."""
    return item_plans.daily_basket_size(_landing(spark, tables_dir).current_items())


def days_since_prior_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of days since the customer's prior order."""
    return item_plans.days_since_prior_histogram(_landing(spark, tables_dir).current_items())


def order_item_facts(spark: SparkSession, tables_dir: str, target: str | None = None
                     ) -> DataFrame:
    """Current items joined to their order and product, written as a table
    partitioned by order_date and read back."""
    t = _landing(spark, tables_dir)
    facts = item_plans.order_item_facts(t.current_items(), t.current_orders(),
                                        t.current_products())
    target = target or fresh_work_dir(spark, "order_item_facts")
    create_table(facts, target, ["order_date"])
    return spark.read.parquet(target).select(*facts.columns)


def user_reorder_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer orders, basket size, distinct products and reorder ratio."""
    return item_plans.user_reorder_profile(_landing(spark, tables_dir).current_items())


def top_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products of each day, ties kept."""
    return item_plans.top_products_daily(_landing(spark, tables_dir).current_items())


def first_in_cart_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products most often put first into the basket."""
    return item_plans.first_in_cart_products(_landing(spark, tables_dir).current_items())


def user_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's five most often bought products."""
    return item_plans.user_top_products(_landing(spark, tables_dir).current_items())


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that each make up at least 1% of current items."""
    return item_plans.approx_heavy_products(_landing(spark, tables_dir).current_items())


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per product."""
    return item_plans.approx_distinct_buyers(_landing(spark, tables_dir).current_items())


# -- baskets -----------------------------------------------------------------------

def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in at least 0.5% of baskets."""
    return basket_plans.product_pair_counts(_landing(spark, tables_dir).current_items(), 0.005)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sets bought together in at least 2% of baskets."""
    return basket_plans.frequent_itemsets(_landing(spark, tables_dir).current_items(), 0.02)


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules X -> y among frequent product sets with confidence at least 0.5."""
    sets = basket_plans.frequent_itemsets(_landing(spark, tables_dir).current_items(), 0.02)
    return basket_plans.association_rules(sets, 0.5)


# -- models ------------------------------------------------------------------------

def reorder_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder probability of each labelled item of customers' last orders."""
    t = _landing(spark, tables_dir)
    out, auc = model_plans.reorder_prediction(t.current_items(), t.current_orders())
    log.warning("reorder_prediction: test area under ROC = %.4f", auc)
    return out


def next_basket_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommended products per customer for their last order."""
    t = _landing(spark, tables_dir)
    recs, held_out = model_plans.next_basket_recommendation(t.current_items(), t.current_orders())
    shared_dir(spark)
    recs = recs.checkpoint()
    log.warning("next_basket_recommendation: hit rate = %.4f",
                model_plans.hit_rate(recs, held_out))
    return recs


# -- catalog -----------------------------------------------------------------------

def department_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department ids written with more than one department name."""
    return catalog_plans.department_name_conflicts(_landing(spark, tables_dir).raw_lines("products"))


def product_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's name between consecutive catalog lines."""
    return catalog_plans.product_name_changes(_landing(spark, tables_dir).valid_lines("products"))


def product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity-interval history of each product's attributes."""
    return catalog_plans.product_versions(_landing(spark, tables_dir).valid_lines("products"))


def products_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalog products per department."""
    return catalog_plans.products_per_department(_landing(spark, tables_dir).current_products())


# -- quality audits ----------------------------------------------------------------

def split_source_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's URI split into path, bucket and file name."""
    return quality_plans.split_source_path(_landing(spark, tables_dir).files())


def check_types_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders lines whose present fields do not convert to their types."""
    return quality_plans.check_types_orders(_landing(spark, tables_dir).raw_lines("orders"))


def check_range_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders lines whose typed amount lies outside [0.00, 99999999.99]."""
    return quality_plans.check_range_amount(_landing(spark, tables_dir).raw_lines("orders"))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per feed, file and failed rule."""
    return quality_plans.rejection_summary(_landing(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by several valid lines, with their distinct versions."""
    return quality_plans.duplicate_key_report(_landing(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders lines landing more than two days after their order time."""
    return quality_plans.late_arrivals(_landing(spark, tables_dir).valid_lines("orders"))


def orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose order is absent from the current orders."""
    t = _landing(spark, tables_dir)
    return quality_plans.orphan_order_items(t.current_items(), t.current_orders())


def relink_orphan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that orphaned items may belong to, their ids differing only in spaces or leading zeros."""
    t = _landing(spark, tables_dir)
    return quality_plans.relink_orphan_items(t.current_items(), t.current_orders())


def infer_feed_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of each feed, from its headers and values."""
    return schema_plans.infer_feed_schemas(_landing(spark, tables_dir))


def orphan_product_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids referenced by current items but missing from the catalog."""
    t = _landing(spark, tables_dir)
    return quality_plans.orphan_product_refs(t.current_items(), t.current_products())


def file_lineage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per orders file: lines read, valid and current."""
    return quality_plans.file_lineage_audit(_landing(spark, tables_dir))


def moved_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose current date differs from their first valid version's."""
    return quality_plans.moved_order_dates(_landing(spark, tables_dir))


def user_mismatch_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose customer differs from their order's."""
    t = _landing(spark, tables_dir)
    return quality_plans.user_mismatch_items(t.current_items(), t.current_orders())


def item_time_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose order time differs from their order's."""
    t = _landing(spark, tables_dir)
    return quality_plans.item_time_mismatch(t.current_items(), t.current_orders())


def item_date_offset_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose written date differs from their UTC date."""
    return quality_plans.item_date_offset_mismatch(_landing(spark, tables_dir).current_items())


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File arrival events delivered more than once."""
    return quality_plans.duplicate_events(_landing(spark, tables_dir).events())


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files repeating an earlier file of the same feed exactly."""
    return quality_plans.resent_files(_landing(spark, tables_dir))


# -- accounts, and what was true when ---------------------------------------------------

def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customer accounts that orders name together."""
    t = _landing(spark, tables_dir)
    return account_plans.linked_customers(t.valid_lines("orders"), t.valid_lines("order_items"))


def relink_mistyped_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that orphaned items may belong to, their ids differing by one typing error."""
    t = _landing(spark, tables_dir)
    return account_plans.relink_mistyped_items(t.current_items(), t.current_orders())


def department_sales_as_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per department, by the catalog that was valid when each item was ordered."""
    t = _landing(spark, tables_dir)
    files = t.files("products").select("file_id", "landed_at")
    return timeline_plans.department_sales_as_sold(t.current_items(), t.raw_lines("products").join(files, "file_id"))


def upload_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File arrivals grouped into bursts that an hour of quiet parts."""
    return timeline_plans.upload_bursts(_landing(spark, tables_dir))


def daily_amount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's order amounts differ from those of the four weeks before."""
    return timeline_plans.daily_amount_drift(_landing(spark, tables_dir).current_orders())


def customers_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many distinct customers ordered between any two dates, from summaries kept day by day."""
    return reach_plans.customers_by_landing_day(_landing(spark, tables_dir).valid_lines("orders"))


# -- changes and checked loads -------------------------------------------------------

def orders_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order that a day's merge inserts or changes, with its previous amount and time."""
    return change_plans.orders_change_feed(_landing(spark, tables_dir).valid_lines("orders"))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late orders and corrections changed the orders and revenue reported for a date."""
    return change_plans.revenue_restatements(_landing(spark, tables_dir).valid_lines("orders"))


def missing_order_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that never reached the table, by the gaps in each customer's running numbers."""
    return change_plans.missing_order_numbers(_landing(spark, tables_dir).lines("orders"))


def incremental_department_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per department, kept current while items and catalogs land day by day."""
    t = _landing(spark, tables_dir)
    return summary_plans.department_sales_by_day(t.valid_lines("order_items"), t.valid_lines("products"))


def load_orders_as_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all orders lines under type, range and key rules, with source columns on the table.

    Rejected lines go to the quarantine with every rule that they break.
    """
    t = _landing(spark, tables_dir)
    files = t.files("orders").select("file_id", F.col("path").alias("_source_file"))
    lines = t.raw_lines("orders").withColumn("amount_text", F.col("total_amount")).join(files, "file_id", "left")
    rules = [
        Rule("amount_type", F.col("amount_text").isNotNull() & F.col("total_amount").isNull()),
        Rule("amount_range", check_range("total_amount", 0, Decimal("99999999.99")).violated),
        Rule("key_spaces", F.col("order_id").startswith(" ") | F.col("order_id").endswith(" ")),
    ]
    spec = ORDERS.with_source_columns()
    work = fresh_work_dir(spark, "checked-orders")
    load_batch(spark, spec, type_text_lines(lines, spec), f"{work}/orders", f"{work}/rejected",
               reason=None, extra_rules=rules, register=False)
    return spark.read.parquet(f"{work}/orders").select(*spec.output)


def withdraw_bad_files(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2024, 2, 1),
                       last: dt.date = dt.date(2024, 2, 14)) -> DataFrame:
    """Load orders day by day, then take out the files that landed between two dates.

    Orders get back what other files say about them. The lines are kept by
    landing date, so each day's load reads only its own.
    """
    t = _landing(spark, tables_dir)
    files = (t.files("orders").filter("landed_at is not null")
             .select("file_id", "landed_at", F.to_date("landed_at").alias("landed_on"),
                     path_uri("path").alias("_source_file")))
    work = fresh_work_dir(spark, "withdrawn-orders")
    target, rejected = f"{work}/orders", f"{work}/rejected"
    t.raw_lines("orders").join(files, "file_id").write.partitionBy("landed_on").parquet(f"{work}/landed")
    landed = type_text_lines(spark.read.parquet(f"{work}/landed"), ORDERS)
    days = sorted(r[0] for r in landed.select("landed_on").distinct().collect())
    for number, day in enumerate(days, 1):
        load_batch(spark, ORDERS, landed.filter(F.col("landed_on") == day), target, rejected, batch_id=number)
    faulty = files.filter(F.col("landed_on").between(first, last))
    return withdraw_files(spark, ORDERS, target, rejected, faulty, landed, "landed_on")
