"""Outlets over time: their history, sales under the region of the day, credit exposure, suggestions and lost customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.functions.parsing import month_of
from brewline.functions.text import standardize
from brewline.jobs.context import Run
from brewline.operators.dedup import keep_latest
from brewline.storage import LayerStore


def history_of(customers: DataFrame) -> DataFrame:
    """Dated versions of every customer with ``valid_to`` and ``is_current``: one per date, without gaps or overlaps.

    A version holds from its ``created_date`` (NULL: from the start) up to the next one's, which is not included.
    """
    versions = keep_latest(customers, ["customer_id", "created_date"], [])
    following = F.lead("created_date").over(Window.partitionBy("customer_id").orderBy(F.col("created_date").asc_nulls_first()))
    return versions.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())


def outlet_history(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Every dated version of each outlet, deleted ones included, stored as gold ``outlet_history``."""
    run = Run(spark, landing_dir, store=store)
    return run.tables().overwrite(history_of(run.customers()), "gold", "outlet_history")


def sales_by_region_at_sale(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly sales by the region and tier that each outlet had on the day of sale.

    Lines are summed per customer and day before they meet the versions, so a key account sends a row per day. Sales from
    before an outlet's first version count under that one, and undated sales under the current one.
    """
    run = Run(spark, landing_dir)
    daily = run.invoices().groupBy("customer_id", "billing_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("net_value").alias("value"))
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("created_date").asc_nulls_first())) == 1
    versions = history_of(run.customers()).select(
        F.col("customer_id").alias("outlet"), F.when(~first, F.col("created_date")).alias("since"), "valid_to", "is_current",
        standardize("region").alias("region"), "customer_tier", F.lit(True).alias("known"))
    day = F.col("billing_date")
    holds = (F.col("since").isNull() | (F.col("since") <= day)) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    placed = daily.join(versions, (F.col("customer_id") == F.col("outlet")) & F.when(day.isNull(), F.col("is_current")).otherwise(holds), "left")
    region = F.when(F.col("known"), F.col("region")).otherwise(vocab.UNKNOWN_OUTLET_PLACE)
    return placed.groupBy(month_of("billing_date").alias("month"), region.alias("region"), "customer_tier").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(25,3)").alias("total_units"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(25,2)").alias("total_net_value"))


def term_days(terms: str = "payment_terms") -> Column:
    """Days until an invoice is due: ``Z`` and three digits name them, any other term means at once."""
    return F.coalesce(F.regexp_extract(terms, "^Z([0-9]{3})$", 1).try_cast("int"), F.lit(0))


def exposures(lines: DataFrame, days: Column) -> DataFrame:
    """Peak of the amounts that an outlet owes at a time, and the days spent over its ``credit_limit``.

    Each line raises the balance on its billing date and lowers it when due. Changes are summed per outlet and day first,
    so an outlet with any number of lines has a row per day at most; between two changes the balance stays.
    """
    amount = F.coalesce("net_value", F.lit(0)) + F.coalesce("tax_amount", F.lit(0))
    owed = lines.select("outlet_id", "credit_limit", amount.alias("amount"), F.col("billing_date").alias("from"), F.date_add("billing_date", days).alias("to")).where("from < to")
    change = lambda day, sign: F.struct(F.col(day).alias("day"), (sign * F.col("amount")).alias("amount"), F.lit(sign).alias("lines"))
    changes = owed.select("outlet_id", "credit_limit", F.explode(F.array(change("from", 1), change("to", -1))).alias("change"))
    daily = changes.groupBy("outlet_id", "credit_limit", "change.day").agg(F.sum("change.amount").alias("amount"), F.sum("change.lines").alias("lines"))
    order = Window.partitionBy("outlet_id").orderBy("day")
    balance = daily.select("outlet_id", "credit_limit", "day", F.sum("amount").over(order).cast("decimal(26,2)").alias("balance"),
                           F.sum("lines").over(order).alias("open"), F.datediff(F.lead("day").over(order), "day").alias("length")).where("open > 0")
    over = F.sum(F.when(F.col("balance") > F.col("credit_limit"), F.col("length")).otherwise(0))
    peak = F.max(F.struct("balance", (-F.unix_date("day")).alias("before")))
    return balance.groupBy("outlet_id", "credit_limit").agg(peak.alias("peak"), over.alias("over")).select(
        "outlet_id", "credit_limit", F.col("peak.balance").alias("peak_exposure"), F.date_from_unix_date(-F.col("peak.before")).alias("peak_date"),
        F.when(F.col("credit_limit").isNotNull(), F.col("over")).cast("bigint").alias("days_over_limit"))


def outlet_credit_exposure(spark: SparkSession, landing_dir: str, days: Column | None = None) -> DataFrame:
    """Outlets with open invoices, their peak exposure and how long it was above the credit limit."""
    run = Run(spark, landing_dir)
    outlets = run.dim_outlet().where(F.col("outlet_id") != vocab.UNKNOWN_OUTLET_ID).select("outlet_id", "credit_limit")
    lines = run.invoices().join(outlets, F.col("customer_id") == F.col("outlet_id"))
    return exposures(lines, term_days() if days is None else days)


def suggestions(bought: DataFrame, k: int) -> DataFrame:
    """The ``k`` products with the most outlets among those that an outlet never bought, by ``basis``.

    Products are numbered by their reach. An outlet's first ``k`` gaps in these numbers are its suggestions, so no outlet
    meets all products.
    """
    pairs = bought.select("basis", "outlet_id", "material_id").distinct()
    reach = pairs.groupBy("basis", "material_id").agg(F.count(F.lit(1)).alias("outlets"))
    number = F.row_number().over(Window.partitionBy("basis").orderBy(F.desc("outlets"), "material_id"))
    numbered = reach.select("basis", "material_id", number.alias("number"))
    owned = pairs.join(numbered, ["basis", "material_id"]).groupBy("basis", "outlet_id").agg(F.collect_set("number").alias("owned"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("owned") + k), "owned"), 1, k)
    picked = owned.select("basis", "outlet_id", F.posexplode(free).alias("place", "number"))
    return picked.join(numbered, ["basis", "number"]).select("basis", "outlet_id", (F.col("place") + 1).alias("rank"), "material_id")


#: Latest calendar months with sales that are held back to test the suggestions.
TEST_MONTHS = 6


def outlet_product_suggestions(spark: SparkSession, landing_dir: str, k: int = 10, store: LayerStore | None = None) -> DataFrame:
    """Products that an outlet has not bought yet but probably will, from all sales and from those before the last six months."""
    run = Run(spark, landing_dir, store=store)
    sold = run.repaired().where((F.col("customer_id") != vocab.UNKNOWN_OUTLET_ID) & F.col("billing_date").isNotNull() & F.col("material_id").isNotNull())
    sold = run.tables().stage(sold.select(F.col("customer_id").alias("outlet_id"), "material_id", month_of("billing_date").alias("month")).distinct(), "gold", "bought")
    months = sorted(r.month for r in sold.select("month").distinct().collect())
    before = F.col("month") < F.lit(months[-TEST_MONTHS] if len(months) >= TEST_MONTHS else "")
    return suggestions(sold.withColumn("basis", F.lit("current")).unionByName(sold.where(before).withColumn("basis", F.lit("test"))), k)


def orphan_customer_recovery(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Invoice lines whose customer is no outlet, with the outlet that the field orders of their document name."""
    run = Run(spark, landing_dir)
    outlets = run.dim_outlet().select("outlet_id")
    orphans = run.invoices().join(outlets, F.col("customer_id") == F.col("outlet_id"), "left_anti").select(
        "billing_doc", "line_item", "customer_id", "net_value")
    named = run.orders().select(F.col("sapBillingDoc").alias("billing_doc"), F.trim(F.get_json_object("outlet", "$.outletId")).alias("outlet_id"))
    known = named.join(outlets.where(F.col("outlet_id") != vocab.UNKNOWN_OUTLET_ID), "outlet_id", "left_semi").distinct()
    found = known.groupBy("billing_doc").agg(F.count(F.lit(1)).alias("candidates"), F.min("outlet_id").alias("outlet_id"))
    return orphans.join(found, "billing_doc", "left").select(
        "billing_doc", "line_item", "customer_id", "net_value", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("outlet_id")).alias("recovered_outlet_id"))
