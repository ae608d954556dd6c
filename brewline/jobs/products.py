"""Products: which sell together, next month's demand, and what promotions add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.jobs.context import Run
from brewline.storage import LayerStore


def pairs_in_baskets(lines: DataFrame, basket: str = "billing_doc", item: str = "material_id") -> DataFrame:
    """Every pair of different items in one basket, with the baskets of both, of each, and the lift.

    Baskets are reduced to their different items first. Pairs are summed before they are shuffled, and a very large
    basket is split over several tasks when Spark joins it with itself.
    """
    held = lines.where(F.col(item).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()
    alone = held.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    both = held.withColumnRenamed("item", "a").join(held.withColumnRenamed("item", "b"), "basket").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    total = held.agg(F.count_distinct("basket")).first()[0]
    counted = both.join(alone.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a").join(alone.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b")
    lift = F.col("both").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select("a", "b", "both", "n_a", "n_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Pairs of products that share an invoice, and how much more often than by chance."""
    run = Run(spark, landing_dir, store=store)
    lines = run.tables().stage(run.invoices().select("billing_doc", "material_id").distinct(), "gold", "baskets")
    names = ("material_a", "material_b", "invoices_both", "invoices_a", "invoices_b", "lift")
    return pairs_in_baskets(lines).toDF(*names)


#: Months that a forecast looks back, and the months on either side of the trend.
HISTORY, TREND_MONTHS = 12, 3


def demand(monthly: DataFrame, month: int) -> DataFrame:
    """Expected units of each product in ``month``, from the months before it (numbered in one sequence).

    Total demand is the mean of the last three months, carried on by their trend against the three before. Each of a
    product's last twelve months is scaled to that total, and their median is the forecast. So one large order does not
    count as demand, and a product that rarely sells is expected not to.
    """
    past = monthly.where(F.col("number") < month)
    sums = past.where(F.col("number") >= month - HISTORY).groupBy("number").agg(F.sum("units").cast("double")).collect()  # a row per month
    totals = {month - number: max(units, 0.0) for number, units in sums}
    recent, older = (sum(totals.get(age, 0.0) for age in range(a, a + TREND_MONTHS)) for a in (1, 1 + TREND_MONTHS))
    trend = (recent / older) ** (1 / TREND_MONTHS) if recent and older else 1.0
    expected = recent / TREND_MONTHS * trend ** ((TREND_MONTHS + 1) / 2)
    scale = F.create_map(*[F.lit(x) for age, total in totals.items() if total for x in (month - age, expected / total)] or [F.lit(0), F.lit(0.0)])
    scaled = F.col("units").cast("double") * F.try_element_at(scale, F.col("number"))
    held = past.groupBy("material_id").agg(F.collect_list(scaled).alias("units"))  # months without a scale are NULL and left out
    ordered = F.array_sort(F.concat("units", F.array_repeat(F.lit(0.0), HISTORY - F.size("units"))))
    middle = held.select("material_id", ordered.alias("units")).select("material_id", ((F.col("units")[HISTORY // 2 - 1] + F.col("units")[HISTORY // 2]) / 2).alias("median"))
    return middle.select("material_id", F.greatest("median", F.lit(0.0)).alias("forecast_units"))


def material_demand_forecast(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Expected units per product for the last month with invoices, beside the actual ones, and for the month after it."""
    run = Run(spark, landing_dir, store=store)
    number = 12 * F.year("billing_date") + F.month("billing_date") - 1
    lines = run.invoices().where("billing_date is not null and material_id is not null")
    monthly = run.tables().stage(lines.groupBy(number.alias("number"), "material_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(25,3)").alias("units")), "gold", "monthly")
    last = monthly.agg(F.max("number")).first()[0] or 0
    name = lambda n: F.lit(f"{n // 12:04d}-{n % 12 + 1:02d}").alias("month")
    actual = monthly.where(F.col("number") == last).select("material_id", "units")
    proof = demand(monthly, last).join(actual, "material_id", "left").select(
        name(last), "material_id", F.coalesce("units", F.lit(0)).cast("decimal(25,3)").alias("actual_units"), "forecast_units")
    ahead = demand(monthly, last + 1).select(name(last + 1), "material_id", F.lit(None).cast("decimal(25,3)").alias("actual_units"), "forecast_units")
    return proof.unionByName(ahead)


def promotion_uplift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Units invoiced under each promotion against those of the same products without one in the same month.

    Both sides are summed per product and month before they meet.
    """
    lines = Run(spark, landing_dir).invoices().where("billing_date is not null and material_id is not null and quantity is not null")
    lines = lines.select("material_id", F.trunc("billing_date", "month").alias("month"), F.nullif("promo_code", F.lit("")).alias("promo_code"), "quantity")
    sums = lines.groupBy("promo_code", "material_id", "month").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    usual = sums.where("promo_code is null").select("material_id", "month", (F.col("units").cast("double") / F.col("lines")).alias("usual"))
    both = sums.where("promo_code is not null").join(usual, ["material_id", "month"], "left")
    compared = F.col("usual").isNotNull()
    out = both.groupBy("promo_code").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum(F.when(compared, F.col("lines")).otherwise(0)).cast("bigint").alias("compared_lines"),
        F.sum(F.when(compared, F.col("units"))).cast("decimal(25,3)").alias("actual_units"), F.sum(F.col("lines") * F.col("usual")).alias("expected_units"))
    return out.withColumn("uplift", F.col("actual_units").cast("double") / F.nullif("expected_units", F.lit(0.0)))
