"""Who buys, and what is bought together, from the raw retail files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.operators.prefix import Running, balanced_chunk, running_aggregates
from smokesignal.plans import retail
from smokesignal.session import materialize


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail lines that fit the schema and are no cancellation."""
    lines = retail.retail_typed_csv_scan(spark, base_dir)
    return lines.where(~F.coalesce("invoice_no", F.lit("")).startswith("C"))


def fifths(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add a score from 1 to 5: the share of rows with a smaller ``value``, in fifths.

    Rows are counted per value and the counts added up over ranges of values, so
    no task orders all rows.
    """
    counts = rows.groupBy(value).agg(F.count("*").alias("n"))
    below = Running("below", "sum", F.col("n"), include_current=False)
    ranks = running_aggregates(counts, None, [value], balanced_chunk(counts, value), [below])
    total = rows.agg(F.count("*").alias("total"))
    score = (1 + F.floor(F.lit(5) * F.col("below") / total.scalar())).cast("int").alias(name)
    return rows.join(ranks.select(value, score), value)


def retail_customer_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend of every customer, each also scored from 1 to 5."""
    price = F.col("unit_price").cast("decimal(28,6)") * F.col("quantity").cast("decimal(10,0)")
    bought = materialize(
        purchases(spark, base_dir)
        .where("customer_id is not null")
        .groupBy("customer_id")
        .agg(
            F.max("invoice_time").alias("last_purchase"),
            F.count_distinct(F.when(F.col("invoice_no") != "", F.col("invoice_no"))).alias("invoices"),
            F.sum(price).alias("exact_spend"),
        )
        .withColumn("spend", F.round("exact_spend", 2).cast("decimal(38,2)"))
        .withColumn("minute", F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), "last_purchase"))
    )
    scored = fifths(bought, "minute", "recency_score")
    scored = fifths(scored, "invoices", "frequency_score")
    return fifths(scored, "spend", "spend_score").select(
        "customer_id",
        "last_purchase",
        "invoices",
        "spend",
        "recency_score",
        "frequency_score",
        "spend_score",
    )


def retail_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share invoices, and how much more often than by chance.

    Repeated lines are dropped before products of one invoice are paired.
    """
    items = materialize(
        purchases(spark, base_dir)
        .where("invoice_no != '' and stock_code != ''")
        .select("invoice_no", "stock_code")
        .distinct()
    )
    each = items.groupBy("stock_code").agg(F.count("*").alias("invoices"))
    other = items.withColumnRenamed("stock_code", "stock_code_b")
    pairs = (
        items.withColumnRenamed("stock_code", "stock_code_a")
        .join(other, "invoice_no")
        .where("stock_code_a < stock_code_b")
        .groupBy("stock_code_a", "stock_code_b")
        .agg(F.count("*").alias("invoices"))
    )
    total = items.agg(F.count_distinct("invoice_no").cast("double").alias("n"))
    lift = F.col("invoices") * total.scalar() / (F.col("invoices_a") * F.col("invoices_b"))
    return (
        pairs.join(each.toDF("stock_code_a", "invoices_a"), "stock_code_a")
        .join(each.toDF("stock_code_b", "invoices_b"), "stock_code_b")
        .select("stock_code_a", "stock_code_b", "invoices", "invoices_a", "invoices_b", lift.alias("lift"))
    )
