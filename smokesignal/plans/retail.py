"""Retail line jobs: cleaning, typing, error routing, aggregates and layout.

Raw retail files are read as text lines.  Lines that start with
``InvoiceNo`` are headers, wherever they appear, and are dropped.  A line's
fields are split at every ',' with quotes meaning nothing, and trailing empty
fields are dropped (Java ``String.split`` rules).  A **good** line has exactly
eight fields and an integer quantity in field 3; its pair is the trimmed
description (field 2) and the quantity.  Every other non-header line is an
**error** line with a reason.  ``retail_typed_csv_scan`` instead parses the
lines as real CSV, honouring quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.functions.text import (
    comma_fields,
    java_string_hash,
    java_trim,
    parse_decimal,
    parse_int,
)
from smokesignal.operators import layout
from smokesignal.sources.tables import read_table

HEADER_PREFIX = "InvoiceNo"
RETAIL_FIELDS = 8


def retail_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw retail text lines with their file and line numbers."""
    return read_table(spark, base_dir, "retail_lines")


def drop_headers(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop every line that starts with the header prefix, not only the first."""
    return lines.where(~F.col("value").startswith(prefix))


def parse_retail(records: DataFrame) -> DataFrame:
    """Add ``description``, ``quantity``, ``good`` and ``reason`` to each line.

    The line is split once; ``reason`` is ``field_count`` when the line does
    not have exactly eight fields and ``bad_quantity`` when field 3 is not an
    integer within int range; it is null for good lines.
    """
    fields = comma_fields("value")
    quantity = parse_int(java_trim(F.get(F.col("__f"), 3)), "int")
    parsed = records.withColumn("__f", fields).select(
        "*",
        java_trim(F.get(F.col("__f"), 2)).alias("description"),
        quantity.alias("quantity"),
        F.size("__f").alias("__n"),
    )
    reason = F.when(F.col("__n") != RETAIL_FIELDS, "field_count").when(
        F.col("quantity").isNull(), "bad_quantity"
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("good", F.col("reason").isNull())
        .drop("__f", "__n")
    )


def parsed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-header retail lines with their parsed pair, ``good`` and ``reason``."""
    return parse_retail(drop_headers(retail_lines(spark, base_dir)))


def good_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_id, description, quantity)`` of every good retail line."""
    return parsed_records(spark, base_dir).where("good").select(
        "line_id", "description", "quantity"
    )


# DuckDB statement of the good pairs and the error lines.
PARSED_RETAIL_SQL = r"""
WITH rec AS (
  SELECT line_id, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM retail_lines
  WHERE NOT starts_with(value, 'InvoiceNo')),
typed AS (
  SELECT line_id, value, len(f) AS n,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS description,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS q
  FROM rec)
SELECT line_id, value, description,
       CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS quantity,
       n
FROM typed
"""

GOOD_PAIRS_SQL = f"""
SELECT line_id, description, quantity FROM ({PARSED_RETAIL_SQL})
WHERE n = 8 AND quantity IS NOT NULL
"""


def retail_clean_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good retail lines as ``(line_id, description, quantity)`` pairs."""
    return good_pairs(spark, base_dir)


RETAIL_CLEAN_PAIRS_SQL = GOOD_PAIRS_SQL


def retail_error_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-header line that is not good, unchanged, with the reason."""
    return parsed_records(spark, base_dir).where(~F.col("good")).select(
        "line_id", "value", "reason"
    )


RETAIL_ERROR_LINES_SQL = f"""
SELECT line_id, value, CASE WHEN n <> 8 THEN 'field_count' ELSE 'bad_quantity' END AS reason
FROM ({PARSED_RETAIL_SQL})
WHERE n <> 8 OR quantity IS NULL
"""


def retail_good_error_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good lines and error lines unioned with repeats kept: all non-header lines."""
    parsed = parsed_records(spark, base_dir)
    good = parsed.where("good").select("line_id", "value", F.lit(True).alias("good"))
    bad = parsed.where(~F.col("good")).select("line_id", "value", F.lit(False).alias("good"))
    return good.unionByName(bad)


RETAIL_GOOD_ERROR_UNION_SQL = f"""
SELECT line_id, value, (n = 8 AND quantity IS NOT NULL) AS good FROM ({PARSED_RETAIL_SQL})
"""


def retail_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All lines, non-header lines, good lines and error lines, in one pass."""
    lines = retail_lines(spark, base_dir)
    header = F.col("value").startswith(HEADER_PREFIX)
    parsed = parse_retail(lines)
    return parsed.agg(
        F.count("*").alias("lines"),
        F.count_if(~header).alias("records"),
        F.count_if(~header & F.col("good")).alias("good"),
        F.count_if(~header & ~F.col("good")).alias("errors"),
    )


RETAIL_LINE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM retail_lines)::BIGINT AS lines,
       count(*)::BIGINT AS records,
       count(*) FILTER (WHERE n = 8 AND quantity IS NOT NULL)::BIGINT AS good,
       count(*) FILTER (WHERE NOT (n = 8 AND quantity IS NOT NULL))::BIGINT AS errors
FROM ({PARSED_RETAIL_SQL})
"""


def retail_distinct_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (description, quantity) pairs with the number of lines giving each."""
    return good_pairs(spark, base_dir).groupBy("description", "quantity").agg(
        F.count("*").alias("lines")
    )


RETAIL_DISTINCT_PAIRS_SQL = f"""
SELECT description, quantity, count(*)::BIGINT AS lines FROM ({GOOD_PAIRS_SQL}) GROUP BY ALL
"""


def retail_min_max_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole good pair with the smallest and with the largest quantity.

    Ties go to the smallest line_id.  Both come from one global aggregate,
    partially reduced in every map task; no rows when there is no good line.
    """
    pair = F.struct("line_id", "description", "quantity")
    best = good_pairs(spark, base_dir).agg(
        F.min_by(pair, F.struct("quantity", "line_id")).alias("min"),
        F.max_by(pair, F.struct("quantity", (-F.col("line_id")).alias("neg_id"))).alias("max"),
    )
    rows = best.select(
        F.explode(
            F.array(
                F.struct(F.lit("min").alias("which"), F.col("min").alias("p")),
                F.struct(F.lit("max").alias("which"), F.col("max").alias("p")),
            )
        ).alias("r")
    )
    return rows.where(F.col("r.p").isNotNull()).select(
        F.col("r.which").alias("which"),
        F.col("r.p.line_id").alias("line_id"),
        F.col("r.p.description").alias("description"),
        F.col("r.p.quantity").alias("quantity"),
    )


RETAIL_MIN_MAX_QUANTITY_SQL = f"""
WITH g AS ({GOOD_PAIRS_SQL})
SELECT * FROM (SELECT 'min' AS which, line_id, description, quantity FROM g
               ORDER BY quantity, line_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'max' AS which, line_id, description, quantity FROM g
               ORDER BY quantity DESC, line_id LIMIT 1)
"""


def retail_first_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` good pairs for a quick look; which ones is not promised."""
    return good_pairs(spark, base_dir).limit(n)


def retail_field_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per comma-separated field of each non-header line, untrimmed."""
    records = drop_headers(retail_lines(spark, base_dir))
    return records.select(
        "line_id", F.posexplode(comma_fields("value")).alias("pos", "field")
    )


RETAIL_FIELD_TOKENS_SQL = r"""
WITH rec AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM retail_lines WHERE NOT starts_with(value, 'InvoiceNo'))
SELECT line_id, (i - 1)::INTEGER AS pos, f[i] AS field
FROM rec, range(1, len(f) + 1) r(i)
"""


def retail_quantity_per_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total quantity (cancellations included) and line count per description."""
    return good_pairs(spark, base_dir).groupBy("description").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count("*").alias("lines"),
    )


RETAIL_QUANTITY_PER_DESCRIPTION_SQL = f"""
SELECT description, sum(quantity)::BIGINT AS total_quantity, count(*)::BIGINT AS lines
FROM ({GOOD_PAIRS_SQL}) GROUP BY description
"""


# -------------------------------------------------------------- CSV export


def csv_field(col: str | Column, delimiter: str = ",", row_delimiter: str = "\n") -> Column:
    """A text field as written to delimited text.

    A value holding the delimiter, a double quote or a line break is put in
    double quotes with inner quotes doubled; other values are unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    specials = {delimiter, '"', "\n", "\r", *row_delimiter}
    needs_quotes = F.lit(False)
    for ch in sorted(specials):
        needs_quotes = needs_quotes | (F.instr(c, ch) > 0)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(c)


def pair_lines(pairs: DataFrame, delimiter: str = ",", row_delimiter: str = "\n") -> DataFrame:
    """Each pair as one delimited text line: description, delimiter, quantity."""
    line = F.concat(
        csv_field("description", delimiter, row_delimiter),
        F.lit(delimiter),
        F.col("quantity").cast("string"),
    )
    return pairs.select("line_id", line.alias("line"))


def retail_pairs_csv_export(
    spark: SparkSession, base_dir: str, delimiter: str = ",", row_delimiter: str = "\n"
) -> DataFrame:
    """The delimited text line written for each good pair."""
    return pair_lines(good_pairs(spark, base_dir), delimiter, row_delimiter)


# ---------------------------------------------------------- typed CSV scan

# Declared schema of one retail CSV record, every field as text first.
RETAIL_CSV_TEXT = (
    "invoice_no STRING, stock_code STRING, description STRING, quantity STRING, "
    "invoice_time STRING, unit_price STRING, customer_id STRING, country STRING"
)
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def csv_field_count(col: str | Column) -> Column:
    """Number of CSV fields of a line: commas outside quoted sections, plus one."""
    c = F.col(col) if isinstance(col, str) else col
    # a doubled quote is two adjacent quoted parts, so no nested repetition is needed
    unquoted = F.regexp_replace(c, r'"[^"]*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def scan_retail_csv(lines: DataFrame) -> DataFrame:
    """Parse retail lines as real CSV; add the typed fields and ``fits``.

    Quotes enclose commas and a doubled quote is a quote.  A line fits when it
    has eight fields, an int quantity, a decimal unit price, a time
    ``YYYY-MM-DD HH:MM`` and an empty or integer customer; spaces around
    numbers are allowed.  Header and empty lines are skipped.
    """
    rec = drop_headers(lines).where(F.col("value") != "")
    parsed = rec.withColumn("__r", F.from_csv(F.col("value"), RETAIL_CSV_TEXT, CSV_OPTIONS))

    def field(name: str) -> Column:
        return F.coalesce(F.col(f"__r.{name}"), F.lit(""))

    customer_text = java_trim(field("customer_id"))
    time_text = java_trim(field("invoice_time"))
    typed = parsed.select(
        "line_id",
        "value",
        field("invoice_no").alias("invoice_no"),
        field("stock_code").alias("stock_code"),
        field("description").alias("description"),
        parse_int(java_trim(field("quantity")), "int").alias("quantity"),
        F.when(
            time_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"),
            # built from its fields as a zone-less time, whatever the session zone
            F.try_make_timestamp_ntz(
                F.substring(time_text, 1, 4).cast("int"),
                F.substring(time_text, 6, 2).cast("int"),
                F.substring(time_text, 9, 2).cast("int"),
                F.substring(time_text, 12, 2).cast("int"),
                F.substring(time_text, 15, 2).cast("int"),
                F.lit(0),
            ),
        ).alias("invoice_time"),
        parse_decimal(java_trim(field("unit_price")), "double").alias("unit_price"),
        parse_int(customer_text, "int").alias("customer_id"),
        (customer_text == "").alias("__no_customer"),
        F.when(field("country") != "", field("country")).alias("country"),
        csv_field_count("value").alias("__fields"),
    )
    fits = (
        (F.col("__fields") == RETAIL_FIELDS)
        & F.col("quantity").isNotNull()
        & F.col("invoice_time").isNotNull()
        & F.col("unit_price").isNotNull()
        & (F.col("customer_id").isNotNull() | F.col("__no_customer"))
    )
    return typed.withColumn("fits", fits).drop("__no_customer", "__fields")


TYPED_RETAIL_COLUMNS = [
    "line_id",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_time",
    "unit_price",
    "customer_id",
    "country",
]


def retail_typed_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail lines that fit the declared CSV schema, typed."""
    scanned = scan_retail_csv(retail_lines(spark, base_dir))
    return scanned.where("fits").select(*TYPED_RETAIL_COLUMNS)


def retail_typed_csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty, non-header retail lines that do not fit the typed CSV schema."""
    scanned = scan_retail_csv(retail_lines(spark, base_dir))
    return scanned.where(~F.col("fits")).select("line_id", F.col("value").alias("line"))


# ------------------------------------------------------------------ layout


def retail_hash_partition_layout(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Good pairs hash-partitioned by description into ``n`` partitions."""
    return layout.with_partition(layout.by_hash(good_pairs(spark, base_dir), n, "description"))


def retail_range_partition_layout(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Good pairs in ``n`` partitions of disjoint, ordered description ranges."""
    return layout.with_partition(layout.by_range(good_pairs(spark, base_dir), n, "description"))


def description_rule(rule: str = "hash", n: int = 5) -> Column:
    """Partition rule on the description: ``abs(hashCode % n)`` or constant 1."""
    if rule == "hash":
        return F.abs(java_string_hash("description") % F.lit(n))
    if rule == "constant":
        return F.lit(1)
    raise ValueError(f"unknown rule {rule!r}")


def retail_custom_partition_counts(
    spark: SparkSession, base_dir: str, rule: str = "hash"
) -> DataFrame:
    """Rows per partition 0..4 when pairs are placed by a rule on the description."""
    placed = layout.by_rule(good_pairs(spark, base_dir), 5, description_rule(rule, 5))
    return layout.partition_sizes(placed, 5)


def retail_quantity_partition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per partition 0..4 when pairs are placed by ``abs(quantity % 5)``."""
    rule = F.abs(F.col("quantity") % F.lit(5))
    placed = layout.by_rule(good_pairs(spark, base_dir), 5, rule)
    return layout.partition_sizes(placed, 5)


RETAIL_QUANTITY_PARTITION_COUNTS_SQL = f"""
SELECT p.partition::INTEGER AS partition, count(g.line_id)::BIGINT AS rows
FROM range(5) p(partition)
LEFT JOIN ({GOOD_PAIRS_SQL}) g ON abs(g.quantity % 5) = p.partition
GROUP BY p.partition
"""


def retail_sorted_partitions(
    spark: SparkSession, base_dir: str, n: int = 5, sort_by: list[str] | None = None
) -> DataFrame:
    """Good pairs in ``n`` partitions, each sorted by quantity; ``pos`` numbers them.

    ``line_id`` breaks ties, so a recomputed partition numbers its rows the
    same way.
    """
    laid = layout.rebalance(good_pairs(spark, base_dir), n)
    ordered = layout.sort_partitions(laid, *(sort_by or ["quantity"]), "line_id")
    return layout.number_within_partitions(layout.with_partition(ordered))


def retail_rebalance(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Good pairs spread round-robin over ``n`` partitions of near-equal size."""
    return layout.with_partition(layout.rebalance(good_pairs(spark, base_dir), n))


def retail_random_shuffle(
    spark: SparkSession, base_dir: str, n: int = 5, seed: int = 42
) -> DataFrame:
    """Good pairs placed uniformly at random over ``n`` partitions by a seed."""
    placed = layout.shuffle_randomly(good_pairs(spark, base_dir), n, "line_id", seed)
    return layout.with_partition(placed)


def layout_row_counts(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Skew report: rows per partition after setting the pairs to ``n`` partitions."""
    return layout.partition_sizes(layout.set_partitions(good_pairs(spark, base_dir), n), n)
