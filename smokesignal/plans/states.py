"""State tax-rate and population files: parsing, aggregates, join and co-group.

Both files are read as text lines.  Lines starting with ``State`` are
headers and are dropped wherever they appear.  A value is split at every ','
(Java ``String.split`` rules) and each field is trimmed of characters up to
U+0020.  Lines that do not parse go to an error output instead of failing
the job.  States are exact text; case matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.functions.text import comma_fields, java_trim, parse_decimal, parse_int
from smokesignal.sources.tables import read_table

HEADER_PREFIX = "State"


def _field(i: int) -> Column:
    return java_trim(F.get(F.col("__f"), i))


def parse_tax_rates(lines: DataFrame) -> DataFrame:
    """Tax lines with ``state``, ``tax_rate`` (float) and ``parsed``.

    A line parses when field 0 is present and field 1 is a decimal number.
    """
    rec = lines.where(~F.col("value").startswith(HEADER_PREFIX))
    typed = rec.withColumn("__f", comma_fields("value")).select(
        "line_no",
        "value",
        _field(0).alias("state"),
        parse_decimal(_field(1), "float").alias("tax_rate"),
    )
    return typed.withColumn(
        "parsed", F.col("state").isNotNull() & F.col("tax_rate").isNotNull()
    )


def parse_populations(lines: DataFrame) -> DataFrame:
    """Population lines with ``state``, ``year``, ``population`` and ``parsed``.

    A line parses when field 1 is a decimal int and field 2 a decimal bigint;
    further fields are ignored.  Quoted numbers with thousands separators are
    split at their commas and so do not parse.
    """
    rec = lines.where(~F.col("value").startswith(HEADER_PREFIX))
    typed = rec.withColumn("__f", comma_fields("value")).select(
        "line_no",
        "value",
        _field(0).alias("state"),
        parse_int(_field(1), "int").alias("year"),
        parse_int(_field(2), "bigint").alias("population"),
    )
    return typed.withColumn(
        "parsed", F.col("year").isNotNull() & F.col("population").isNotNull()
    )


def tax_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed ``(line_no, state, tax_rate)`` rows of the tax-rate file."""
    parsed = parse_tax_rates(read_table(spark, base_dir, "tax_rate_lines"))
    return parsed.where("parsed").select("line_no", "state", "tax_rate")


def populations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed ``(line_no, state, year, population)`` rows of the population file."""
    parsed = parse_populations(read_table(spark, base_dir, "population_lines"))
    return parsed.where("parsed").select("line_no", "state", "year", "population")


_SPLIT_SQL = """
CASE WHEN value = '' THEN ['']
     WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(value, ',+$', ''), ',') END
"""
_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

TAX_RATES_SQL = rf"""
SELECT line_no, state, TRY_CAST(r AS FLOAT) AS tax_rate FROM (
  SELECT line_no, {_TRIM.format('f[1]')} AS state, {_TRIM.format('f[2]')} AS r
  FROM (SELECT line_no, {_SPLIT_SQL} AS f FROM tax_rate_lines WHERE NOT starts_with(value, 'State')))
WHERE state IS NOT NULL
  AND regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

POPULATIONS_SQL = rf"""
SELECT line_no, state, TRY_CAST(y AS INTEGER) AS year, TRY_CAST(p AS BIGINT) AS population FROM (
  SELECT line_no, {_TRIM.format('f[1]')} AS state, {_TRIM.format('f[2]')} AS y,
         {_TRIM.format('f[3]')} AS p
  FROM (SELECT line_no, {_SPLIT_SQL} AS f FROM population_lines
        WHERE NOT starts_with(value, 'State')))
WHERE regexp_full_match(y, '[+-]?[0-9]+') AND regexp_full_match(p, '[+-]?[0-9]+')
  AND TRY_CAST(y AS INTEGER) IS NOT NULL AND TRY_CAST(p AS BIGINT) IS NOT NULL
"""


def tax_rates_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed ``(line_no, state, tax_rate)`` rows of the tax-rate file."""
    return tax_rates(spark, base_dir)


TAX_RATES_PARSE_SQL = TAX_RATES_SQL


def populations_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed ``(line_no, state, year, population)`` rows of the population file."""
    return populations(spark, base_dir)


POPULATIONS_PARSE_SQL = POPULATIONS_SQL


def population_sum_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total population per state over all parsed year rows."""
    return populations(spark, base_dir).groupBy("state").agg(
        F.sum("population").alias("population")
    )


POPULATION_SUM_BY_STATE_SQL = f"""
SELECT state, sum(population)::BIGINT AS population FROM ({POPULATIONS_SQL}) GROUP BY state
"""


def population_reduce_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per state: summed population, year of its first line.

    The pairwise reduce is expressed as an associative aggregate (a sum and
    a ``min_by`` on the line number), so it combines partially per task.
    """
    return populations(spark, base_dir).groupBy("state").agg(
        F.min_by("year", "line_no").alias("year"),
        F.sum("population").alias("population"),
    )


POPULATION_REDUCE_BY_STATE_SQL = f"""
SELECT state, arg_min(year, line_no) AS year, sum(population)::BIGINT AS population
FROM ({POPULATIONS_SQL}) GROUP BY state
"""


def state_population_stats(
    spark: SparkSession, base_dir: str, state: str | None = None
) -> DataFrame:
    """Sum, minimum and maximum population of one state over its year rows.

    By default the state is that of the parsed line with the smallest
    line number, found by a scalar subquery.
    """
    pops = populations(spark, base_dir)
    chosen = F.lit(state) if state is not None else pops.select(F.min_by("state", "line_no")).scalar()
    return pops.where(F.col("state") == chosen).groupBy("state").agg(
        F.sum("population").alias("total"),
        F.min("population").alias("min_population"),
        F.max("population").alias("max_population"),
    )


STATE_POPULATION_STATS_SQL = f"""
WITH p AS ({POPULATIONS_SQL})
SELECT state, sum(population)::BIGINT AS total, min(population) AS min_population,
       max(population) AS max_population
FROM p WHERE state = (SELECT arg_min(state, line_no) FROM p)
GROUP BY state
"""


def population_tax_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed populations inner-joined with parsed tax rates on the state.

    Repeated lines on either side multiply.  The join strategy is left to
    the planner and adaptive execution, which broadcast the tax side once its
    measured size is small.
    """
    pops = populations(spark, base_dir)
    rates = tax_rates(spark, base_dir)
    return pops.join(rates, "state", "inner").select("state", "year", "population", "tax_rate")


POPULATION_TAX_JOIN_SQL = f"""
SELECT p.state, p.year, p.population, t.tax_rate
FROM ({POPULATIONS_SQL}) p JOIN ({TAX_RATES_SQL}) t ON p.state = t.state
"""


def population_tax_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both files' groups per state side by side, states of either file kept.

    Each side is reduced to one row per state before the full outer join, so
    the join sees at most one row per state and side.
    """
    pops = populations(spark, base_dir).groupBy("state").agg(
        F.count("*").alias("population_rows"),
        F.sum("population").alias("total_population"),
    )
    rates = tax_rates(spark, base_dir).groupBy("state").agg(
        F.count("*").alias("tax_rows"), F.max("tax_rate").alias("max_tax_rate")
    )
    return pops.join(rates, "state", "full_outer").select(
        "state",
        F.coalesce("population_rows", F.lit(0)).alias("population_rows"),
        F.coalesce("tax_rows", F.lit(0)).alias("tax_rows"),
        "total_population",
        "max_tax_rate",
    )


POPULATION_TAX_COGROUP_SQL = f"""
WITH p AS (SELECT state, count(*) AS n, sum(population) AS total FROM ({POPULATIONS_SQL}) GROUP BY state),
     t AS (SELECT state, count(*) AS n, max(tax_rate) AS mx FROM ({TAX_RATES_SQL}) GROUP BY state)
SELECT coalesce(p.state, t.state) AS state, coalesce(p.n, 0)::BIGINT AS population_rows,
       coalesce(t.n, 0)::BIGINT AS tax_rows, p.total::BIGINT AS total_population,
       t.mx AS max_tax_rate
FROM p FULL OUTER JOIN t ON p.state = t.state
"""
