"""State file jobs against DuckDB statements and hand-worked lines."""

from __future__ import annotations

import pytest

from smokesignal.plans import states
from tests.oracle import assert_matches_sql

CASES = [
    ("tax_rates_parse", states.TAX_RATES_PARSE_SQL),
    ("populations_parse", states.POPULATIONS_PARSE_SQL),
    ("population_sum_by_state", states.POPULATION_SUM_BY_STATE_SQL),
    ("population_reduce_by_state", states.POPULATION_REDUCE_BY_STATE_SQL),
    ("state_population_stats", states.STATE_POPULATION_STATS_SQL),
    ("population_tax_join", states.POPULATION_TAX_JOIN_SQL),
    ("population_tax_cogroup", states.POPULATION_TAX_COGROUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_state_job_matches_sql(spark, table_dir, name, sql):
    df = getattr(states, name)(spark, table_dir)
    assert_matches_sql(df, table_dir, sql)


def test_parse_examples(spark):
    tax = spark.createDataFrame(
        [(1, "State, TaxRate"), (2, "Alabama, 4.00"), (3, "Arizona, 5.60"), (4, "Utah, n/a"),
         (5, "Iowa, "), (6, ""), (7, "\tOhio\t,\t5.75\t")],
        "line_no BIGINT, value STRING",
    )
    got = [(r.state, r.tax_rate) for r in states.parse_tax_rates(tax).where("parsed").orderBy("line_no").collect()]
    assert got == [("Alabama", 4.0), ("Arizona", pytest.approx(5.6)), ("Ohio", pytest.approx(5.75))]
    pops = spark.createDataFrame(
        [(1, "State,Year,Population"), (2, "Alabama,2010,4785492"), (3, 'Alaska,2010,"714,031"'),
         (4, " Alaska , 2011 , 722038 ,x"), (5, "Utah,20x1,5")],
        "line_no BIGINT, value STRING",
    )
    got = [(r.state, r.year, r.population) for r in states.parse_populations(pops).where("parsed").orderBy("line_no").collect()]
    assert got == [("Alabama", 2010, 4785492), ("Alaska", 2011, 722038)]
