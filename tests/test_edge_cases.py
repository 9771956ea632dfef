"""Hand-made edge cases for the warehouse, report and sampling operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window, functions as F

from dialbook import schemas
from dialbook.functions.hashing import md5_bucket
from dialbook.operators.joins import hot_keys, salted_join
from dialbook.operators.quality import check_foreign_key, check_primary_key
from dialbook.operators.ranking import rank_desc
from dialbook.operators.transforms import delete_where, flag_if_member, lookup_update
from dialbook.plans import features as FE
from dialbook.plans import models as M
from dialbook.plans import reports as R
from dialbook.plans import warehouse as W

T = dt.datetime


def _calls(spark, rows):
    return spark.createDataFrame(rows, schemas.CALLS)


def _call(cid, t, intl="FALSE", roam="FALSE", phone="01 200 0001", duration=60):
    return (cid, phone, t, duration, intl, roam, t)


def test_classification_boundaries(spark):
    rows = [
        _call("a", T(2021, 1, 4, 8, 59, 59)), _call("b", T(2021, 1, 4, 9, 0, 0)),
        _call("c", T(2021, 1, 4, 16, 59, 59)), _call("d", T(2021, 1, 4, 17, 0, 0)),
        _call("e", T(2021, 1, 4, 12), intl="TRUE", roam="TRUE"),
        _call("f", T(2021, 1, 4, 23), intl=None, roam=None),
        _call("g", T(2021, 1, 4, 23), intl="true", roam=" TRUE"),
        _call("h", None), _call("i", T(2021, 1, 4, 2), intl="TRUE"),
    ]
    got = dict(W.call_classify(_calls(spark, rows)).select("connection_id", "call_type").collect())
    assert got == {"a": 2, "b": 1, "c": 1, "d": 2, "e": 4, "f": 1, "g": 1, "h": 1, "i": 3}


def test_flags_parse_exact_text_only(spark):
    rows = [_call("a", T(2021, 1, 1), "TRUE", "FALSE"), _call("b", T(2021, 1, 1), "True", "FALSE"),
            _call("c", T(2021, 1, 1), None, "FALSE")]
    got = {r.connection_id: (r.is_international, r.is_roaming, r.flags_valid)
           for r in W.calls_load(_calls(spark, rows)).collect()}
    assert got == {"a": (True, False, True), "b": (None, False, False), "c": (None, False, False)}


def test_merge_collapses_repeats_and_keeps_reissues(spark):
    t = T(2021, 2, 1, 10)
    calls = _calls(spark, [_call("x", t), _call("x", t), _call("y", t, duration=30)])
    vm = spark.createDataFrame([("y", "01 200 0001", t, 31, 5, t), ("z", "01 200 0001", None, None, None, t),
                                ("z", "01 200 0001", None, None, None, t)], schemas.TYPED_CONNECTIONS)
    cs = spark.createDataFrame([], schemas.TYPED_CONNECTIONS)
    merged = W.calls_merge(W.call_classify(calls), vm, cs)
    assert sorted((r.connection_id, r.duration) for r in merged.collect()) == [
        ("x", 60), ("y", 30), ("y", 31), ("z", None)]


def test_pricing_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(90, Decimal("0.57")), (50, Decimal("0.09")), (1, Decimal("0.03")),
                                (30, Decimal("0.01")), (-30, Decimal("0.01")), (None, Decimal("0.10")),
                                (7, None)], "duration int, rate decimal(9,2)")
    got = [r[0] for r in df.select(W.price_call("duration", "rate")).collect()]
    assert got == [Decimal("0.86"), Decimal("0.08"), Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"),
                   None, None]


def test_age_and_tenure(spark):
    cust = spark.createDataFrame([
        ("01 1", dt.date(1980, 12, 1), 1, "A", dt.date(2021, 4, 30), "2021-02-01"),
        ("01 2", dt.date(1980, 12, 2), 1, "A", dt.date(2019, 6, 1), None),
        ("01 3", None, 1, "A", dt.date(2020, 2, 29), "2021-02-28"),
    ], schemas.CUSTOMERS)
    codes = spark.createDataFrame([(1, "Dublin", "Dublin")], schemas.PHONE_CODES)
    got = {r.phone_number: (r.age, r.years_under_contract)
           for r in W.customer_enrich(cust, codes, dt.date(2021, 12, 1)).collect()}
    assert got == {"01 1": (41, Decimal("-0.24")), "01 2": (40, Decimal("2.50")), "01 3": (None, Decimal("1.00"))}


def test_longest_prefix_wins(spark):
    cust = spark.createDataFrame([
        ("0402 200 0009", None, 1, "A", dt.date(2020, 1, 1), None),
        ("0407 200 0009", None, 1, "A", dt.date(2020, 1, 1), None),
        ("0811 200 0009", None, 1, "A", dt.date(2020, 1, 1), None),
        ("01 200 0009", None, 1, "A", dt.date(2020, 1, 1), None),
    ], schemas.CUSTOMERS)
    codes = spark.createDataFrame([(40, "Decoy", "Decoy"), (402, "Arklow", "Wicklow"), (1, "Dublin", "Dublin")],
                                  schemas.PHONE_CODES)
    got = {r.phone_number: (r.location, r.county) for r in W.customer_enrich(cust, codes).collect()}
    assert got == {"0402 200 0009": ("Arklow", "Wicklow"), "0407 200 0009": ("Decoy", "Decoy"),
                   "0811 200 0009": (None, None), "01 200 0009": ("Dublin", "Dublin")}


def test_newest_contract_wins_with_null_smallest(spark):
    cust = spark.createDataFrame([
        ("p", dt.date(1998, 3, 24), 1, "A", dt.date(2015, 1, 1), "2015-12-01"),
        ("p", dt.date(1970, 1, 1), 2, "B", dt.date(2019, 1, 1), None),
        ("q", None, 3, "C1", dt.date(2019, 1, 1), None),
        ("q", dt.date(1960, 1, 1), 1, None, dt.date(2019, 1, 1), None),
        ("q", dt.date(1960, 1, 1), 1, None, dt.date(2019, 1, 1), None),
        ("Q", dt.date(1960, 1, 1), 1, None, dt.date(2019, 1, 1), None),
    ], schemas.CUSTOMERS)
    got = {r.phone_number: (r.plan_id, r.nrs) for r in W.customers_dedup(cust).collect()}
    assert got == {"p": (2, "B"), "q": (1, None), "Q": (1, None)}


def test_delete_where_keeps_null_condition(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert sorted(r.v for r in delete_where(df, F.col("v") > 2).collect() if r.v is not None) == [1]
    assert delete_where(df, F.col("v") > 2).count() == 2


def test_lookup_update_and_member_flag(spark):
    df = spark.createDataFrame([(1, "old"), (2, "old"), (3, "old")], "k int, v string")
    dim = spark.createDataFrame([(1, "new"), (2, None)], "k int, v string")
    assert dict(lookup_update(df, dim, ["k"], ["v"]).collect()) == {1: "new", 2: None, 3: "old"}
    other = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    flagged = flag_if_member(df, other, ["k"], "f")
    assert flagged.count() == 3
    assert dict(flagged.select("k", "f").collect()) == {1: 1, 2: 0, 3: 1}


def test_key_checks(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, None), (2, 3)], "a int, b int")
    got = sorted((r.key_value, r.rows) for r in check_primary_key(df, ["a", "b"], "t").collect())
    assert got == [("1|", 1), ("1|1", 2)]
    parent = spark.createDataFrame([(1,)], "a int")
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "a int")
    orphans = check_foreign_key(child, ["a"], parent, ["a"], "c").collect()
    assert [(r.child_value, r.rows) for r in orphans] == [("2", 2)]


def test_foreign_keys_are_counted_together_with_their_parents(spark):
    parent = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (2, None)], "id int, kind string")
    child = spark.createDataFrame([(1, "x"), (1, "y"), (1, "y"), (None, "y"), (2, None)], "a int, b string")
    orphans = check_foreign_key(child, ["a", "b"], parent, ["id", "kind"], "c")
    assert [(r.child_value, r.rows) for r in orphans.collect()] == [("1|y", 2)]
    # a join would sort the distinct values of both sides in memory
    assert "Join" not in orphans._jdf.queryExecution().executedPlan().toString()


def test_rank_ties_gaps_and_null_first(spark):
    df = spark.createDataFrame([("a", Decimal("10")), ("b", Decimal("10")), ("c", Decimal("5")),
                                ("d", None), ("e", Decimal("1"))], "p string, revenue decimal(28,2)")
    got = dict(rank_desc(df, "revenue", salt_by=["p"]).select("p", "ranking").collect())
    assert got == {"d": 1, "a": 2, "b": 2, "c": 4, "e": 5}


def test_rank_matches_window_rank_on_many_values(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("p"),
                                  (F.col("id") % 997).cast("decimal(28,2)").alias("revenue"))
    expected = df.withColumn("r", F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_first())))
    got = rank_desc(df, "revenue", ranges=16, salt_by=["p"])
    diff = got.join(expected, "p").where(F.col("ranking") != F.col("r")).count()
    assert diff == 0 and got.count() == 5000


def test_salted_join_equals_plain_join(spark):
    big = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id"))
    dim = spark.range(50).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v")) \
        .unionByName(spark.createDataFrame([("hot", 7)], "k string, v long"))
    hot = hot_keys(big, "k", 0.1)
    assert [r.k for r in hot.collect()] == ["hot"]
    salted = salted_join(big, dim, "k", hot, salt_by=["id"], how="left")
    plain = big.join(dim, "k", "left")
    assert salted.count() == plain.count() == 20000
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0



def test_salted_join_with_distinct_equals_distinct_then_join(spark):
    base = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 0, F.lit(None).cast("string"))
        .otherwise((F.col("id") % 40).cast("string")).alias("k"),
        (F.col("id") % 2000).alias("id"))
    big = base.unionByName(base.where(F.col("id") % 5 == 0))   # copies of some rows
    dim = spark.range(40).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v")) \
        .unionByName(spark.createDataFrame([("hot", 7)], "k string, v long"))
    hot = hot_keys(big, "k", 0.1)
    salted = salted_join(big, dim, "k", hot, salt_by=["id"], how="left", distinct=True)
    plain = big.distinct().join(dim, "k", "left")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_fact_records_cross_the_network_once(spark, sf0001):
    # plan as for large tables: no size-based broadcast of the contracts
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = W.build(W.RawTables.load(spark, sf0001)).fact
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # records and contracts each meet on (phone_number, salt); no exchange on the record columns
    assert sum("_salt" in line for line in exchanges) == 2
    assert not any("connection_id" in line for line in exchanges)


def test_stored_type_differing_from_declared_is_refused(spark, tmp_path):
    from dialbook.sources.tables import SchemaMismatch, load_raw
    folder = str(tmp_path)
    spark.createDataFrame([(1, 2)], "id long, name long").write.parquet(f"{folder}/rate_types.parquet")
    with pytest.raises(SchemaMismatch):
        load_raw(spark, folder, "rate_types")

def _fact(spark, rows):
    return spark.createDataFrame(rows, schemas.FACT)


def test_itemised_bill_lines_then_totals(spark):
    t = T(2021, 1, 5, 10)
    fact = _fact(spark, [("1", "p", t, 60, 1, 1, Decimal("0.10"), Decimal("0.10")),
                         ("2", "p", t, 60, 4, 1, Decimal("0.57"), Decimal("0.57")),
                         ("3", "p", t, 60, 4, 1, Decimal("0.57"), Decimal("0.57")),
                         ("4", "q", t, 60, 1, 1, Decimal("0.10"), Decimal("0.10"))])
    got = [tuple(r) for r in R.itemised_bill(fact).collect()]
    assert got == [("p", 1, Decimal("0.10")), ("p", 4, Decimal("1.14")), ("p", None, Decimal("1.24")),
                   (None, None, Decimal("1.24"))]
    assert R.itemised_bill(fact, phone="nobody").count() == 0


def test_cancellations_null_group_shows_zero(spark):
    cust = spark.createDataFrame([("a", None), ("b", None), ("c", None)], "phone_number string, contract_end_date string")
    assert [tuple(r) for r in R.cancellations_by_date(cust).collect()] == [(None, 0)]


def test_churn_label_and_support_scope(spark):
    t1, t2, t3 = T(2021, 1, 10), T(2021, 2, 10), T(2021, 3, 10)
    fact = _fact(spark, [("1", "p", t1, 60, 1, 1, Decimal("0.10"), Decimal("0.10")),
                         ("2", "p", t2, 60, 1, 1, Decimal("0.10"), Decimal("0.10")),
                         ("3", "r", t1, 60, 1, 1, Decimal("0.10"), Decimal("0.10")),
                         ("4", "r", t3, 60, 6, 1, Decimal("0.00"), Decimal("0.00"))])
    cust = spark.createDataFrame([
        ("p", dt.date(1980, 1, 1), 1, "A", dt.date(2019, 1, 1), "2021-03-01", 41, Decimal("2.00"), "x", "y"),
        ("r", dt.date(1980, 1, 1), 1, "A", dt.date(2019, 1, 1), None, 41, Decimal("2.00"), "x", "y"),
    ], "phone_number string, dob date, plan_id int, nrs string, contract_start_date date, "
       "contract_end_date string, age int, years_under_contract decimal(5,2), location string, county string")
    service = spark.createDataFrame([("4", "r", t3, 60, 6, t3)], schemas.TYPED_CONNECTIONS)
    cases = {(r.phone_number, r.month_num): (r.churned, r.made_custserv)
             for r in FE.case_table(fact, cust, service).collect()}
    assert cases == {("p", 1): (0, 0), ("p", 2): (1, 0), ("r", 1): (0, 1), ("r", 3): (0, 1)}
    leak_free = {(r.phone_number, r.case_month.month): (r.churned, r.made_custserv)
                 for r in FE.case_table_leak_free(fact, cust, service).collect()}
    assert leak_free == {("p", 1): (0, 0), ("p", 2): (1, 0), ("r", 1): (0, 0), ("r", 3): (0, 1)}


def test_bucket_and_split_edges(spark):
    df = spark.createDataFrame([("01 205 83051",)], "case_id string")
    assert df.select(md5_bucket("case_id", "0")).first()[0] == 85
    buckets = spark.createDataFrame([(f"c{b}", 0, b) for b in (20, 21, 80, 81)] + [("x", 1, 5), ("y", 1, 50)],
                                    "case_id string, churned int, bucket int")
    train = buckets.where(F.col("bucket") > FE.TEST_MAX_BUCKET)
    kept = sorted(r.case_id for r in FE.undersample(train).collect())
    assert kept == ["c81", "y"]


def test_confusion_matrix_zero_filled(spark):
    scored = spark.createDataFrame([(f"c{i}", 0) for i in range(10)], "case_id string, prediction int")
    targets = spark.createDataFrame([(f"c{i}", 1 if i == 9 else 0) for i in range(10)], "case_id string, churned int")
    cells = M.confusion_cells(scored, targets)
    got = {(r.actual_target_value, r.predicted_target_value): r.value for r in cells.collect()}
    assert got == {(0, 0): 9, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    acc = M.accuracy_from_cells(cells).first()
    assert acc.accuracy == 0.9 and acc.true_positive == 0 and acc.false_negative == 1


@pytest.mark.parametrize("first,last,months", [(dt.date(2021, 1, 1), dt.date(2021, 4, 1), 4)])
def test_churn_rate_months_and_counts(spark, first, last, months):
    cust = spark.createDataFrame([
        ("a", 1, dt.date(2020, 1, 1), "2021-02-01"), ("b", 1, dt.date(2020, 1, 1), None),
        ("c", 2, dt.date(2021, 3, 15), None), ("d", 2, dt.date(2020, 1, 1), "2021-01-01"),
    ], "phone_number string, plan_id int, contract_start_date date, contract_end_date string")
    rows = {r.month.month: (r.active, r.cancelling) for r in R.monthly_churn_rate(cust, first, last).collect()}
    assert len(rows) == months
    assert rows == {1: (2, 1), 2: (1, 0), 3: (2, 0), 4: (2, 0)}


def test_tariff_what_if_reprices_every_row_exactly(spark):
    t = T(2021, 1, 5, 10)
    fact = _fact(spark, [
        ("1", "a", t, 45, 4, 1, Decimal("0.30"), Decimal("0.23")),    # 45 s at 0.30 is 0.225 -> 0.23
        ("2", "a", t, 90, 1, 1, Decimal("0.10"), Decimal("0.15")),
        ("3", "b", t, None, 4, 1, Decimal("0.30"), None),            # no duration, no cost
        ("4", "c", t, 60, 2, 2, Decimal("0.05"), Decimal("0.05")),    # pair missing from the new card
        ("5", "d", t, 60, 1, None, None, None),                      # no plan: not in the report
    ])
    card = spark.createDataFrame([(1, 4, Decimal("0.50")), (1, 1, Decimal("0.10"))],
                                 "plan_id int, call_type_id int, cost_per_minute decimal(9,2)")
    plans = spark.createDataFrame([(1, "basic"), (2, "plus")], "contract_id int, contract_name string")
    got = {r["plan_id"]: r for r in R.tariff_what_if(fact, card, plans).collect()}
    assert set(got) == {1, 2}
    # 45 s at 0.50 is 0.375 -> 0.38; 90 s at 0.10 is 0.15
    assert (got[1]["calls"], got[1]["revenue"], got[1]["alternative_revenue"], got[1]["change"]) == \
        (3, Decimal("0.38"), Decimal("0.53"), Decimal("0.15"))
    assert (got[2]["plan_name"], got[2]["revenue"], got[2]["alternative_revenue"], got[2]["change"]) == \
        ("plus", Decimal("0.05"), None, Decimal("-0.05"))


def test_salted_join_spreads_null_keys(spark):
    big = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(None).cast("string")).otherwise(F.lit("a")).alias("k"), "id")
    dim = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    hot = spark.createDataFrame([], "k string, salts int")
    out = salted_join(big, dim, "k", hot, salt_by=["id"], how="left")
    assert out.count() == 4000
    assert out.where(F.col("k").isNull() & F.col("v").isNotNull()).count() == 0   # NULL never matches
    assert out.where(F.col("k") == "a").select("v").distinct().collect()[0]["v"] == 1


def test_months_up_to_cross_the_new_year():
    from dialbook.plans.churn import months_up_to
    assert months_up_to(dt.datetime(2021, 1, 31, 23), 3) == [
        dt.date(2020, 11, 1), dt.date(2020, 12, 1), dt.date(2021, 1, 1)]


def test_hot_keys_are_split_down_to_an_even_share(spark):
    # one key with 10% of the rows, one just under 1%, and many small ones
    big = spark.range(100_000).select("id", F.when(F.col("id") % 10 == 0, "switchboard")
                                      .when(F.col("id") % 101 == 1, "office").otherwise(F.col("id").cast("string")).alias("k"))
    for share in (1 / 200, 1 / 2000):
        hot = hot_keys(big, "k", share)
        salted = big.join(hot, "k").groupBy("k", F.pmod(F.xxhash64("id"), "salts")).count()
        assert {r.k for r in hot.collect()} == {"switchboard", "office"}
        assert salted.agg(F.max("count")).first()[0] <= 2 * 100_000 * share


def test_counting_reports_join_neither_contracts_nor_tariffs(spark, sf0001):
    from dialbook import jobs
    plan = jobs.calls_by_day(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_written_tables_can_be_read_back(spark, sf0001):
    from dialbook import jobs
    from dialbook.plans import churn
    merged = jobs.calls_merge(spark, sf0001)
    folder = merged.inputFiles()[0].rsplit("/records/", 1)[0]
    counts = {r.table_name: r.row_count for r in spark.read.parquet(f"{folder}/counts").collect()}
    assert merged.count() in counts.values() and len(counts) == 4
    assert jobs.customer_enrich(spark, sf0001).inputFiles()
    samples = churn.prepare(spark, sf0001)
    labels = spark.read.parquet(f"{samples.folder}/test_labels")
    assert labels.columns == ["case_id", "churned"] and labels.count() == samples.test.count() > 0
