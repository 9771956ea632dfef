"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the raw exports as ``<name>.parquet``.  Every job reads
the raw tables with their declared schemas and builds what it needs lazily,
so Catalyst prunes columns and pushes filters down to the scans.  Jobs that
must persist something (the warehouse, samples, models, streams) write below
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialbook.plans import reports as R
from dialbook.plans import warehouse as W
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize, write_table


def _raw(spark: SparkSession, tables_dir: str) -> W.RawTables:
    return W.RawTables.load(spark, tables_dir)


def _wh(spark: SparkSession, tables_dir: str) -> W.Warehouse:
    return W.build(_raw(spark, tables_dir))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).fact


def _cust(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return W.customer_enrich(W.customers_dedup(raw.customers), raw.phone_codes)


# ---------------------------------------------------------------- build steps

def calls_load(spark, tables_dir):
    """Raw calls with parsed boolean flags."""
    return W.calls_load(_raw(spark, tables_dir).calls)


def call_classify(spark, tables_dir):
    """Every raw call with its call type."""
    return W.call_classify(_raw(spark, tables_dir).calls)


def calls_merge(spark, tables_dir):
    """Write the distinct connection records of the three sources, and the row counts beside them."""
    wh, folder = _wh(spark, tables_dir), run_folder(spark, "merged-calls")
    merged = table_materialize(wh.merged, f"{folder}/records")
    write_table(W.merge_reconciliation(wh.raw, merged), f"{folder}/counts")
    return merged


def customers_dedup(spark, tables_dir):
    """The newest contract per phone number."""
    return W.customers_dedup(_raw(spark, tables_dir).customers)


def customer_enrich(spark, tables_dir):
    """Write the current contracts with age, tenure, location and county; return the written table."""
    return table_materialize(_cust(spark, tables_dir), run_folder(spark, "customers"))


def rate_card(spark, tables_dir):
    """The tariff with plan and call type names."""
    raw = _raw(spark, tables_dir)
    return W.rate_card(raw.call_rates, raw.contract_plans, raw.rate_types)


def warehouse_build(spark, tables_dir):
    """Write the fact table, the customer dimension and the check reports.

    Returns a scan of the written fact table.
    """
    from dialbook.plans.build import write_warehouse
    return write_warehouse(spark, tables_dir).fact


def date_dim_build(spark, tables_dir):
    return W.date_dim(_fact(spark, tables_dir))


def merge_reconciliation(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return W.merge_reconciliation(wh.raw, wh.merged)


def primary_key_violations(spark, tables_dir):
    return W.primary_key_violations(_raw(spark, tables_dir))


def foreign_key_orphans(spark, tables_dir):
    """Orphan references; the fact's reference columns are written once and checked from there."""
    from dialbook.session import run_folder
    from dialbook.sources.sinks import table_materialize
    wh = _wh(spark, tables_dir)
    refs = table_materialize(wh.fact.select(*W.FACT_REFERENCES),
                             f"{run_folder(spark, 'orphans')}/fact_references")
    return W.foreign_key_orphans(refs, wh.current, wh.raw)


def unbilled_calls(spark, tables_dir):
    return W.unbilled_calls(_wh(spark, tables_dir))


def post_cancellation_calls(spark, tables_dir):
    return W.post_cancellation_calls(_wh(spark, tables_dir))


# ---------------------------------------------------------------- revenue reports

def data_period(spark, tables_dir):
    return R.data_period(_fact(spark, tables_dir))


def revenue_total(spark, tables_dir):
    return R.revenue_total(_fact(spark, tables_dir))


def revenue_by_quarter(spark, tables_dir):
    return R.revenue_by_quarter(_fact(spark, tables_dir))


def revenue_by_month(spark, tables_dir):
    return R.revenue_by_month(_fact(spark, tables_dir))


def revenue_by_customer(spark, tables_dir):
    return R.revenue_by_customer(_fact(spark, tables_dir))


def customer_rank(spark, tables_dir):
    return R.customer_rank(_fact(spark, tables_dir))


def customer_rank_in_month(spark, tables_dir):
    return R.customer_rank_in_month(_fact(spark, tables_dir))


def avg_cost_by_customer(spark, tables_dir):
    return R.avg_cost_by_customer(_fact(spark, tables_dir))


def monthly_bills(spark, tables_dir):
    return R.monthly_bills(_fact(spark, tables_dir))


def monthly_bills_by_cost(spark, tables_dir):
    return R.monthly_bills(_fact(spark, tables_dir), by_cost=True)


def itemised_bill(spark, tables_dir):
    return R.itemised_bill(_fact(spark, tables_dir))


def monthly_itemised_bills(spark, tables_dir):
    return R.monthly_itemised_bills(_fact(spark, tables_dir))


def revenue_by_plan(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.revenue_by_plan(wh.fact, wh.raw.plans)


def revenue_by_plan_and_type(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.revenue_by_plan_and_type(wh.fact, wh.raw.plans, wh.raw.types)


def avg_call_cost(spark, tables_dir):
    return R.avg_call_cost(_fact(spark, tables_dir))


def avg_cost_by_type(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.avg_cost_by_type(wh.fact, wh.raw.types)


def plan_revenue_by_month(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.plan_revenue_by_month(wh.fact, wh.raw.plans)


def revenue_by_county(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.revenue_by_county(wh.fact, wh.customers)


def revenue_by_grade(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.revenue_by_grade(wh.fact, wh.customers, wh.raw.nrs_descriptor)



def revenue_by_time_of_day(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.revenue_by_time_of_day(wh.fact, wh.raw.types)


def roaming_share_by_county(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.roaming_share_by_county(wh.fact, wh.customers)

# ---------------------------------------------------------------- customer reports

def age_distribution(spark, tables_dir):
    return R.age_distribution(_cust(spark, tables_dir))


def avg_age(spark, tables_dir):
    return R.avg_age(_cust(spark, tables_dir))


def grade_distribution(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    cust = W.customer_enrich(W.customers_dedup(raw.customers), raw.phone_codes)
    return R.grade_distribution(cust, raw.nrs_descriptor)


def customers_by_county(spark, tables_dir):
    return R.customers_by_county(_cust(spark, tables_dir))


def customers_by_location(spark, tables_dir):
    return R.customers_by_location(_cust(spark, tables_dir))


def avg_tenure(spark, tables_dir):
    return R.avg_tenure(_cust(spark, tables_dir))


def tenure_ranking(spark, tables_dir):
    return R.tenure_ranking(_cust(spark, tables_dir))


def tenure_anomalies(spark, tables_dir):
    return R.tenure_anomalies(_cust(spark, tables_dir))


def cancellations_by_date(spark, tables_dir):
    return R.cancellations_by_date(_cust(spark, tables_dir))


def monthly_churn_rate(spark, tables_dir):
    return R.monthly_churn_rate(_cust(spark, tables_dir))


def churn_rate_by_plan(spark, tables_dir):
    return R.churn_rate_by_plan(_cust(spark, tables_dir))


def retention_curve(spark, tables_dir):
    """Share of each plan's contracts still running after any number of months."""
    return R.retention_curve(_cust(spark, tables_dir))


def revenue_bridge(spark, tables_dir):
    """Monthly change in revenue by cancelled, silent, new and staying callers."""
    wh = _wh(spark, tables_dir)
    return R.revenue_bridge(wh.fact, wh.current)


def unusual_silence(spark, tables_dir):
    """Active customers now silent for longer than ever before."""
    wh = _wh(spark, tables_dir)
    return R.unusual_silence(wh.fact, wh.current)


def customer_360(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.customer_360(wh.fact, wh.customers)



def billing_reports(spark, tables_dir):
    """Write the warehouse and every report over it; return the index of written reports."""
    from dialbook.plans.report_suite import write_billing_reports
    return write_billing_reports(spark, tables_dir)


def bill_corrections(spark, tables_dir):
    """Each customer's monthly bills as billed and as they should be."""
    from dialbook.plans import billing
    return billing.bill_corrections(_wh(spark, tables_dir))


def plan_advice(spark, tables_dir):
    """The cheapest plan for each active customer's own connections."""
    from dialbook.plans import billing
    return billing.plan_advice(_wh(spark, tables_dir))


# ---------------------------------------------------------------- usage reports

def calls_by_customer(spark, tables_dir):
    return R.calls_by_customer(_wh(spark, tables_dir).merged)


def calls_by_customer_in_month(spark, tables_dir):
    return R.calls_by_customer_in_month(_wh(spark, tables_dir).merged)


def calls_by_time_of_day(spark, tables_dir):
    return R.calls_by_time_of_day(_wh(spark, tables_dir).merged)


def calls_by_weekday(spark, tables_dir):
    return R.calls_by_weekday(_wh(spark, tables_dir).merged)


def calls_by_day(spark, tables_dir):
    return R.calls_by_day(_wh(spark, tables_dir).merged)


def calls_by_month(spark, tables_dir):
    return R.calls_by_month(_wh(spark, tables_dir).merged)


def active_customer_count(spark, tables_dir):
    return R.active_customer_count(_fact(spark, tables_dir))


def silent_customers(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return R.silent_customers(wh.current, wh.fact)


def last_call_by_customer(spark, tables_dir):
    return R.last_call_by_customer(_fact(spark, tables_dir))


def approx_distinct_callers(spark, tables_dir):
    return R.approx_distinct_callers(_wh(spark, tables_dir).merged)


def approx_duration_quantiles(spark, tables_dir):
    return R.approx_duration_quantiles(_wh(spark, tables_dir).merged)


def approx_top_callers(spark, tables_dir):
    return R.approx_top_callers(_wh(spark, tables_dir).merged)


# ---------------------------------------------------------------- invoices, load and customer value

def invoice_run(spark, tables_dir):
    """Close every recorded month with one invoice per calling number; return all invoices."""
    from dialbook.plans.invoices import close_months
    return close_months(_wh(spark, tables_dir), run_folder(spark, "invoices"))


def network_busy_hours(spark, tables_dir):
    """Peak and mean number of connections that run at once, per clock hour."""
    from dialbook.plans.traffic import network_busy_hours as busy_hours
    return busy_hours(_raw(spark, tables_dir))


def customer_lifetime_value(spark, tables_dir):
    """Revenue that each active customer is expected to bring within a year."""
    from dialbook.plans import value
    wh = _wh(spark, tables_dir)
    return value.customer_lifetime_value(wh.fact, wh.current)


def customer_segments(spark, tables_dir):
    """Customers in five groups of similar usage, spending, age and loyalty; the groups' profiles are stored."""
    from dialbook.plans import value
    customers = table_materialize(customer_360(spark, tables_dir), run_folder(spark, "customer-summary"))
    return value.customer_segments(customers, run_folder(spark, "customer-segments"))


# ---------------------------------------------------------------- churn cases and models

def case_table(spark, tables_dir):
    """One churn case per customer and calendar month (years pooled)."""
    from dialbook.plans.churn import build_cases
    return build_cases(spark, tables_dir)


def case_table_leak_free(spark, tables_dir):
    """Monthly churn cases using only what is known by the end of the case month."""
    from dialbook.plans import features as FE
    wh = _wh(spark, tables_dir)
    return FE.case_table_leak_free(wh.fact, wh.customers, wh.raw.customer_service)


def case_count(spark, tables_dir):
    from dialbook.plans import features as FE
    return FE.case_count(case_table(spark, tables_dir))


def train_test_split(spark, tables_dir):
    """Write test, training and label tables; return every case's assignment."""
    from dialbook.plans.churn import prepare
    return prepare(spark, tables_dir).assigned


def undersample_training(spark, tables_dir):
    from dialbook.plans.churn import prepare
    return prepare(spark, tables_dir).balanced.select("case_id", "churned", "bucket")


def model_attributes(spark, tables_dir):
    from dialbook.plans import features as FE
    from dialbook.plans.churn import prepare
    return FE.model_attributes(prepare(spark, tables_dir).train)


def _train_job(spark, tables_dir, algorithm, training_set):
    from dialbook.plans.churn import prepare, score_test, train_and_save
    samples = prepare(spark, tables_dir)
    trained = train_and_save(samples, algorithm, training_set)
    return score_test(samples, trained).select("case_id", "prediction", "churn_probability")


def train_decision_tree(spark, tables_dir):
    return _train_job(spark, tables_dir, "decision_tree", "full")


def train_decision_tree_balanced(spark, tables_dir):
    return _train_job(spark, tables_dir, "decision_tree", "balanced")


def train_naive_bayes(spark, tables_dir):
    return _train_job(spark, tables_dir, "naive_bayes", "full")


def train_naive_bayes_balanced(spark, tables_dir):
    return _train_job(spark, tables_dir, "naive_bayes", "balanced")


def train_random_forest(spark, tables_dir):
    return _train_job(spark, tables_dir, "random_forest", "full")


def train_random_forest_balanced(spark, tables_dir):
    return _train_job(spark, tables_dir, "random_forest", "balanced")


def churn_scoring(spark, tables_dir, algorithm="random_forest", training_set="full"):
    """Score the test sample with a saved model loaded back from storage."""
    from dialbook.plans import models as M
    from dialbook.plans.churn import prepare, train_and_save
    samples = prepare(spark, tables_dir)
    trained = train_and_save(samples, algorithm, training_set)
    return M.score(M.load(trained.path), samples.test)


def confusion_matrix(spark, tables_dir):
    from dialbook.plans.churn import compare_models, prepare
    return compare_models(prepare(spark, tables_dir))[0]


def churn_model_comparison(spark, tables_dir):
    from dialbook.plans.churn import compare_models, prepare
    return compare_models(prepare(spark, tables_dir))[1]


def customer_churn_scores(spark, tables_dir):
    """Probability of leaving next month for every customer with an open contract, from the best of six models."""
    from dialbook.plans.churn import churn_scores
    wh = _wh(spark, tables_dir)
    return churn_scores(wh.fact, wh.customers, wh.raw.customer_service)


def churn_backtest(spark, tables_dir):
    """How many leavers each algorithm would have found in past months, from earlier months alone."""
    from dialbook.plans import backtest
    return backtest.churn_backtest(case_table_leak_free(spark, tables_dir))


def churn_drivers(spark, tables_dir):
    """How much the churn forecast depends on each customer attribute."""
    from dialbook.plans import backtest
    return backtest.churn_drivers(case_table_leak_free(spark, tables_dir))


def warehouse_to_churn_models(spark, tables_dir):
    """Store the warehouse once, then cases, samples and six models from it; return each table's totals."""
    from dialbook.plans import workflow
    tables = workflow.warehouse_to_churn_models(_raw(spark, tables_dir), run_folder(spark, "churn-workflow"))
    return workflow.table_totals(tables)
