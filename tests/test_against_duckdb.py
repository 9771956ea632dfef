"""Every warehouse and report job against its DuckDB statement.

Runs on the sf0.01 tables and on the small table copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from dialbook import jobs
from dialbook.plans import duckdb_sql as S

from compare import assert_same

CASES = {
    "calls_load": S.CALLS_LOAD,
    "call_classify": S.CALL_CLASSIFY,
    "calls_merge": S.CALLS_MERGE,
    "customers_dedup": S.CUSTOMERS_DEDUP,
    "customer_enrich": S.CUSTOMER_ENRICH,
    "rate_card": S.RATE_CARD,
    "date_dim_build": S.DATE_DIM,
    "merge_reconciliation": S.MERGE_RECONCILIATION,
    "primary_key_violations": S.PRIMARY_KEY_VIOLATIONS,
    "foreign_key_orphans": S.FOREIGN_KEY_ORPHANS,
    "unbilled_calls": S.UNBILLED_CALLS,
    "post_cancellation_calls": S.POST_CANCELLATION_CALLS,
    "data_period": S.DATA_PERIOD,
    "revenue_total": S.REVENUE_TOTAL,
    "bill_corrections": S.BILL_CORRECTIONS,
    "plan_advice": S.PLAN_ADVICE,
    "invoice_run": S.INVOICES,
    "network_busy_hours": S.NETWORK_BUSY_HOURS,
    "revenue_by_quarter": S.REVENUE_BY_QUARTER,
    "revenue_by_month": S.REVENUE_BY_MONTH,
    "revenue_by_customer": S.REVENUE_BY_CUSTOMER,
    "customer_rank": S.CUSTOMER_RANK,
    "customer_rank_in_month": S.CUSTOMER_RANK_IN_MONTH,
    "avg_cost_by_customer": S.AVG_COST_BY_CUSTOMER,
    "monthly_bills": S.MONTHLY_BILLS,
    "itemised_bill": S.ITEMISED_BILL,
    "monthly_itemised_bills": S.MONTHLY_ITEMISED_BILLS,
    "revenue_by_plan": S.REVENUE_BY_PLAN,
    "revenue_by_plan_and_type": S.REVENUE_BY_PLAN_AND_TYPE,
    "avg_call_cost": S.AVG_CALL_COST,
    "avg_cost_by_type": S.AVG_COST_BY_TYPE,
    "plan_revenue_by_month": S.PLAN_REVENUE_BY_MONTH,
    "revenue_by_county": S.REVENUE_BY_COUNTY,
    "revenue_by_grade": S.REVENUE_BY_GRADE,
    "revenue_by_time_of_day": S.REVENUE_BY_TIME_OF_DAY,
    "roaming_share_by_county": S.ROAMING_SHARE_BY_COUNTY,
    "age_distribution": S.AGE_DISTRIBUTION,
    "avg_age": S.AVG_AGE,
    "grade_distribution": S.GRADE_DISTRIBUTION,
    "customers_by_county": S.CUSTOMERS_BY_COUNTY,
    "customers_by_location": S.CUSTOMERS_BY_LOCATION,
    "avg_tenure": S.AVG_TENURE,
    "tenure_ranking": S.TENURE_RANKING,
    "tenure_anomalies": S.TENURE_ANOMALIES,
    "cancellations_by_date": S.CANCELLATIONS_BY_DATE,
    "monthly_churn_rate": S.MONTHLY_CHURN_RATE,
    "churn_rate_by_plan": S.CHURN_RATE_BY_PLAN,
    "retention_curve": S.RETENTION_CURVE,
    "revenue_bridge": S.REVENUE_BRIDGE,
    "unusual_silence": S.UNUSUAL_SILENCE,
    "customer_360": S.CUSTOMER_360,
    "calls_by_customer": S.CALLS_BY_CUSTOMER,
    "calls_by_customer_in_month": S.CALLS_BY_CUSTOMER_IN_MONTH,
    "calls_by_time_of_day": S.CALLS_BY_TIME_OF_DAY,
    "calls_by_weekday": S.CALLS_BY_WEEKDAY,
    "calls_by_day": S.CALLS_BY_DAY,
    "calls_by_month": S.CALLS_BY_MONTH,
    "active_customer_count": S.ACTIVE_CUSTOMER_COUNT,
    "silent_customers": S.SILENT_CUSTOMERS,
    "last_call_by_customer": S.LAST_CALL_BY_CUSTOMER,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, tables), tables, CASES[name])
