"""Reference SQL (DuckDB dialect) stating what the warehouse and report jobs return.

The statements read the raw tables as views under their own names and spell
each result out from its definition, independently of the Spark plans: a
window picks the newest contract, plain joins price the calls, and integer
arithmetic rounds money and month fractions.  Tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from dialbook import schemas


def _months31(a: str, b: str) -> str:
    """31 * months(a, b) for dates, as an integer expression."""
    return (f"(((year({a}) - year({b})) * 12 + (month({a}) - month({b}))) * 31"
            f" + CASE WHEN day({a}) = day({b}) OR (last_day({a}) = {a} AND last_day({b}) = {b})"
            f" THEN 0 ELSE day({a}) - day({b}) END)")


def _round_div(num: str, den: str) -> str:
    """num / den rounded half away from zero (den > 0), as an integer."""
    return f"(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})))"


def _hundredths(expr: str, dtype: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) * 0.01 AS {dtype})"


AS_OF = "DATE '2021-12-01'"
END_DATE = "try_strptime(contract_end_date, '%Y-%m-%d')::DATE"

CALL_TYPE = """CASE WHEN is_roaming = 'TRUE' THEN 4
         WHEN is_international = 'TRUE' THEN 3
         WHEN is_international = 'FALSE' AND is_roaming = 'FALSE'
              AND (hour(call_time) >= 17 OR hour(call_time) < 9) THEN 2
         ELSE 1 END"""

# Common table expressions: current contracts, customer dimension, merged
# records and the priced fact table.
WAREHOUSE_CTES = f"""
current_contract AS (
  SELECT phone_number, dob, plan_id, nrs, contract_start_date, contract_end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY phone_number ORDER BY
        contract_start_date DESC NULLS LAST, dob DESC NULLS LAST, plan_id DESC NULLS LAST,
        nrs DESC NULLS LAST, contract_end_date DESC NULLS LAST) AS rn
    FROM customers) WHERE rn = 1
),
cust AS (
  SELECT c.*,
    CAST(floor({_months31(AS_OF, 'c.dob')} / 372.0) AS INTEGER) AS age,
    {_hundredths(_round_div(_months31(f'coalesce({END_DATE}, {AS_OF})', 'c.contract_start_date') + ' * 100', '372'), 'DECIMAL(5,2)')} AS years_under_contract,
    coalesce(p3.location, p2.location, p1.location) AS location,
    CASE WHEN p3.prefix IS NOT NULL THEN p3.county WHEN p2.prefix IS NOT NULL THEN p2.county
         ELSE p1.county END AS county
  FROM current_contract c
  LEFT JOIN phone_codes p3 ON substr(c.phone_number, 2, 3) = CAST(p3.prefix AS VARCHAR)
  LEFT JOIN phone_codes p2 ON substr(c.phone_number, 2, 2) = CAST(p2.prefix AS VARCHAR)
  LEFT JOIN phone_codes p1 ON substr(c.phone_number, 2, 1) = CAST(p1.prefix AS VARCHAR)
),
merged AS (
  SELECT connection_id, phone_number, call_time, duration, {CALL_TYPE} AS call_type FROM calls
  UNION
  SELECT connection_id, phone_number, call_time, duration, call_type_id FROM voicemails
  UNION
  SELECT connection_id, phone_number, call_time, duration, call_type_id FROM customer_service
),
priced AS (
  SELECT m.*, cc.plan_id, r.cost_per_minute, cc.phone_number IS NOT NULL AS contract_found,
         r.plan_id IS NOT NULL AS tariff_found, cc.contract_end_date,
         {_hundredths(_round_div('CAST(m.duration AS BIGINT) * CAST(r.cost_per_minute * 100 AS BIGINT)', '60'), 'DECIMAL(18,2)')} AS total_cost
  FROM merged m
  LEFT JOIN current_contract cc ON m.phone_number = cc.phone_number
  LEFT JOIN call_rates r ON r.plan_id = cc.plan_id AND r.call_type_id = m.call_type
),
fact AS (
  SELECT connection_id, phone_number, call_time, duration, call_type, plan_id, cost_per_minute, total_cost
  FROM priced
)"""


def with_warehouse(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{select}"


def _mean(cents_sum: str, n: str, dtype: str = "DECIMAL(28,2)") -> str:
    return f"CASE WHEN {n} > 0 THEN {_hundredths(_round_div(cents_sum, n), dtype)} END"


MEAN_COST = _mean("sum(CAST(total_cost * 100 AS BIGINT))", "count(total_cost)")
REVENUE = "CAST(sum(total_cost) AS DECIMAL(28,2)) AS revenue"
MONTH_NAME = "strftime(call_time, '%B')"
DAY_NAME = "strftime(call_time, '%A')"
TIME_OF_DAY = """CASE WHEN hour(call_time) BETWEEN 0 AND 5 THEN 'night'
     WHEN hour(call_time) BETWEEN 6 AND 11 THEN 'morning'
     WHEN hour(call_time) BETWEEN 12 AND 16 THEN 'afternoon'
     WHEN hour(call_time) BETWEEN 17 AND 23 THEN 'evening' END"""
BILL_MONTH = "CAST(date_trunc('month', call_time) AS DATE)"


def _key_text(*parts: str) -> str:
    return " || '|' || ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)


def _pk(table: str, *cols: str) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, {_key_text(*cols)} AS key_value, count(*) AS rows "
            f"FROM {table} GROUP BY {', '.join(cols)} HAVING count(*) > 1 OR {nulls}")


def _fk(name: str, child: str, child_cols: list[str], parent: str, parent_cols: list[str]) -> str:
    on = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(child_cols, parent_cols))
    notnull = " AND ".join(f"c.{cc} IS NOT NULL" for cc in child_cols)
    return (f"SELECT '{name}' AS constraint_name, {_key_text(*['c.' + c for c in child_cols])} AS child_value, "
            f"count(*) AS rows FROM {child} c WHERE {notnull} AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE {on}) GROUP BY {', '.join('c.' + c for c in child_cols)}")


CALLS_LOAD = """
SELECT connection_id, phone_number, call_time, duration,
  CASE is_international WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_international,
  CASE is_roaming WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_roaming,
  recorded_at,
  coalesce(is_international IN ('TRUE', 'FALSE') AND is_roaming IN ('TRUE', 'FALSE'), false) AS flags_valid
FROM calls"""

CALL_CLASSIFY = f"""
SELECT connection_id, phone_number, call_time, duration, recorded_at, CAST({CALL_TYPE} AS INTEGER) AS call_type
FROM calls"""

CALLS_MERGE = with_warehouse("SELECT * FROM merged")
CUSTOMERS_DEDUP = with_warehouse("SELECT * FROM current_contract")
CUSTOMER_ENRICH = with_warehouse("SELECT * FROM cust")

RATE_CARD = """
SELECT r.plan_id, p.name AS contract_name, r.call_type_id, t.name AS rate_name, r.cost_per_minute
FROM call_rates r LEFT JOIN contract_plans p ON p.id = r.plan_id LEFT JOIN rate_types t ON t.id = r.call_type_id"""

WAREHOUSE_FACT = with_warehouse("SELECT * FROM fact")

DATE_DIM = with_warehouse(f"""
SELECT DISTINCT call_time AS date_long, CAST(quarter(call_time) AS INTEGER) AS quarter,
  CAST(month(call_time) AS INTEGER) AS month_num, {MONTH_NAME} AS month_name, {DAY_NAME} AS day_name,
  {TIME_OF_DAY} AS time_of_day
FROM fact WHERE call_time IS NOT NULL""")

MERGE_RECONCILIATION = with_warehouse("""
SELECT 'calls' AS table_name, count(*) AS row_count FROM calls
UNION ALL SELECT 'voicemails', count(*) FROM voicemails
UNION ALL SELECT 'customer_service', count(*) FROM customer_service
UNION ALL SELECT 'all_calls', count(*) FROM merged""")

PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join([
    _pk("calls", "connection_id"), _pk("voicemails", "connection_id"),
    _pk("customer_service", "connection_id"), _pk("customers", "phone_number"),
    _pk("contract_plans", "id"), _pk("rate_types", "id"), _pk("call_rates", "plan_id", "call_type_id"),
])

FOREIGN_KEY_ORPHANS = with_warehouse("\nUNION ALL\n".join([
    _fk("fact_date", "fact", ["call_time"], "(SELECT DISTINCT call_time AS date_long FROM fact)", ["date_long"]),
    _fk("fact_customer", "fact", ["phone_number"], "current_contract", ["phone_number"]),
    _fk("fact_plan", "fact", ["plan_id"], "contract_plans", ["id"]),
    _fk("fact_rate_type", "fact", ["call_type"], "rate_types", ["id"]),
    _fk("fact_call_rate", "fact", ["plan_id", "call_type"], "call_rates", ["plan_id", "call_type_id"]),
    _fk("customer_grade", "current_contract", ["nrs"], "nrs_descriptor", ["nrs"]),
]))

UNBILLED_CALLS = with_warehouse("""
SELECT connection_id, phone_number, call_time, duration, call_type,
  CASE WHEN NOT contract_found THEN 'unknown_customer' WHEN plan_id IS NULL THEN 'no_plan'
       WHEN NOT tariff_found THEN 'no_tariff' WHEN duration IS NULL THEN 'no_duration' END AS reason
FROM priced WHERE total_cost IS NULL""")

POST_CANCELLATION_CALLS = with_warehouse(f"""
SELECT connection_id, phone_number, call_time, duration, call_type, {END_DATE} AS contract_end_date,
  CAST(date_diff('day', {END_DATE}, CAST(call_time AS DATE)) AS INTEGER) AS days_after, total_cost
FROM priced WHERE {END_DATE} IS NOT NULL AND call_time >= CAST({END_DATE} AS TIMESTAMP)""")

_PERIOD_SECONDS = ("(((year(last_call) - year(first_call)) * 12 + (month(last_call) - month(first_call))) * 2678400"
                   " + CASE WHEN day(last_call) = day(first_call) OR (last_day(last_call) = CAST(last_call AS DATE)"
                   " AND last_day(first_call) = CAST(first_call AS DATE)) THEN 0 ELSE"
                   " (day(last_call) - day(first_call)) * 86400 + (epoch(last_call::TIME) - epoch(first_call::TIME)) END)")

DATA_PERIOD = with_warehouse(f"""
SELECT first_call, last_call,
  {_hundredths(_round_div(f'CAST({_PERIOD_SECONDS} AS BIGINT) * 100', '2678400'), 'DECIMAL(10,2)')} AS period_months
FROM (SELECT min(call_time) AS first_call, max(call_time) AS last_call FROM fact)""")

REVENUE_TOTAL = with_warehouse(f"SELECT {REVENUE} FROM fact")
REVENUE_BY_QUARTER = with_warehouse(
    f"SELECT CAST(quarter(call_time) AS INTEGER) AS quarter, {REVENUE} FROM fact GROUP BY 1")
REVENUE_BY_MONTH = with_warehouse(f"SELECT {MONTH_NAME} AS month_name, {REVENUE} FROM fact GROUP BY 1")
REVENUE_BY_CUSTOMER = with_warehouse(f"SELECT phone_number, {REVENUE} FROM fact GROUP BY 1")


def _rank(where: str = "") -> str:
    return with_warehouse(f"""
SELECT phone_number, revenue,
  CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS ranking
FROM (SELECT phone_number, {REVENUE} FROM fact {where} GROUP BY 1)""")


CUSTOMER_RANK = _rank()
CUSTOMER_RANK_IN_MONTH = _rank("WHERE month(call_time) = 1")
AVG_COST_BY_CUSTOMER = with_warehouse(f"SELECT phone_number, {MEAN_COST} AS avg_cost FROM fact GROUP BY 1")
MONTHLY_BILLS = with_warehouse(f"""
SELECT phone_number, {MONTH_NAME} AS month_name, CAST(month(call_time) AS INTEGER) AS month_num, {REVENUE}
FROM fact GROUP BY 1, 2, 3""")

ITEMISED_BILL = f"""WITH {WAREHOUSE_CTES},
busiest AS (
  SELECT phone_number FROM fact WHERE month(call_time) = 1 GROUP BY 1
  ORDER BY count(*) DESC, phone_number LIMIT 1
),
bill_rows AS (
  SELECT * FROM fact WHERE month(call_time) = 1 AND phone_number IN (SELECT phone_number FROM busiest)
)
SELECT phone_number, call_type, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total FROM bill_rows GROUP BY 1, 2
UNION ALL SELECT phone_number, NULL, CAST(sum(total_cost) AS DECIMAL(28,2)) FROM bill_rows GROUP BY 1
UNION ALL SELECT NULL, NULL, CAST(sum(total_cost) AS DECIMAL(28,2)) FROM bill_rows HAVING count(*) > 0"""

MONTHLY_ITEMISED_BILLS = with_warehouse(f"""
SELECT phone_number, {BILL_MONTH} AS bill_month, 'item' AS line, call_type, count(*) AS calls,
  CAST(sum(total_cost) AS DECIMAL(28,2)) AS total
FROM fact WHERE call_time IS NOT NULL GROUP BY 1, 2, 4
UNION ALL
SELECT phone_number, {BILL_MONTH}, 'subtotal', NULL, count(*), CAST(sum(total_cost) AS DECIMAL(28,2))
FROM fact WHERE call_time IS NOT NULL GROUP BY 1, 2""")

REVENUE_BY_PLAN = with_warehouse(f"""
SELECT f.plan_id, p.name AS plan_name, {REVENUE} FROM fact f JOIN contract_plans p ON p.id = f.plan_id GROUP BY 1, 2""")

REVENUE_BY_PLAN_AND_TYPE = with_warehouse(f"""
SELECT f.plan_id, p.name AS plan_name, f.call_type, t.name AS rate_name, {REVENUE}
FROM fact f JOIN contract_plans p ON p.id = f.plan_id JOIN rate_types t ON t.id = f.call_type GROUP BY 1, 2, 3, 4""")

AVG_CALL_COST = with_warehouse(f"SELECT {MEAN_COST} AS avg_cost FROM fact")
AVG_COST_BY_TYPE = with_warehouse(f"""
SELECT f.call_type, t.name AS rate_name, {MEAN_COST} AS avg_cost
FROM fact f JOIN rate_types t ON t.id = f.call_type GROUP BY 1, 2""")

PLAN_REVENUE_BY_MONTH = with_warehouse(f"""
SELECT {BILL_MONTH} AS bill_month, f.plan_id, p.name AS plan_name, count(*) AS calls, {REVENUE}
FROM fact f JOIN contract_plans p ON p.id = f.plan_id WHERE call_time IS NOT NULL GROUP BY 1, 2, 3""")

REVENUE_BY_COUNTY = with_warehouse(f"""
SELECT c.county, count(DISTINCT f.phone_number) AS customers, count(*) AS calls, {REVENUE}
FROM fact f JOIN cust c ON c.phone_number = f.phone_number GROUP BY 1""")

REVENUE_BY_GRADE = with_warehouse(f"""
SELECT c.nrs, n.nrs_label, count(DISTINCT f.phone_number) AS customers, count(*) AS calls, {REVENUE}
FROM fact f JOIN cust c ON c.phone_number = f.phone_number JOIN nrs_descriptor n ON n.nrs = c.nrs GROUP BY 1, 2""")

REVENUE_BY_TIME_OF_DAY = with_warehouse(f"""
SELECT {TIME_OF_DAY} AS time_of_day, f.call_type, t.name AS rate_name, count(*) AS calls, {REVENUE}
FROM fact f LEFT JOIN rate_types t ON t.id = f.call_type GROUP BY 1, 2, 3""")

_FOREIGN_CENTS = "CAST((roaming_revenue + international_revenue) * 100 AS BIGINT) * 10000"
ROAMING_SHARE_BY_COUNTY = with_warehouse(f"""
SELECT county, customers, revenue, roaming_revenue, international_revenue,
  CASE WHEN revenue > 0 THEN {_round_div(_FOREIGN_CENTS, 'CAST(revenue * 100 AS BIGINT)')} / 10000.0 END
    AS foreign_share
FROM (
  SELECT c.county, count(DISTINCT f.phone_number) AS customers, {REVENUE},
    CAST(coalesce(sum(CASE WHEN f.call_type = 4 THEN f.total_cost END), 0) AS DECIMAL(28,2)) AS roaming_revenue,
    CAST(coalesce(sum(CASE WHEN f.call_type = 3 THEN f.total_cost END), 0) AS DECIMAL(28,2))
      AS international_revenue
  FROM fact f JOIN cust c ON c.phone_number = f.phone_number GROUP BY 1)""")

AGE_DISTRIBUTION = with_warehouse("SELECT age, count(*) AS frequency FROM cust GROUP BY 1")
AVG_AGE = with_warehouse(
    f"SELECT {_mean('sum(CAST(age AS BIGINT) * 100)', 'count(age)', 'DECIMAL(10,2)')} AS avg_age FROM cust")
GRADE_DISTRIBUTION = with_warehouse("""
SELECT c.nrs, n.nrs_label, n.nrs_description, count(*) AS frequency
FROM cust c JOIN nrs_descriptor n ON n.nrs = c.nrs GROUP BY 1, 2, 3""")
CUSTOMERS_BY_COUNTY = with_warehouse("SELECT county, count(*) AS customers FROM cust GROUP BY 1")
CUSTOMERS_BY_LOCATION = with_warehouse("SELECT location, count(*) AS customers FROM cust GROUP BY 1")
AVG_TENURE = with_warehouse(
    f"SELECT {_mean('sum(CAST(years_under_contract * 100 AS BIGINT))', 'count(years_under_contract)', 'DECIMAL(10,2)')}"
    " AS avg_years FROM cust")
TENURE_RANKING = with_warehouse("SELECT phone_number, years_under_contract FROM cust")
TENURE_ANOMALIES = with_warehouse("""
SELECT *, (SELECT min(years_under_contract) FROM cust) AS min_years FROM cust
WHERE years_under_contract = (SELECT min(years_under_contract) FROM cust)""")
CANCELLATIONS_BY_DATE = with_warehouse(
    "SELECT contract_end_date, count(contract_end_date) AS cancelling FROM cust GROUP BY 1")

_CHURN_BASE = f"""
, months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2021-05-01', INTERVAL 1 MONTH) t(m)),
flags AS (
  SELECT m.month, c.plan_id, c.contract_start_date,
    CASE WHEN CAST(date_trunc('month', {END_DATE}) AS DATE) = CAST(m.month + INTERVAL 1 MONTH AS DATE) THEN 1 ELSE 0 END AS cancels
  FROM months m JOIN cust c
    ON c.contract_start_date < m.month + INTERVAL 1 MONTH
   AND ({END_DATE} IS NULL OR {END_DATE} > m.month)
)"""

MONTHLY_CHURN_RATE = (
    f"WITH {WAREHOUSE_CTES}{_CHURN_BASE}\n"
    "SELECT m.month, coalesce(count(f.month), 0) AS active, coalesce(sum(f.cancels), 0) AS cancelling,\n"
    "  CASE WHEN count(f.month) > 0 THEN sum(f.cancels) / count(f.month) END AS churn_rate\n"
    "FROM months m LEFT JOIN flags f ON f.month = m.month GROUP BY 1")

CHURN_RATE_BY_PLAN = (
    f"WITH {WAREHOUSE_CTES}{_CHURN_BASE}\n"
    "SELECT month, plan_id, count(*) AS active, sum(cancels) AS cancelling,\n"
    "  sum(cancels) / count(*) AS churn_rate FROM flags GROUP BY 1, 2")

RETENTION_CURVE = (
    f"WITH {WAREHOUSE_CTES}{_CHURN_BASE}\n" """, aged AS (
  SELECT plan_id, CAST(date_diff('month', contract_start_date, month) AS INTEGER) AS tenure_months,
    count(*) AS active, sum(cancels) AS cancelling FROM flags GROUP BY 1, 2)
SELECT *, product(1 - cancelling / active) OVER (PARTITION BY plan_id ORDER BY tenure_months) AS survival FROM aged""")

REVENUE_BRIDGE = with_warehouse(f""", spent AS (
  SELECT phone_number, {BILL_MONTH} AS month, coalesce(sum(total_cost), 0) AS revenue
  FROM fact WHERE call_time IS NOT NULL GROUP BY 1, 2),
steps AS (
  SELECT coalesce(n.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month, n.revenue AS now, b.revenue AS before,
    coalesce(n.phone_number, b.phone_number) AS phone_number
  FROM spent n FULL JOIN spent b
    ON n.phone_number IS NOT DISTINCT FROM b.phone_number AND n.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)),
ended AS (
  SELECT s.*, coalesce({END_DATE} <= last_day(month), false) AS cancelled
  FROM steps s LEFT JOIN current_contract USING (phone_number))
SELECT month, coalesce(sum(before), 0) AS previous_revenue,
  coalesce(sum(before) FILTER (now IS NULL AND cancelled), 0) AS lost_cancelled,
  coalesce(sum(before) FILTER (now IS NULL AND NOT cancelled), 0) AS lost_silent,
  coalesce(sum(now) FILTER (before IS NULL), 0) AS gained,
  coalesce(sum(now - before), 0) AS staying_change, sum(now) AS revenue
FROM ended GROUP BY month HAVING count(now) > 0""")

UNUSUAL_SILENCE = with_warehouse(""", gaps AS (
  SELECT phone_number, call_time,
    epoch_us(call_time) - epoch_us(lag(call_time) OVER (PARTITION BY phone_number ORDER BY call_time)) AS gap
  FROM (SELECT DISTINCT phone_number, call_time FROM fact WHERE call_time IS NOT NULL)),
silences AS (
  SELECT phone_number, max(call_time) AS last_call, max(gap) AS gap,
    (SELECT epoch_us(max(call_time)) FROM fact) - epoch_us(max(call_time)) AS silence
  FROM gaps GROUP BY 1)
SELECT phone_number, last_call, silence // 86400000000 AS silent_days, gap // 86400000000 AS longest_gap_days,
  (SELECT coalesce(sum(total_cost), 0) FROM fact f WHERE f.phone_number = s.phone_number) AS revenue
FROM silences s JOIN current_contract c USING (phone_number)
WHERE c.contract_end_date IS NULL AND silence > gap""")

CUSTOMER_360 = with_warehouse("""
SELECT c.phone_number, c.plan_id, c.nrs, c.age, c.county, c.years_under_contract, c.contract_end_date,
  count(f.phone_number) AS total_calls,
  count(CASE WHEN f.call_type = 6 THEN 1 END) AS support_calls,
  count(CASE WHEN f.call_type = 4 THEN 1 END) AS roaming_calls,
  count(CASE WHEN f.call_type = 3 THEN 1 END) AS international_calls,
  CAST(coalesce(sum(f.total_cost), 0) AS DECIMAL(28,2)) AS revenue,
  max(f.call_time) AS last_call
FROM cust c LEFT JOIN fact f ON f.phone_number = c.phone_number
GROUP BY 1, 2, 3, 4, 5, 6, 7""")

CALLS_BY_CUSTOMER = with_warehouse("SELECT phone_number, count(*) AS total_calls FROM fact GROUP BY 1")
CALLS_BY_CUSTOMER_IN_MONTH = with_warehouse(
    "SELECT phone_number, count(*) AS total_calls FROM fact WHERE month(call_time) = 1 GROUP BY 1")
CALLS_BY_TIME_OF_DAY = with_warehouse(f"SELECT {TIME_OF_DAY} AS time_of_day, count(*) AS total_calls FROM fact GROUP BY 1")
CALLS_BY_WEEKDAY = with_warehouse(f"SELECT {DAY_NAME} AS day_name, count(*) AS total_calls FROM fact GROUP BY 1")
CALLS_BY_DAY = with_warehouse("SELECT CAST(call_time AS DATE) AS call_date, count(*) AS total_calls FROM fact GROUP BY 1")
CALLS_BY_MONTH = with_warehouse(
    f"SELECT CAST(month(call_time) AS INTEGER) AS month_num, {MONTH_NAME} AS month_name, count(*) AS total_calls "
    "FROM fact GROUP BY 1, 2")
ACTIVE_CUSTOMER_COUNT = with_warehouse("SELECT count(DISTINCT phone_number) AS customers FROM fact")
SILENT_CUSTOMERS = with_warehouse("""
SELECT phone_number FROM current_contract c
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.phone_number = c.phone_number)""")
LAST_CALL_BY_CUSTOMER = with_warehouse("SELECT phone_number, max(call_time) AS last_call FROM fact GROUP BY 1")


# ---------------------------------------------------------------- churn cases and samples

def _bucket(case_id: str, seed: str = "0") -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || {case_id}), 1, 8))::UBIGINT % 100 AS INTEGER)"


CASE_CTES = f""",
monthly AS (
  SELECT f.phone_number, CAST(month(f.call_time) AS INTEGER) AS month_num,
    CAST(sum(f.total_cost) AS DECIMAL(28,2)) AS cost_per_month, count(*) AS total_calls,
    CAST(max(CASE WHEN f.call_type = 4 THEN 1 ELSE 0 END) AS INTEGER) AS made_roaming,
    CAST(max(CASE WHEN f.call_type = 3 THEN 1 ELSE 0 END) AS INTEGER) AS made_international
  FROM fact f WHERE f.call_time IS NOT NULL
    AND EXISTS (SELECT 1 FROM cust c WHERE c.phone_number = f.phone_number)
  GROUP BY 1, 2
),
cases AS (
  SELECT m.phone_number || CAST(m.month_num AS VARCHAR) AS case_id, m.phone_number, m.month_num,
    m.cost_per_month, m.total_calls, c.plan_id, c.nrs, c.age, c.county,
    {_hundredths(_round_div(_months31(f"coalesce(CAST(date_trunc('month', {END_DATE}) AS DATE), {AS_OF})", 'c.contract_start_date') + ' * 100', '372'), 'DECIMAL(5,2)')} AS years_under_contract,
    CASE WHEN EXISTS (SELECT 1 FROM customer_service s WHERE s.phone_number = m.phone_number) THEN 1 ELSE 0 END AS made_custserv,
    m.made_roaming, m.made_international,
    CASE WHEN {END_DATE} IS NOT NULL AND m.month_num = month({END_DATE}) - 1 THEN 1 ELSE 0 END AS churned
  FROM monthly m JOIN cust c ON c.phone_number = m.phone_number
),
assigned AS (
  SELECT case_id, churned, {_bucket('case_id')} AS bucket FROM cases
)"""

CASE_TABLE = f"WITH {WAREHOUSE_CTES}{CASE_CTES}\nSELECT * FROM cases"
CASE_COUNT = (f"WITH {WAREHOUSE_CTES}{CASE_CTES}\n"
              "SELECT count(*) AS cases, count(CASE WHEN churned = 1 THEN 1 END) AS churned_cases FROM cases")
TRAIN_TEST_SPLIT = (f"WITH {WAREHOUSE_CTES}{CASE_CTES}\n"
                    "SELECT case_id, churned, bucket, CASE WHEN bucket <= 20 THEN 'test' ELSE 'train' END AS sample "
                    "FROM assigned")
UNDERSAMPLE_TRAINING = (f"WITH {WAREHOUSE_CTES}{CASE_CTES}\n"
                        "SELECT case_id, churned, bucket FROM assigned "
                        "WHERE bucket > 20 AND (churned = 1 OR bucket > 80)")

_ATTRIBUTES = [
    ("phone_number", "categorical", "identifier"), ("month_num", "numerical", "input"),
    ("cost_per_month", "numerical", "input"), ("total_calls", "numerical", "input"),
    ("plan_id", "numerical", "input"), ("nrs", "categorical", "input"), ("age", "numerical", "input"),
    ("county", "categorical", "input"), ("years_under_contract", "numerical", "input"),
    ("made_custserv", "numerical", "input"), ("made_roaming", "numerical", "input"),
    ("made_international", "numerical", "input"), ("churned", "numerical", "target"),
]

MODEL_ATTRIBUTES = (
    f"WITH {WAREHOUSE_CTES}{CASE_CTES},\n"
    f"train AS (SELECT * FROM cases WHERE {_bucket('case_id')} > 20)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS attribute_name, '{kind}' AS attribute_type, '{role}' AS role, "
        f"count(*) - count({name}) AS nulls, count(DISTINCT {name}) AS distinct_values FROM train"
        for name, kind, role in _ATTRIBUTES))

CASE_TABLE_LEAK_FREE = f"""WITH {WAREHOUSE_CTES},
monthly AS (
  SELECT f.phone_number, {BILL_MONTH} AS case_month,
    CAST(sum(f.total_cost) AS DECIMAL(28,2)) AS cost_per_month, count(*) AS total_calls,
    CAST(max(CASE WHEN f.call_type = 4 THEN 1 ELSE 0 END) AS INTEGER) AS made_roaming,
    CAST(max(CASE WHEN f.call_type = 3 THEN 1 ELSE 0 END) AS INTEGER) AS made_international
  FROM fact f WHERE f.call_time IS NOT NULL GROUP BY 1, 2
)
SELECT m.phone_number || '|' || strftime(m.case_month, '%Y-%m') AS case_id, m.phone_number, m.case_month,
  m.cost_per_month, m.total_calls, c.plan_id, c.nrs,
  CAST(floor({_months31('last_day(m.case_month)', 'c.dob')} / 372.0) AS INTEGER) AS age, c.county,
  {_hundredths(_round_div(_months31('last_day(m.case_month)', 'c.contract_start_date') + ' * 100', '372'), 'DECIMAL(5,2)')} AS years_under_contract,
  CASE WHEN EXISTS (SELECT 1 FROM customer_service s WHERE s.phone_number = m.phone_number
       AND CAST(date_trunc('month', s.call_time) AS DATE) = m.case_month) THEN 1 ELSE 0 END AS made_custserv,
  m.made_roaming, m.made_international,
  CASE WHEN CAST(date_trunc('month', {END_DATE}) AS DATE) = CAST(m.case_month + INTERVAL 1 MONTH AS DATE)
       THEN 1 ELSE 0 END AS churned
FROM monthly m JOIN cust c ON c.phone_number = m.phone_number"""


# ---------------------------------------------------------------- running totals kept by streams

MONTHLY_BILLS_STREAM = with_warehouse(f"""
SELECT phone_number, {BILL_MONTH} AS bill_month, count(*) AS calls, {REVENUE}
FROM fact WHERE call_time IS NOT NULL GROUP BY 1, 2""")

DAILY_REVENUE_STREAM = with_warehouse(f"""
SELECT CAST(call_time AS DATE) AS call_date, count(*) AS calls, {REVENUE}
FROM fact WHERE call_time IS NOT NULL GROUP BY 1""")


def _latest(table: str) -> str:
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY connection_id "
            "ORDER BY recorded_at DESC) = 1)")


_DIGITS = "nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '')"
_COST = _hundredths(_round_div("CAST(duration AS BIGINT) * CAST(cost_per_minute * 100 AS BIGINT)", "60"), "DECIMAL(18,2)")

# Each record's owner by exact number, else by digits that no other customer has.
BILL_CORRECTIONS = with_warehouse(f"""
, issued AS (
  SELECT connection_id, phone_number, call_time, duration, {CALL_TYPE} AS call_type FROM {_latest("calls")}
  UNION SELECT connection_id, phone_number, call_time, duration, call_type_id FROM {_latest("voicemails")}
  UNION SELECT connection_id, phone_number, call_time, duration, call_type_id FROM {_latest("customer_service")}
), alone AS (
  SELECT {_DIGITS} AS digits, min(phone_number) AS owner FROM current_contract GROUP BY 1 HAVING count(*) = 1
), owned AS (
  SELECT i.*, coalesce(e.phone_number, a.owner) AS owner
  FROM (SELECT *, {_DIGITS} AS digits FROM issued) i
  LEFT JOIN current_contract e ON e.phone_number = i.phone_number LEFT JOIN alone a ON a.digits = i.digits
), amounts AS (
  SELECT o.owner AS phone_number, call_time, 0 AS billed, coalesce({_COST}, 0) AS corrected
  FROM owned o JOIN current_contract c ON c.phone_number = o.owner
  LEFT JOIN call_rates r ON r.plan_id = c.plan_id AND r.call_type_id = o.call_type
  UNION ALL
  SELECT phone_number, call_time, coalesce(total_cost, 0), 0 FROM fact
  WHERE phone_number IN (SELECT phone_number FROM current_contract)
)
SELECT phone_number, {BILL_MONTH} AS bill_month, CAST(sum(billed) AS DECIMAL(28,2)) AS billed,
  CAST(sum(corrected) AS DECIMAL(28,2)) AS corrected, CAST(sum(corrected) - sum(billed) AS DECIMAL(28,2)) AS adjustment
FROM amounts WHERE call_time IS NOT NULL GROUP BY 1, 2""")

PLAN_ADVICE = with_warehouse(f"""
, made AS (
  SELECT f.phone_number, c.plan_id, f.duration, f.call_type FROM fact f JOIN current_contract c USING (phone_number)
  WHERE c.contract_end_date IS NULL AND f.duration IS NOT NULL AND f.call_type IS NOT NULL
), offers AS (
  SELECT m.phone_number, m.plan_id, p.id, sum({_COST}) AS cost
  FROM made m CROSS JOIN (SELECT DISTINCT plan_id AS id FROM call_rates) p
  LEFT JOIN call_rates r ON r.plan_id = p.id AND r.call_type_id = m.call_type
  GROUP BY ALL HAVING count(*) = count(r.plan_id)
), best AS (
  SELECT *, max(CASE WHEN id = plan_id THEN cost END) OVER (PARTITION BY phone_number) AS current_cost FROM offers
  QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY cost, coalesce(id = plan_id, false) DESC, id) = 1
)
SELECT phone_number, plan_id, CAST(current_cost AS DECIMAL(28,2)) AS current_cost, best.id AS best_plan_id,
  n.name AS best_plan_name, CAST(cost AS DECIMAL(28,2)) AS best_cost, CAST(current_cost - cost AS DECIMAL(28,2)) AS saving
FROM best LEFT JOIN contract_plans n ON n.id = best.id""")


def _profile(table: str, schema) -> str:
    return " UNION ALL ".join(
        f"SELECT '{'fact_table' if table == 'fact' else table}' AS table_name, '{f.name}' AS column_name, "
        f"'{f.dataType.simpleString()}' AS column_type, count(*) AS row_count, count(*) - count({f.name}) AS nulls, "
        f"count(DISTINCT {f.name}) AS distinct_values FROM {table}" for f in schema.fields)


DELIVERY_PROFILE = with_warehouse(" UNION ALL ".join(
    _profile(table, schema) for table, schema in [*schemas.RAW.items(), ("fact", schemas.FACT)]))


def _totals(name: str, rows: str, money: str | None = None) -> str:
    return (f"SELECT '{name}' AS table_name, count(*) AS row_count, "
            f"CAST({f'sum({money})' if money else 'NULL'} AS DECIMAL(28,2)) AS revenue FROM {rows}")


_IN_SAMPLE = "cases WHERE case_id IN (SELECT case_id FROM split WHERE sample = '{}')"
CHURN_WORKFLOW_TOTALS = (
    f"WITH cases AS ({CASE_TABLE}), split AS ({TRAIN_TEST_SPLIT}), balanced AS ({UNDERSAMPLE_TRAINING})\n"
    + "\nUNION ALL ".join([
        _totals("fact_table", f"({WAREHOUSE_FACT})", "total_cost"), _totals("customer_dimension", f"({CUSTOMER_ENRICH})"),
        _totals("date_dim", f"({DATE_DIM})"), _totals("case_table", "cases", "cost_per_month"),
        _totals("test_sample", _IN_SAMPLE.format("test"), "cost_per_month"),
        _totals("training_sample", _IN_SAMPLE.format("train"), "cost_per_month"),
        _totals("test_labels", _IN_SAMPLE.format("test")),
        _totals("balanced_sample", "cases WHERE case_id IN (SELECT case_id FROM balanced)", "cost_per_month"),
        # four cells for each of six models
        _totals("confusion_matrix", "range(24)")]))

# A running total over all starts and ends in order; every hour also begins with a change by 0.
NETWORK_BUSY_HOURS = f"""
WITH runs AS (
  SELECT call_time AS s, call_time + to_seconds(duration) AS e FROM (
    SELECT call_time, duration FROM {_latest("calls")} UNION ALL
    SELECT call_time, duration FROM {_latest("voicemails")} UNION ALL
    SELECT call_time, duration FROM {_latest("customer_service")})
  WHERE call_time IS NOT NULL AND duration > 0
), changes AS (
  SELECT t, sum(d) AS d FROM (
    SELECT s AS t, 1 AS d FROM runs UNION ALL SELECT e, -1 FROM runs UNION ALL
    SELECT unnest(range(date_trunc('hour', min(s)), max(e), INTERVAL 1 HOUR)), 0 FROM runs) GROUP BY t
), running AS (
  SELECT t, sum(d) OVER (ORDER BY t) AS n, lead(t) OVER (ORDER BY t) AS until FROM changes)
SELECT date_trunc('hour', t) AS hour, CAST(max(n) AS BIGINT) AS peak_connections, arg_max(t, (n, -epoch(t))) AS peak_time,
  coalesce(sum(n * epoch(until - t)), 0) / 3600 AS mean_connections
FROM running GROUP BY 1 HAVING max(n) > 0"""

# The valid record of every connection at each month's end, against that at the end of the month before.
INVOICES = with_warehouse(f"""
, recorded AS (
  SELECT 1 AS source, connection_id, phone_number, call_time, duration, {CALL_TYPE} AS call_type, recorded_at FROM calls
  UNION SELECT 2, connection_id, phone_number, call_time, duration, call_type_id, recorded_at FROM voicemails
  UNION SELECT 3, connection_id, phone_number, call_time, duration, call_type_id, recorded_at FROM customer_service
), costs AS (
  SELECT e.*, CAST(date_trunc('month', recorded_at) AS DATE) AS m, coalesce({_COST}, 0) AS cost
  FROM recorded e LEFT JOIN current_contract c USING (phone_number)
  LEFT JOIN call_rates r ON r.plan_id = c.plan_id AND r.call_type_id = e.call_type
), valid AS (
  SELECT * FROM costs QUALIFY row_number() OVER (PARTITION BY source, connection_id, m ORDER BY recorded_at DESC) = 1
), steps AS (
  SELECT *, lag(phone_number) OVER w AS old_phone, lag(cost) OVER w AS old_cost FROM valid
  WINDOW w AS (PARTITION BY source, connection_id ORDER BY m)
), entries AS (
  SELECT phone_number, m, CASE WHEN old_cost IS NULL THEN cost ELSE 0 END AS charge,
    CASE WHEN old_cost IS NULL AND call_time < m THEN cost ELSE 0 END AS late,
    CASE WHEN old_cost IS NULL THEN 0 ELSE cost END AS correction FROM steps
  UNION ALL SELECT old_phone, m, 0, 0, -old_cost FROM steps WHERE old_cost IS NOT NULL)
SELECT phone_number, m AS invoice_month, CAST(sum(charge) AS DECIMAL(28,2)) AS charges,
  CAST(sum(late) AS DECIMAL(28,2)) AS late_charges, CAST(sum(correction) AS DECIMAL(28,2)) AS corrections,
  CAST(sum(charge) + sum(correction) AS DECIMAL(28,2)) AS total
FROM entries GROUP BY 1, 2 HAVING sum(charge) <> 0 OR sum(correction) <> 0""")

CUSTOMER_LIFETIME_VALUE = (
    f"WITH {WAREHOUSE_CTES}{_CHURN_BASE}\n" """, aged AS (
  SELECT plan_id, date_diff('month', contract_start_date, month) AS age, 1 - sum(cancels) / count(*) AS stays
  FROM flags GROUP BY 1, 2
), active AS (
  SELECT phone_number, plan_id, CAST(date_diff('month', contract_start_date, DATE '2021-04-01') AS INTEGER) AS tenure_months
  FROM current_contract WHERE contract_end_date IS NULL AND contract_start_date <= DATE '2021-04-30'
), chances AS (
  SELECT a.plan_id, a.tenure_months, n, coalesce(product(stays ORDER BY age), 1) AS chance
  FROM (SELECT DISTINCT plan_id, tenure_months FROM active) a CROSS JOIN range(1, 13) r(n)
  LEFT JOIN aged g ON g.plan_id IS NOT DISTINCT FROM a.plan_id AND age > tenure_months AND age < tenure_months + n
  GROUP BY 1, 2, 3
), spent AS (
  SELECT phone_number, CAST(sum(total_cost) AS DOUBLE) AS revenue FROM fact
  WHERE call_time >= TIMESTAMP '2021-01-01' AND call_time < TIMESTAMP '2021-05-01' GROUP BY 1
), stay AS (SELECT plan_id, tenure_months, sum(chance ORDER BY n) AS expected_months FROM chances GROUP BY 1, 2)
SELECT a.phone_number, a.plan_id, a.tenure_months,
  coalesce(revenue, 0) / least(4, a.tenure_months + 1) AS monthly_revenue, expected_months,
  monthly_revenue * expected_months AS expected_revenue
FROM active a LEFT JOIN spent USING (phone_number)
JOIN stay s ON s.plan_id IS NOT DISTINCT FROM a.plan_id AND s.tenure_months = a.tenure_months""")
