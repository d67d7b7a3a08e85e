"""Building blocks of the independent SQL that states, in plain DuckDB SQL, what each job returns.

The SQL reads the raw exports registered as views under their own names and recomputes a
job's result from scratch with a different engine, so tests can compare both row for row. Rounding
uses the same exact integer rule as the Spark jobs.
"""

from __future__ import annotations


def date_sql(col: str) -> str:
    """Strict date parse: yyyy-MM-dd or M/d/yyyy naming a real day, else null."""
    return (
        f"COALESCE("
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::DATE END, "
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({col}, '%m/%d/%Y')::DATE END)"
    )


def money_sql(col: str, scale: int = 2) -> str:
    """Double to decimal through its shortest text, rounding half up like a Spark cast."""
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(18,{scale}))"


def rr(num: str, den: str, scale: int, factor: int = 1) -> str:
    """round_half_up(factor * num / den, scale) exactly; null when den is 0 or null."""
    n = f"CAST(({num}) * 10000 AS HUGEINT)"
    d = f"CAST(({den}) * 10000 AS HUGEINT)"
    a = f"(abs({n}) * {factor * 10**scale})"
    b = f"abs({d})"
    q = f"((2 * {a} + {b}) // (2 * {b}))"
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST(CAST(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -{q} ELSE {q} END AS DECIMAL(38,0)) * {step} "
        f"AS DECIMAL(18,{scale})) END"
    )


def pct_sql(num: str, den: str) -> str:
    return rr(num, den, 1, 100)


def mk_sql(col: str) -> str:
    return f"strftime({col}, '%Y-%m')"


def first_day_sql(mk: str) -> str:
    return f"try_strptime({mk} || '-01', '%Y-%m-%d')::DATE"


def msum(col: str) -> str:
    return f"CAST(sum({col}) AS DECIMAL(18,2))"


def clean_ledger_cte(name: str, source: str, text_cols: tuple[str, ...]) -> str:
    typed_text = ", ".join(text_cols)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in ("date", *text_cols, "type", "amount", "balance"))
    return f"""{name} AS (
  SELECT transaction_id, date, {typed_text}, type, amount, balance,
         day(date) AS day, month(date) AS month, year(date) AS year,
         CASE WHEN type = 'Debit' THEN -amount ELSE amount END AS signed_amount
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {order}) AS rn
    FROM (SELECT transaction_id, {date_sql('date')} AS date, {typed_text}, type,
                 {money_sql('amount')} AS amount, {money_sql('balance')} AS balance FROM {source}) t
  ) r WHERE rn = 1
)"""


CLEAN_MAIN = clean_ledger_cte("clean_main", "bank_main", ("description", "category"))
CLEAN_SECONDARY = clean_ledger_cte("clean_secondary", "bank_secondary", ("description", "category"))
CLEAN_CARD = clean_ledger_cte("clean_card", "card_account", ("vendor",))

_CLOCK_RE = "'^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$'"
_H, _M, _S = (f"TRY_CAST(NULLIF(regexp_extract(transaction_time, {_CLOCK_RE}, {g}), '') AS INTEGER)" for g in (1, 2, 3))
_CLOCK_OK = f"(regexp_full_match(transaction_time, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') AND {_H} <= 23 AND {_M} <= 59 AND {_S} <= 59)"

_TILL_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "transaction_date", "transaction_time", "transaction_qty", "unit_price", "product_id", "product_category",
        "product_type", "product_detail", "store_id", "store_location",
    )
)

CLEAN_TILL = f"""clean_till AS (
  SELECT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, store_location, product_id,
         unit_price, product_category, product_type, product_detail,
         year(transaction_date) AS year, month(transaction_date) AS month, day(transaction_date) AS day,
         CASE WHEN {_CLOCK_OK} THEN {_H} END AS hour,
         CAST(round(transaction_qty * unit_price, 2) AS DECIMAL(18,2)) AS revenue,
         CASE WHEN {_CLOCK_OK} THEN lpad(CAST({_H} AS VARCHAR), 2, '0') || ':' || lpad(CAST({_M} AS VARCHAR), 2, '0') || ':'
              || lpad(CAST({_S} AS VARCHAR), 2, '0') END AS time_full
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_TILL_ORDER}) AS rn
    FROM (SELECT transaction_id, {date_sql('transaction_date')} AS transaction_date, transaction_time, transaction_qty,
                 store_id, store_location, product_id, {money_sql('unit_price', 4)} AS unit_price, product_category,
                 product_type, product_detail FROM till_lines) t
  ) r WHERE rn = 1
)"""

_PAY_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ("employee_name", "role", "account", "type", "amount"))

CLEAN_PAYROLL = f"""clean_payroll AS (
  SELECT employee_id, employee_name, role, type, account, pay_date, amount,
         year(pay_date) AS year, month(pay_date) AS month, day(pay_date) AS day, CAST(NULL AS VARCHAR) AS silver_dq_flag
  FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, pay_date ORDER BY {_PAY_ORDER}) AS rn
    FROM (SELECT employee_id, employee_name, role, type, account, {date_sql('pay_date')} AS pay_date,
                 {money_sql('amount')} AS amount FROM payroll_runs) t
  ) r WHERE rn = 1
)"""

_VENDOR_CATEGORY = (
    "CASE WHEN vendor = 'Facebook Ads' THEN 'Marketing' WHEN vendor = 'Local Print Shop' THEN 'Marketing' "
    "WHEN vendor = 'Utility Company' THEN 'Utilities' WHEN vendor = 'Coffee Supplier' THEN 'Supplies & COGS' "
    "WHEN vendor = 'Payment to CC' THEN 'Internal Transfer' ELSE 'Other' END"
)
_CATEGORY_KEY = (
    "CASE category WHEN 'Sales Revenue' THEN 101 WHEN 'COGS' THEN 102 WHEN 'Operating Expense' THEN 103 "
    "WHEN 'Payroll' THEN 104 WHEN 'Marketing' THEN 105 WHEN 'Utilities' THEN 106 WHEN 'Supplies & COGS' THEN 107 "
    "WHEN 'Internal Transfer' THEN 108 WHEN 'Other' THEN 109 ELSE 109 END"
)

FACT_TRANSACTIONS = f"""fact_transactions AS (
  SELECT transaction_id,
         CASE WHEN date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31' THEN CAST(strftime(date, '%Y%m%d') AS INTEGER) END AS date_key,
         date, CAST(account_key AS BIGINT) AS account_key, account_name, CAST({_CATEGORY_KEY} AS BIGINT) AS category_key,
         category AS category_name, type, description, amount, signed_amount, balance
  FROM (
    SELECT transaction_id, date, description, category, type, amount, signed_amount, balance, 1 AS account_key,
           'Checking Main' AS account_name FROM clean_main
    UNION ALL
    SELECT transaction_id, date, description, category, type, amount, signed_amount, balance, 2, 'Checking Secondary'
    FROM clean_secondary
    UNION ALL
    SELECT transaction_id, date, vendor, {_VENDOR_CATEGORY}, type, amount, signed_amount, balance, 3, 'Credit Card'
    FROM clean_card
  ) u
)"""

MONTHLY_CHECKING = f"""monthly_checking AS (
  SELECT {mk_sql('date')} AS month_key,
         {msum("CASE WHEN category = 'Sales Revenue' THEN amount END")} AS cash_revenue,
         {msum("CASE WHEN category = 'COGS' THEN amount END")} AS cogs_expense,
         {msum("CASE WHEN category = 'Operating Expense' THEN amount END")} AS operating_expense,
         arg_max_null(balance, (date, COALESCE(transaction_id, -9223372036854775808), transaction_id IS NOT NULL)) AS month_end_balance
  FROM clean_main GROUP BY 1
)"""

MONTHLY_CARD = f"""monthly_card AS (
  SELECT {mk_sql('date')} AS month_key, {msum('amount')} AS total_cc_spend,
         {msum("CASE WHEN vendor IN ('Facebook Ads', 'Local Print Shop') THEN amount END")} AS marketing_spend,
         {msum("CASE WHEN vendor = 'Utility Company' THEN amount END")} AS utilities_spend,
         {msum("CASE WHEN vendor = 'Coffee Supplier' THEN amount END")} AS supplies_spend
  FROM clean_card WHERE type = 'Debit' GROUP BY 1
)"""

MONTHLY_PAYROLL = f"""monthly_payroll AS (
  SELECT {mk_sql('pay_date')} AS month_key, {msum('amount')} AS total_payroll,
         {msum("CASE WHEN type = 'Employee Pay' THEN amount END")} AS employee_payroll,
         {msum("CASE WHEN type = 'Contractor Pay' THEN amount END")} AS contractor_payroll
  FROM clean_payroll GROUP BY 1
)"""

_MONEY = (
    "cash_revenue", "cogs_expense", "operating_expense", "month_end_balance", "total_cc_spend", "marketing_spend",
    "utilities_spend", "supplies_spend", "total_payroll", "employee_payroll", "contractor_payroll",
)
_FILLED = ", ".join(f"CAST(COALESCE({c}, 0) AS DECIMAL(18,2)) AS {c}" for c in _MONEY)

CASH_FLOW = f"""cash_flow AS (
  SELECT month_key, {", ".join(_MONEY)}, total_expenses,
         CAST(cash_revenue - total_expenses AS DECIMAL(18,2)) AS net_cash_flow,
         CASE WHEN cash_revenue > 0 THEN {pct_sql('total_payroll', 'cash_revenue')} END AS payroll_pct_of_revenue,
         CAST(quarter({first_day_sql('month_key')}) AS INTEGER) AS quarter,
         CAST(year({first_day_sql('month_key')}) AS INTEGER) AS calendar_year
  FROM (
    SELECT *, CAST(cogs_expense + operating_expense + total_payroll + total_cc_spend AS DECIMAL(18,2)) AS total_expenses
    FROM (
      SELECT c.month_key, {_FILLED}
      FROM monthly_checking c LEFT JOIN monthly_card k ON c.month_key = k.month_key
      LEFT JOIN monthly_payroll p ON c.month_key = p.month_key
    ) f
  ) g
)"""

_W = "OVER (ORDER BY month_key ASC NULLS FIRST ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"

SUMMARY = f"""summary AS (
  SELECT *, CAST(CASE shortage_flag WHEN 'CRITICAL' THEN 4 WHEN 'EXPENSE_SPIKE' THEN 3 WHEN 'INCOME_DROP' THEN 2
                 WHEN 'WARNING' THEN 1 ELSE 0 END AS INTEGER) AS shortage_severity,
         shortage_flag IN ('CRITICAL', 'EXPENSE_SPIKE', 'INCOME_DROP', 'WARNING') AS needs_ai_suggestion
  FROM (
    SELECT *, CASE WHEN net_cash_flow < 0 THEN 'CRITICAL'
                   WHEN month_number <= 3 THEN 'STARTUP_PERIOD'
                   WHEN COALESCE(month_end_balance < avg_3m_expenses * 1.5, false) THEN 'WARNING'
                   WHEN COALESCE(total_expenses > avg_3m_expenses * 1.2, false) THEN 'EXPENSE_SPIKE'
                   WHEN COALESCE(cash_revenue < avg_3m_revenue * 0.8, false) THEN 'INCOME_DROP'
                   ELSE 'HEALTHY' END AS shortage_flag
    FROM (
      SELECT *,
             {rr(f'sum(cash_revenue) {_W}', f'count(cash_revenue) {_W}', 2)} AS avg_3m_revenue,
             {rr(f'sum(total_expenses) {_W}', f'count(total_expenses) {_W}', 2)} AS avg_3m_expenses,
             {rr(f'sum(month_end_balance) {_W}', f'count(month_end_balance) {_W}', 2)} AS avg_3m_balance,
             CAST(row_number() OVER (ORDER BY month_key ASC NULLS FIRST) AS INTEGER) AS month_number
      FROM cash_flow
    ) b
  ) f
)"""

SUMMARY_COLUMNS = (
    "month_key, " + ", ".join(_MONEY) + ", total_expenses, net_cash_flow, payroll_pct_of_revenue, quarter, calendar_year, "
    "avg_3m_revenue, avg_3m_expenses, avg_3m_balance, month_number, shortage_flag, shortage_severity, needs_ai_suggestion"
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SUMMARY_CTES = (CLEAN_MAIN, CLEAN_CARD, CLEAN_PAYROLL, MONTHLY_CHECKING, MONTHLY_CARD, MONTHLY_PAYROLL, CASH_FLOW, SUMMARY)
