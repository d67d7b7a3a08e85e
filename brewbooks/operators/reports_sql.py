"""Independent DuckDB SQL stating the results of the ten reports; see ``sql_parts``."""

from brewbooks.operators.sql_parts import (
    CLEAN_CARD,
    CLEAN_MAIN,
    CLEAN_PAYROLL,
    CLEAN_SECONDARY,
    CLEAN_TILL,
    FACT_TRANSACTIONS,
    SUMMARY_CTES,
    mk_sql,
    msum,
    pct_sql,
    rr,
    with_ctes,
)


def _r2(c: str) -> str:
    return f"CAST(round({c}, 2) AS DECIMAL(18,2))"


def _change(cur: str, prev: str) -> str:
    return pct_sql(f"({cur}) - ({prev})", prev)


_PREV_REV = "lag(cash_revenue) OVER (ORDER BY month_key NULLS FIRST)"
_PREV_EXP = "lag(total_expenses) OVER (ORDER BY month_key NULLS FIRST)"

MONTHLY_FINANCIAL_OVERVIEW_SQL = with_ctes(*SUMMARY_CTES) + f"""
SELECT month_key, calendar_year, quarter, {_r2('cash_revenue')} AS revenue, {_r2('total_expenses')} AS total_expenses,
       {_r2('net_cash_flow')} AS net_cash_flow, {_r2('month_end_balance')} AS closing_balance,
       {_change('cash_revenue', _PREV_REV)} AS revenue_mom_change_pct,
       {_change('total_expenses', _PREV_EXP)} AS expenses_mom_change_pct
FROM summary ORDER BY month_key NULLS FIRST
"""

QUARTERLY_PERFORMANCE_SQL = with_ctes(*SUMMARY_CTES) + f"""
SELECT calendar_year, quarter, 'Q' || CAST(quarter AS VARCHAR) || ' ' || CAST(calendar_year AS VARCHAR) AS quarter_label,
       total_revenue, total_expenses, total_net_cash_flow, avg_monthly_revenue,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
FROM (
  SELECT calendar_year, quarter, {msum('cash_revenue')} AS total_revenue, {msum('total_expenses')} AS total_expenses,
         {msum('net_cash_flow')} AS total_net_cash_flow, {rr('sum(cash_revenue)', 'count(cash_revenue)', 2)} AS avg_monthly_revenue
  FROM summary GROUP BY 1, 2
) q ORDER BY calendar_year NULLS FIRST, quarter NULLS FIRST
"""

YOY_COMPARISON_SQL = with_ctes(*SUMMARY_CTES) + f"""
SELECT calendar_year, total_revenue, total_expenses, total_net_cash_flow, avg_payroll_pct_of_revenue,
       {_change('total_revenue', 'lag(total_revenue) OVER (ORDER BY calendar_year NULLS FIRST)')} AS revenue_growth_pct_vs_prior_year
FROM (
  SELECT calendar_year, {msum('cash_revenue')} AS total_revenue, {msum('total_expenses')} AS total_expenses,
         {msum('net_cash_flow')} AS total_net_cash_flow,
         {rr('sum(payroll_pct_of_revenue)', 'count(payroll_pct_of_revenue)', 1)} AS avg_payroll_pct_of_revenue
  FROM summary GROUP BY 1
) y ORDER BY calendar_year NULLS FIRST
"""

CASH_RUNWAY_SQL = with_ctes(*SUMMARY_CTES) + f"""
SELECT month_key, {_r2('month_end_balance')} AS closing_balance, {_r2('avg_3m_expenses')} AS avg_3m_expenses,
       CASE WHEN avg_3m_expenses > 0 THEN {rr('month_end_balance', 'avg_3m_expenses', 1)} END AS runway_months
FROM summary ORDER BY month_key NULLS FIRST
"""

EXPENSE_BREAKDOWN_SQL = with_ctes(*SUMMARY_CTES) + f"""
SELECT *, {pct_sql('payroll', 'total_expenses')} AS payroll_pct, {pct_sql('cogs', 'total_expenses')} AS cogs_pct,
       {pct_sql('credit_card_spend', 'total_expenses')} AS credit_card_pct,
       {pct_sql('operating_expense', 'total_expenses')} AS operating_pct
FROM (
  SELECT month_key, {_r2('cogs_expense')} AS cogs, {_r2('operating_expense')} AS operating_expense,
         {_r2('total_payroll')} AS payroll, {_r2('total_cc_spend')} AS credit_card_spend, {_r2('total_expenses')} AS total_expenses
  FROM summary
) e ORDER BY month_key NULLS FIRST
"""

CREDIT_CARD_VENDOR_SPEND_SQL = with_ctes(CLEAN_MAIN, CLEAN_SECONDARY, CLEAN_CARD, FACT_TRANSACTIONS) + f"""
SELECT {mk_sql('date')} AS month_key, description AS vendor, category_name, {msum('amount')} AS total_spend,
       count(*) AS num_transactions
FROM fact_transactions
WHERE account_name = 'Credit Card' AND type = 'Debit' AND category_name <> 'Internal Transfer'
GROUP BY 1, 2, 3 ORDER BY month_key NULLS FIRST, total_spend DESC
"""

EMPLOYEE_KEYS = """employee_keys AS (
  SELECT employee_id, CAST(dense_rank() OVER (ORDER BY employee_id NULLS FIRST) AS INTEGER) AS employee_key
  FROM (SELECT DISTINCT employee_id FROM clean_payroll) d
)"""

FACT_PAYROLL = f"""fact_payroll AS (
  SELECT {mk_sql('p.pay_date')} AS month_key, p.employee_id, k.employee_key, employee_name, role, type,
         {msum('amount')} AS total_paid, count(*) AS num_payments
  FROM clean_payroll p LEFT JOIN employee_keys k ON p.employee_id = k.employee_id
  GROUP BY 1, 2, 3, 4, 5, 6
)"""

PAYROLL_ANALYSIS_SQL = with_ctes(*SUMMARY_CTES, EMPLOYEE_KEYS, FACT_PAYROLL) + f"""
SELECT f.month_key, employee_name, role, type AS pay_type, total_paid, s.cash_revenue,
       CASE WHEN s.cash_revenue > 0 THEN {pct_sql('total_paid', 's.cash_revenue')} ELSE CAST(0 AS DECIMAL(18,1)) END
         AS pct_of_monthly_revenue,
       s.shortage_flag
FROM fact_payroll f LEFT JOIN summary s ON f.month_key = s.month_key
ORDER BY f.month_key NULLS FIRST, total_paid DESC
"""

SALE_LINES = f"""sale_lines AS (
  SELECT *, transaction_date AS date, {mk_sql('transaction_date')} AS month_key,
         CASE WHEN transaction_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
              THEN CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) END AS date_key
  FROM clean_till
)"""

SALES_PRODUCT_PERFORMANCE_SQL = with_ctes(CLEAN_TILL, SALE_LINES) + f"""
SELECT month_key, product_category, product_type, {msum('revenue')} AS total_revenue,
       CAST(sum(transaction_qty) AS BIGINT) AS total_units_sold, count(transaction_id) AS num_transactions,
       {rr('sum(unit_price)', 'count(unit_price)', 2)} AS avg_unit_price, hour,
       CASE WHEN hour BETWEEN 6 AND 11 THEN 'Morning (6-11am)' WHEN hour BETWEEN 12 AND 14 THEN 'Lunch (12-2pm)'
            WHEN hour BETWEEN 15 AND 17 THEN 'Afternoon (3-5pm)' WHEN hour BETWEEN 18 AND 21 THEN 'Evening (6-9pm)'
            ELSE 'Other' END AS time_of_day
FROM sale_lines GROUP BY month_key, product_category, product_type, hour
ORDER BY month_key NULLS FIRST, total_revenue DESC
"""


def _dev(x: str, m: str) -> str:
    return f"CASE WHEN {m} > 0 THEN {_change(x, m)} END"


SHORTAGE_DETECTION_SQL = with_ctes(*SUMMARY_CTES) + f"""
SELECT month_key, shortage_flag, shortage_severity, {_r2('cash_revenue')} AS monthly_income,
       {_r2('total_expenses')} AS monthly_expenses, {_r2('net_cash_flow')} AS net_cash_flow,
       {_r2('month_end_balance')} AS closing_balance, {_r2('avg_3m_revenue')} AS avg_3m_income,
       {_r2('avg_3m_expenses')} AS avg_3m_expenses, {_dev('cash_revenue', 'avg_3m_revenue')} AS income_vs_avg_pct,
       {_dev('total_expenses', 'avg_3m_expenses')} AS expense_vs_avg_pct, needs_ai_suggestion,
       CASE shortage_flag
         WHEN 'CRITICAL' THEN 'Net cash flow is negative - spent more than earned'
         WHEN 'EXPENSE_SPIKE' THEN 'Expenses are 20%+ above the 3-month average'
         WHEN 'INCOME_DROP' THEN 'Revenue dropped 20%+ below the 3-month average'
         WHEN 'WARNING' THEN 'Balance below 1.5x monthly expenses - low buffer'
         WHEN 'STARTUP_PERIOD' THEN 'Business is in its first 3 months - not enough history for a reliable baseline yet'
         WHEN 'HEALTHY' THEN 'No issues detected' END AS flag_explanation
FROM summary ORDER BY shortage_severity DESC, month_key NULLS FIRST
"""

POS_MONTHS = f"""pos_months AS (
  SELECT {mk_sql('transaction_date')} AS month_key, {msum('revenue')} AS pos_gross_revenue FROM clean_till GROUP BY 1
)"""

BUSINESS_KPI_SUMMARY_SQL = with_ctes(*SUMMARY_CTES, CLEAN_TILL, POS_MONTHS) + f"""
SELECT s.month_key, quarter, {_r2('cash_revenue')} AS revenue, {_r2('total_expenses')} AS expenses,
       {_r2('net_cash_flow')} AS net_cash_flow, {_r2('month_end_balance')} AS closing_balance, payroll_pct_of_revenue,
       CASE WHEN avg_3m_expenses > 0 THEN {rr('month_end_balance', 'avg_3m_expenses', 1)} END AS cash_runway_months,
       p.pos_gross_revenue, shortage_flag, needs_ai_suggestion
FROM summary s LEFT JOIN pos_months p ON s.month_key = p.month_key
ORDER BY s.month_key NULLS FIRST
"""

