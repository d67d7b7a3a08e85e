"""Independent DuckDB SQL stating the results of account, sales, payroll and trend analytics; see ``sql_parts``."""

from brewbooks.operators.reports_sql import POS_MONTHS, SALE_LINES
from brewbooks.operators.sql_parts import (
    CLEAN_CARD,
    CLEAN_MAIN,
    CLEAN_PAYROLL,
    CLEAN_SECONDARY,
    CLEAN_TILL,
    FACT_TRANSACTIONS,
    MONTHLY_CHECKING,
    SUMMARY_CTES,
    mk_sql,
    msum,
    pct_sql,
    rr,
    with_ctes,
)

_TX = (CLEAN_MAIN, CLEAN_SECONDARY, CLEAN_CARD, FACT_TRANSACTIONS)
_IN = f"COALESCE({msum('CASE WHEN signed_amount > 0 THEN signed_amount END')}, 0)"
_OUT = f"COALESCE({msum('CASE WHEN signed_amount < 0 THEN -signed_amount END')}, 0)"
_REV = f"COALESCE({msum('revenue')}, 0)"
_LAST_BY_ID = "arg_max_null(balance, (COALESCE(transaction_id, -9223372036854775808), transaction_id IS NOT NULL))"
_LAST_BY_DATE_ID = (
    "arg_max_null(balance, (date, COALESCE(transaction_id, -9223372036854775808), transaction_id IS NOT NULL))"
)

DAILY_ACCOUNT_BALANCE_SQL = with_ctes(*_TX) + f"""
SELECT account_name, date, count(*) AS lines, CAST({_IN} AS DECIMAL(18,2)) AS money_in,
       CAST({_OUT} AS DECIMAL(18,2)) AS money_out, {_LAST_BY_ID} AS closing_balance
FROM fact_transactions WHERE date IS NOT NULL GROUP BY 1, 2
"""

ACCOUNT_MONTHLY_ACTIVITY_SQL = with_ctes(*_TX) + f"""
SELECT account_name, {mk_sql('date')} AS month_key, count(*) AS lines, CAST({_IN} AS DECIMAL(18,2)) AS money_in,
       CAST({_OUT} AS DECIMAL(18,2)) AS money_out, CAST(COALESCE(sum(signed_amount), 0) AS DECIMAL(18,2)) AS net_flow,
       {_LAST_BY_DATE_ID} AS closing_balance
FROM fact_transactions GROUP BY 1, 2
"""

MONTHLY_CATEGORY_TOTALS_SQL = with_ctes(*_TX) + f"""
SELECT {mk_sql('date')} AS month_key, account_name, category_key, category_name, count(*) AS lines,
       {msum('amount')} AS total_amount, {msum('signed_amount')} AS total_signed_amount
FROM fact_transactions GROUP BY 1, 2, 3, 4
"""

VENDOR_SPEND_RANKING_SQL = with_ctes(*_TX) + f"""
SELECT vendor, total_spend, lines, first_date, last_date, {pct_sql('total_spend', 'sum(total_spend) OVER ()')} AS share_pct,
       CAST(rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM (
  SELECT description AS vendor, {msum('amount')} AS total_spend, count(*) AS lines, min(date) AS first_date, max(date) AS last_date
  FROM fact_transactions WHERE account_name = 'Credit Card' AND type = 'Debit' GROUP BY 1
) v
"""

TOP_PRODUCTS_BY_MONTH_SQL = with_ctes(CLEAN_TILL, SALE_LINES) + f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY month_key ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
  FROM (
    SELECT month_key, product_id, CAST({_REV} AS DECIMAL(18,2)) AS revenue, CAST(sum(transaction_qty) AS BIGINT) AS units,
           count(*) AS lines
    FROM sale_lines WHERE month_key IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
  ) p
) r WHERE revenue_rank <= 5
"""

PRODUCT_PRICE_HISTORY_SQL = with_ctes(CLEAN_TILL) + """
SELECT *, CAST(count(*) OVER (PARTITION BY product_id) AS INTEGER) AS prices_for_product
FROM (
  SELECT product_id, unit_price, count(*) AS lines, CAST(sum(transaction_qty) AS BIGINT) AS units,
         min(transaction_date) AS first_date, max(transaction_date) AS last_date
  FROM clean_till WHERE product_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1, 2
) p
"""

SALES_BY_WEEKDAY_HOUR_SQL = with_ctes(CLEAN_TILL, SALE_LINES) + f"""
SELECT iso_weekday, day_name, hour, lines, units, revenue, sale_days, {rr('revenue', 'sale_days', 2)} AS revenue_per_day
FROM (
  SELECT CAST(isodow(date) AS INTEGER) AS iso_weekday, dayname(date) AS day_name, hour, count(*) AS lines,
         CAST(sum(transaction_qty) AS BIGINT) AS units, CAST({_REV} AS DECIMAL(18,2)) AS revenue,
         count(DISTINCT date) AS sale_days
  FROM sale_lines WHERE date IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2, 3
) g
"""

WEEKEND_WEEKDAY_SALES_SQL = with_ctes(CLEAN_TILL, SALE_LINES) + f"""
SELECT *, {rr('revenue', 'sale_days', 2)} AS revenue_per_day
FROM (
  SELECT month_key, dayofweek(date) IN (0, 6) AS is_weekend, count(*) AS lines, CAST({_REV} AS DECIMAL(18,2)) AS revenue,
         count(DISTINCT date) AS sale_days
  FROM sale_lines WHERE date_key IS NOT NULL GROUP BY 1, 2
) g
"""

STORE_MONTHLY_SALES_SQL = with_ctes(CLEAN_TILL, SALE_LINES) + f"""
SELECT store_id, month_key, count(*) AS lines, CAST(sum(transaction_qty) AS BIGINT) AS units,
       CAST({_REV} AS DECIMAL(18,2)) AS revenue, count(DISTINCT product_id) AS distinct_products,
       {rr('sum(revenue)', 'count(revenue)', 2)} AS avg_line_revenue
FROM sale_lines GROUP BY 1, 2
"""

REVENUE_CUBE_SQL = with_ctes(CLEAN_TILL, SALE_LINES) + f"""
SELECT month_key, store_id, product_category, grouping(month_key) = 1 AS all_months, grouping(store_id) = 1 AS all_stores,
       grouping(product_category) = 1 AS all_categories, count(*) AS lines, CAST(sum(transaction_qty) AS BIGINT) AS units,
       CAST({_REV} AS DECIMAL(18,2)) AS revenue
FROM sale_lines GROUP BY CUBE (month_key, store_id, product_category)
"""

DAILY_SALES_SUMMARY_SQL = with_ctes(CLEAN_TILL) + f"""
SELECT transaction_date AS date, count(*) AS lines, CAST(sum(transaction_qty) AS BIGINT) AS units,
       CAST({_REV} AS DECIMAL(18,2)) AS revenue, count(DISTINCT product_id) AS distinct_products,
       count(DISTINCT store_id) AS stores, min(time_full) AS first_time, max(time_full) AS last_time
FROM clean_till WHERE transaction_date IS NOT NULL GROUP BY 1
"""

CATEGORY_REVENUE_SHARE_SQL = with_ctes(CLEAN_TILL, SALE_LINES) + f"""
SELECT *, {pct_sql('revenue', 'sum(revenue) OVER (PARTITION BY month_key)')} AS share_pct
FROM (
  SELECT month_key, product_category, CAST({_REV} AS DECIMAL(18,2)) AS revenue, CAST(sum(transaction_qty) AS BIGINT) AS units,
         count(*) AS lines
  FROM sale_lines WHERE month_key IS NOT NULL GROUP BY 1, 2
) g
"""

EMPLOYEE_PAY_SUMMARY_SQL = with_ctes(CLEAN_PAYROLL) + f"""
SELECT employee_id, count(*) AS payments, {msum('amount')} AS total_paid, min(pay_date) AS first_pay_date,
       max(pay_date) AS last_pay_date, count(DISTINCT {mk_sql('pay_date')}) AS months_paid, count(DISTINCT role) AS roles,
       arg_max_null(role, pay_date) AS latest_role
FROM clean_payroll WHERE employee_id IS NOT NULL GROUP BY 1
"""

ROLE_MONTHLY_PAYROLL_SQL = with_ctes(CLEAN_PAYROLL) + f"""
SELECT {mk_sql('pay_date')} AS month_key, role, type, count(DISTINCT employee_id) AS people, count(*) AS payments,
       {msum('amount')} AS total_paid, {rr('sum(amount)', 'count(amount)', 2)} AS avg_payment
FROM clean_payroll GROUP BY 1, 2, 3
"""

CUMULATIVE_CASH_FLOW_SQL = with_ctes(*SUMMARY_CTES) + """
SELECT month_key, calendar_year, net_cash_flow,
       CAST(sum(net_cash_flow) OVER (ORDER BY month_key ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS cumulative_net_cash_flow,
       CAST(sum(cash_revenue) OVER (PARTITION BY calendar_year ORDER BY month_key ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2))
         AS ytd_revenue,
       CAST(sum(total_expenses) OVER (PARTITION BY calendar_year ORDER BY month_key ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2))
         AS ytd_expenses
FROM summary WHERE month_key IS NOT NULL
"""

SHORTAGE_STREAKS_SQL = with_ctes(*SUMMARY_CTES) + f"""
SELECT min(month_key) AS streak_start, max(month_key) AS streak_end, CAST(count(*) AS INTEGER) AS months,
       CAST(max(shortage_severity) AS INTEGER) AS worst_severity,
       CAST(count(*) FILTER (WHERE shortage_flag = 'CRITICAL') AS INTEGER) AS critical_months,
       {msum('net_cash_flow')} AS total_net_cash_flow
FROM (
  SELECT *, idx - row_number() OVER (ORDER BY idx) AS run
  FROM (
    SELECT *, CAST(substr(month_key, 1, 4) AS INTEGER) * 12 + CAST(substr(month_key, 6, 2) AS INTEGER) AS idx
    FROM summary WHERE month_key IS NOT NULL AND needs_ai_suggestion
  ) f
) r GROUP BY run
"""

BANK_TILL_REVENUE_GAP_SQL = with_ctes(CLEAN_MAIN, MONTHLY_CHECKING, CLEAN_TILL, POS_MONTHS) + f"""
SELECT month_key, bank_revenue, till_revenue, gap,
       CASE WHEN till_revenue > 0 THEN {pct_sql('gap', 'till_revenue')} END AS gap_pct
FROM (
  SELECT COALESCE(b.month_key, t.month_key) AS month_key, b.cash_revenue AS bank_revenue, t.pos_gross_revenue AS till_revenue,
         CAST(b.cash_revenue - t.pos_gross_revenue AS DECIMAL(18,2)) AS gap
  FROM (SELECT * FROM monthly_checking WHERE month_key IS NOT NULL) b
  FULL OUTER JOIN (SELECT * FROM pos_months WHERE month_key IS NOT NULL) t ON b.month_key = t.month_key
) g
"""

QUARTERLY_EXPENSE_BREAKDOWN_SQL = with_ctes(*SUMMARY_CTES) + f"""
SELECT *, {pct_sql('payroll', 'total_expenses')} AS payroll_pct, {pct_sql('cogs', 'total_expenses')} AS cogs_pct,
       {pct_sql('credit_card_spend', 'total_expenses')} AS credit_card_pct,
       {pct_sql('operating_expense', 'total_expenses')} AS operating_pct
FROM (
  SELECT calendar_year, quarter, {msum('cogs_expense')} AS cogs, {msum('operating_expense')} AS operating_expense,
         {msum('total_payroll')} AS payroll, {msum('total_cc_spend')} AS credit_card_spend,
         {msum('total_expenses')} AS total_expenses
  FROM summary WHERE month_key IS NOT NULL GROUP BY 1, 2
) q
"""

STREAM_TILL_HOURLY_REVENUE_SQL = with_ctes(CLEAN_TILL) + f"""
SELECT transaction_date, hour, store_id, count(*) AS lines, CAST(sum(transaction_qty) AS BIGINT) AS units,
       CAST({_REV} AS DECIMAL(18,2)) AS revenue
FROM clean_till WHERE transaction_date IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_DAILY_CASH_TOTALS_SQL = with_ctes(*_TX) + f"""
SELECT account_name, date, count(*) AS lines, CAST({_IN} AS DECIMAL(18,2)) AS money_in, CAST({_OUT} AS DECIMAL(18,2)) AS money_out
FROM fact_transactions WHERE date IS NOT NULL GROUP BY 1, 2
"""
