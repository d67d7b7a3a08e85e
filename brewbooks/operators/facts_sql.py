"""Independent DuckDB SQL stating the results of dimensions and facts; see ``sql_parts``."""

from brewbooks.operators.reports_sql import EMPLOYEE_KEYS, FACT_PAYROLL, POS_MONTHS
from brewbooks.operators.sql_parts import (
    CLEAN_CARD,
    CLEAN_MAIN,
    CLEAN_PAYROLL,
    CLEAN_SECONDARY,
    CLEAN_TILL,
    FACT_TRANSACTIONS,
    mk_sql,
    rr,
    with_ctes,
)

PRODUCT_KEYS = """product_keys AS (
  SELECT product_id, CAST(dense_rank() OVER (ORDER BY product_id NULLS FIRST) AS INTEGER) AS product_key
  FROM (SELECT DISTINCT product_id FROM clean_till) d
)"""

DIM_EMPLOYEE_SQL = with_ctes(CLEAN_PAYROLL, EMPLOYEE_KEYS) + """
SELECT a.employee_id, employee_name, role, pay_type, account, k.employee_key
FROM (SELECT DISTINCT employee_id, employee_name, role, type AS pay_type, account FROM clean_payroll) a
LEFT JOIN employee_keys k ON a.employee_id IS NOT DISTINCT FROM k.employee_id
"""

DIM_PRODUCT_SQL = with_ctes(CLEAN_TILL, PRODUCT_KEYS) + f"""
SELECT a.product_id, product_category, product_type, product_detail, standard_unit_price, k.product_key
FROM (
  SELECT product_id, product_category, product_type, product_detail,
         {rr('sum(unit_price)', 'count(unit_price)', 2)} AS standard_unit_price
  FROM clean_till GROUP BY 1, 2, 3, 4
) a LEFT JOIN product_keys k ON a.product_id IS NOT DISTINCT FROM k.product_id
"""

FACT_TRANSACTIONS_SQL = with_ctes(CLEAN_MAIN, CLEAN_SECONDARY, CLEAN_CARD, FACT_TRANSACTIONS) + "SELECT * FROM fact_transactions"

FACT_SALES_SQL = with_ctes(CLEAN_TILL, PRODUCT_KEYS) + f"""
SELECT transaction_id,
       CASE WHEN transaction_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
            THEN CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) END AS date_key,
       transaction_date AS date, {mk_sql('transaction_date')} AS month_key, k.product_key, t.product_id, product_category,
       product_type, product_detail, transaction_qty, unit_price, revenue, hour
FROM clean_till t LEFT JOIN product_keys k ON t.product_id = k.product_id
"""

FACT_PAYROLL_SQL = with_ctes(CLEAN_PAYROLL, EMPLOYEE_KEYS, FACT_PAYROLL) + "SELECT * FROM fact_payroll"

MONTHLY_POS_REVENUE_SQL = with_ctes(CLEAN_TILL, POS_MONTHS) + "SELECT * FROM pos_months"
