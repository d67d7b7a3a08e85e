"""Independent DuckDB SQL stating the results of the data-quality checks; see ``sql_parts``."""

from brewbooks.operators.sql_parts import (
    CLEAN_CARD,
    CLEAN_MAIN,
    CLEAN_PAYROLL,
    CLEAN_SECONDARY,
    CLEAN_TILL,
    FACT_TRANSACTIONS,
    date_sql,
    money_sql,
    msum,
    rr,
    with_ctes,
)


def _dup_rows(table: str, id_col: str, date_col: str | None) -> str:
    key_date = date_sql(date_col) if date_col else "CAST(NULL AS DATE)"
    return f"""SELECT '{table}' AS table_name, CAST(id AS BIGINT) AS id, key_date, CAST(sum(n) AS BIGINT) AS copies,
       count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT id, key_date, row_text, count(*) AS n
      FROM (SELECT {id_col} AS id, {key_date} AS key_date, CAST(t AS VARCHAR) AS row_text FROM {table} t) s
      GROUP BY 1, 2, 3) r
GROUP BY 1, 2, 3 HAVING sum(n) >= 2"""


RAW_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _dup_rows("bank_main", "transaction_id", None),
        _dup_rows("bank_secondary", "transaction_id", None),
        _dup_rows("card_account", "transaction_id", None),
        _dup_rows("till_lines", "transaction_id", None),
        _dup_rows("payroll_runs", "employee_id", "pay_date"),
    ]
)


def _quarantine(table: str, account: str) -> str:
    return f"""SELECT '{account}' AS account_name, transaction_id, date AS raw_date, type, CAST(amount AS DOUBLE) AS amount,
       CASE WHEN transaction_id IS NULL THEN 'missing_id'
            WHEN {date_sql('date')} IS NULL THEN 'bad_date'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN amount < 0 THEN 'negative_amount'
            WHEN type IS NULL OR type NOT IN ('Debit', 'Credit') THEN 'unknown_type' END AS reason
FROM {table}"""


QUARANTINE_LEDGER_ROWS_SQL = (
    "SELECT * FROM ("
    + "\nUNION ALL\n".join(
        [_quarantine("bank_main", "Checking Main"), _quarantine("bank_secondary", "Checking Secondary"),
         _quarantine("card_account", "Credit Card")]
    )
    + ") q WHERE reason IS NOT NULL"
)

_CLOCK_OK = (
    "COALESCE(regexp_full_match(transaction_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') "
    "AND TRY_CAST(split_part(transaction_time, ':', 1) AS INTEGER) <= 23 "
    "AND TRY_CAST(split_part(transaction_time, ':', 2) AS INTEGER) <= 59 "
    "AND TRY_CAST(split_part(transaction_time, ':', 3) AS INTEGER) <= 59, false)"
)

QUARANTINE_TILL_ROWS_SQL = f"""
SELECT * FROM (
  SELECT transaction_id, transaction_date, transaction_time, transaction_qty, CAST(unit_price AS DOUBLE) AS unit_price,
         CASE WHEN {date_sql('transaction_date')} IS NULL THEN 'bad_date'
              WHEN NOT {_CLOCK_OK} THEN 'bad_time'
              WHEN transaction_qty IS NULL THEN 'missing_qty'
              WHEN transaction_qty <= 0 THEN 'nonpositive_qty'
              WHEN unit_price IS NULL THEN 'missing_price'
              WHEN product_id IS NULL OR product_detail IS NULL THEN 'missing_product' END AS reason
  FROM till_lines
) q WHERE reason IS NOT NULL
"""

LEDGER_BALANCE_BREAKS_SQL = with_ctes(CLEAN_MAIN, CLEAN_SECONDARY, CLEAN_CARD, FACT_TRANSACTIONS) + """
SELECT account_name, transaction_id, previous_transaction_id, previous_balance, signed_amount, balance,
       CAST(balance - previous_balance - signed_amount AS DECIMAL(18,2)) AS difference
FROM (
  SELECT account_name, transaction_id, signed_amount, balance,
         lag(transaction_id) OVER w AS previous_transaction_id, lag(balance) OVER w AS previous_balance
  FROM fact_transactions WHERE transaction_id IS NOT NULL
  WINDOW w AS (PARTITION BY account_name ORDER BY transaction_id)
) p
WHERE balance IS NOT NULL AND previous_balance IS NOT NULL AND signed_amount IS NOT NULL
  AND balance <> previous_balance + signed_amount
"""

LATE_POSTED_LINES_SQL = with_ctes(CLEAN_MAIN, CLEAN_SECONDARY, CLEAN_CARD, CLEAN_TILL) + """
SELECT source_name, transaction_id, date, max_prior_date, CAST(date_diff('day', date, max_prior_date) AS INTEGER) AS days_late
FROM (
  SELECT *, max(date) OVER (PARTITION BY source_name ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS max_prior_date
  FROM (
    SELECT 'Checking Main' AS source_name, transaction_id, date FROM clean_main
    UNION ALL SELECT 'Checking Secondary', transaction_id, date FROM clean_secondary
    UNION ALL SELECT 'Credit Card', transaction_id, date FROM clean_card
    UNION ALL SELECT 'Till', transaction_id, transaction_date FROM clean_till
  ) u WHERE transaction_id IS NOT NULL AND date IS NOT NULL
) m WHERE date < max_prior_date
"""

_RULE_NAMES = ("Facebook Ads", "Local Print Shop", "Utility Company", "Coffee Supplier", "Payment to CC")


def _near(col: str, names) -> str:
    whens = " ".join(f"WHEN lower(trim({col})) = '{n.lower()}' THEN '{n}'" for n in names)
    return f"CASE {whens} END"


UNMAPPED_CARD_VENDORS_SQL = with_ctes(CLEAN_CARD) + f"""
SELECT vendor, count(*) AS lines, count(*) FILTER (WHERE type = 'Debit') AS debit_lines, {msum('amount')} AS total_amount,
       min(date) AS first_date, max(date) AS last_date, {_near('vendor', _RULE_NAMES)} AS near_rule
FROM clean_card WHERE vendor IS NULL OR vendor NOT IN {tuple(_RULE_NAMES)} GROUP BY vendor
"""

VENDOR_SPELLING_VARIANTS_SQL = with_ctes(CLEAN_CARD) + f""",
names AS (
  SELECT vendor, trim(regexp_replace(lower(vendor), '\\s+', ' ', 'g')) AS plain, count(*) AS lines, {msum('amount')} AS amount
  FROM clean_card WHERE vendor IS NOT NULL GROUP BY vendor
)
SELECT a.vendor, b.vendor AS usual_vendor, a.lines, b.lines AS usual_lines, a.amount
FROM names a JOIN names b ON levenshtein(a.plain, b.plain) <= 1
QUALIFY row_number() OVER (PARTITION BY a.vendor ORDER BY b.lines DESC, b.vendor) = 1 AND a.vendor <> b.vendor
"""

_CATEGORY_NAMES = (
    "Sales Revenue", "COGS", "Operating Expense", "Payroll", "Marketing", "Utilities", "Supplies & COGS",
    "Internal Transfer", "Other",
)

UNLISTED_LEDGER_CATEGORIES_SQL = with_ctes(CLEAN_MAIN, CLEAN_SECONDARY, CLEAN_CARD, FACT_TRANSACTIONS) + f"""
SELECT account_name, category_name, count(*) AS lines, {msum('signed_amount')} AS total_signed_amount,
       min(date) AS first_date, max(date) AS last_date, {_near('category_name', _CATEGORY_NAMES)} AS near_category
FROM fact_transactions WHERE category_key = 109 AND (category_name IS NULL OR category_name <> 'Other')
GROUP BY account_name, category_name
"""

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = with_ctes(CLEAN_TILL) + """
SELECT * FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY product_id) AS INTEGER) AS variants
  FROM (
    SELECT product_id, product_category, product_type, product_detail, count(*) AS lines,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM clean_till WHERE product_id IS NOT NULL GROUP BY 1, 2, 3, 4
  ) g
) v WHERE variants >= 2
"""

EMPLOYEE_ATTRIBUTE_CONFLICTS_SQL = with_ctes(CLEAN_PAYROLL) + """
SELECT * FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY employee_id) AS INTEGER) AS variants
  FROM (
    SELECT employee_id, employee_name, role, type AS pay_type, account, count(*) AS payments,
           min(pay_date) AS first_pay_date, max(pay_date) AS last_pay_date
    FROM clean_payroll WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
  ) g
) v WHERE variants >= 2
"""

SAME_DAY_PAY_COLLISIONS_SQL = with_ctes(CLEAN_PAYROLL) + f"""
SELECT g.employee_id, g.pay_date, raw_rows, payments, c.amount AS kept_amount,
       CAST(sum(p.amount) FILTER (WHERE NOT (p.employee_name IS NOT DISTINCT FROM c.employee_name
            AND p.role IS NOT DISTINCT FROM c.role AND p.type IS NOT DISTINCT FROM c.type
            AND p.account IS NOT DISTINCT FROM c.account AND p.amount IS NOT DISTINCT FROM c.amount)) AS DECIMAL(18,2))
         AS dropped_amount
FROM (
  SELECT employee_id, pay_date, sum(n) AS raw_rows, count(*) AS payments
  FROM (
    SELECT employee_id, {date_sql('pay_date')} AS pay_date, employee_name, role, type, account, {money_sql('amount')} AS amount,
           count(*) AS n
    FROM payroll_runs GROUP BY ALL
  ) d GROUP BY 1, 2 HAVING count(*) >= 2
) g
JOIN (
  SELECT DISTINCT employee_id, {date_sql('pay_date')} AS pay_date, employee_name, role, type, account,
         {money_sql('amount')} AS amount
  FROM payroll_runs
) p ON g.employee_id IS NOT DISTINCT FROM p.employee_id AND g.pay_date IS NOT DISTINCT FROM p.pay_date
JOIN clean_payroll c ON g.employee_id IS NOT DISTINCT FROM c.employee_id AND g.pay_date IS NOT DISTINCT FROM c.pay_date
GROUP BY g.employee_id, g.pay_date, raw_rows, payments, c.amount
"""

UNUSUAL_LEDGER_AMOUNTS_SQL = with_ctes(CLEAN_MAIN, CLEAN_SECONDARY, CLEAN_CARD, FACT_TRANSACTIONS) + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_name, category_name ORDER BY amount) AS place,
         count(*) OVER (PARTITION BY account_name, category_name) AS n
  FROM fact_transactions WHERE amount > 0
),
medians AS (
  SELECT account_name, category_name, {rr("sum(amount)", "count(*)", 2)} AS usual_amount
  FROM ranked WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY account_name, category_name
)
SELECT r.account_name, transaction_id, date, r.category_name, description, amount, usual_amount, {rr("amount", "usual_amount", 1)} AS times_usual
FROM ranked r JOIN medians m ON r.account_name = m.account_name AND r.category_name IS NOT DISTINCT FROM m.category_name
WHERE amount > 10 * usual_amount
"""
