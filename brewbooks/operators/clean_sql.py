"""Independent DuckDB SQL stating the results of the cleaning jobs; see ``sql_parts``."""

from brewbooks.operators.sql_parts import CLEAN_CARD, CLEAN_MAIN, CLEAN_PAYROLL, CLEAN_SECONDARY, CLEAN_TILL, with_ctes

CLEAN_MAIN_LEDGER_SQL = with_ctes(CLEAN_MAIN) + "SELECT * FROM clean_main"
CLEAN_SECONDARY_LEDGER_SQL = with_ctes(CLEAN_SECONDARY) + "SELECT * FROM clean_secondary"
CLEAN_CARD_LEDGER_SQL = with_ctes(CLEAN_CARD) + "SELECT * FROM clean_card"
CLEAN_TILL_LINES_SQL = with_ctes(CLEAN_TILL) + "SELECT * FROM clean_till"
CLEAN_PAYROLL_SQL = with_ctes(CLEAN_PAYROLL) + "SELECT * FROM clean_payroll"

AUDIT_UNPARSED_DATES_SQL = with_ctes(CLEAN_MAIN, CLEAN_SECONDARY, CLEAN_CARD, CLEAN_TILL, CLEAN_PAYROLL) + """
SELECT 'bank_main' AS table_name, 'date' AS date_column, count(*) FILTER (WHERE date IS NULL) AS unparsed_count FROM clean_main
UNION ALL SELECT 'bank_secondary', 'date', count(*) FILTER (WHERE date IS NULL) FROM clean_secondary
UNION ALL SELECT 'card_account', 'date', count(*) FILTER (WHERE date IS NULL) FROM clean_card
UNION ALL SELECT 'till_lines', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM clean_till
UNION ALL SELECT 'payroll_runs', 'pay_date', count(*) FILTER (WHERE pay_date IS NULL) FROM clean_payroll
"""
