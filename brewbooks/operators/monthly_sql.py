"""Independent DuckDB SQL stating the results of the monthly cash model; see ``sql_parts``."""

from brewbooks.operators.sql_parts import (
    CASH_FLOW,
    CLEAN_CARD,
    CLEAN_MAIN,
    CLEAN_PAYROLL,
    MONTHLY_CARD,
    MONTHLY_CHECKING,
    MONTHLY_PAYROLL,
    SUMMARY_COLUMNS,
    SUMMARY_CTES,
    with_ctes,
)

MONTHLY_CHECKING_TOTALS_SQL = with_ctes(CLEAN_MAIN, MONTHLY_CHECKING) + "SELECT * FROM monthly_checking"
MONTHLY_CARD_SPEND_SQL = with_ctes(CLEAN_CARD, MONTHLY_CARD) + "SELECT * FROM monthly_card"
MONTHLY_PAYROLL_TOTALS_SQL = with_ctes(CLEAN_PAYROLL, MONTHLY_PAYROLL) + "SELECT * FROM monthly_payroll"
MONTHLY_CASH_FLOW_SQL = (
    with_ctes(CLEAN_MAIN, CLEAN_CARD, CLEAN_PAYROLL, MONTHLY_CHECKING, MONTHLY_CARD, MONTHLY_PAYROLL, CASH_FLOW)
    + "SELECT * FROM cash_flow"
)
FACT_MONTHLY_SUMMARY_SQL = with_ctes(*SUMMARY_CTES) + f"SELECT {SUMMARY_COLUMNS} FROM summary ORDER BY month_key NULLS FIRST"

STREAM_SHORTAGE_ALERTS_SQL = (
    with_ctes(*SUMMARY_CTES)
    + "SELECT month_key, shortage_flag, shortage_severity, net_cash_flow, month_end_balance FROM summary WHERE needs_ai_suggestion"
)
