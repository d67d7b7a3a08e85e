"""Business rules as data.

Everything the monthly cash model treats as policy lives here: the calendar span, the three money
accounts, the category list, how card vendors map to categories, the shortage thresholds and the
time-of-day bands of the sales report. Jobs take a ``Rules`` value, so a business can change a rule
without touching a job.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Account:
    key: int
    name: str
    account_type: str


@dataclass(frozen=True)
class Category:
    key: int
    name: str
    category_type: str


@dataclass(frozen=True)
class ShortageRule:
    """One shortage rule; the first rule whose condition holds names the month's flag."""

    flag: str
    severity: int
    explanation: str


# The three money accounts: key, name and type.
ACCOUNTS: tuple[Account, ...] = (
    Account(1, "Checking Main", "Checking"),
    Account(2, "Checking Secondary", "Checking"),
    Account(3, "Credit Card", "Credit Card"),
)

# The category dimension: key, name and type. Key 109 is the catch-all.
CATEGORIES: tuple[Category, ...] = (
    Category(101, "Sales Revenue", "Income"),
    Category(102, "COGS", "Expense"),
    Category(103, "Operating Expense", "Expense"),
    Category(104, "Payroll", "Expense"),
    Category(105, "Marketing", "Expense"),
    Category(106, "Utilities", "Expense"),
    Category(107, "Supplies & COGS", "Expense"),
    Category(108, "Internal Transfer", "Transfer"),
    Category(109, "Other", "Other"),
)

# Card vendor name (exact text) -> category. Any other vendor, or none, is the default category.
VENDOR_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("Facebook Ads", "Marketing"),
    ("Local Print Shop", "Marketing"),
    ("Utility Company", "Utilities"),
    ("Coffee Supplier", "Supplies & COGS"),
    ("Payment to CC", "Internal Transfer"),
)

# Flags in rule order, with severity and the fixed explanation shown in the shortage report.
SHORTAGE_RULES: tuple[ShortageRule, ...] = (
    ShortageRule("CRITICAL", 4, "Net cash flow is negative - spent more than earned"),
    ShortageRule("STARTUP_PERIOD", 0, "Business is in its first 3 months - not enough history for a reliable baseline yet"),
    ShortageRule("WARNING", 1, "Balance below 1.5x monthly expenses - low buffer"),
    ShortageRule("EXPENSE_SPIKE", 3, "Expenses are 20%+ above the 3-month average"),
    ShortageRule("INCOME_DROP", 2, "Revenue dropped 20%+ below the 3-month average"),
    ShortageRule("HEALTHY", 0, "No issues detected"),
)

# Sales report bands: (first hour, last hour, label); any other hour is "Other".
TIME_OF_DAY_BANDS: tuple[tuple[int, int, str], ...] = (
    (6, 11, "Morning (6-11am)"),
    (12, 14, "Lunch (12-2pm)"),
    (15, 17, "Afternoon (3-5pm)"),
    (18, 21, "Evening (6-9pm)"),
)


@dataclass(frozen=True)
class Rules:
    """Policy used by the cleaning, modelling and reporting jobs."""

    calendar_start: str = "2022-01-01"
    calendar_end: str = "2023-12-31"
    accounts: tuple[Account, ...] = ACCOUNTS
    categories: tuple[Category, ...] = CATEGORIES
    default_category: str = "Other"
    default_category_key: int = 109
    vendor_categories: tuple[tuple[str, str], ...] = VENDOR_CATEGORIES
    # Main-account categories that feed the monthly summary.
    revenue_category: str = "Sales Revenue"
    cogs_category: str = "COGS"
    operating_category: str = "Operating Expense"
    # Card categories reported as separate monthly columns.
    marketing_category: str = "Marketing"
    utilities_category: str = "Utilities"
    supplies_category: str = "Supplies & COGS"
    transfer_category: str = "Internal Transfer"
    debit_type: str = "Debit"
    credit_type: str = "Credit"
    employee_pay_type: str = "Employee Pay"
    contractor_pay_type: str = "Contractor Pay"
    # Shortage thresholds and the trailing window, in months (rows).
    trailing_months: int = 3
    startup_months: int = 3
    warning_balance_ratio: Decimal = Decimal("1.5")
    expense_spike_ratio: Decimal = Decimal("1.2")
    income_drop_ratio: Decimal = Decimal("0.8")
    shortage_rules: tuple[ShortageRule, ...] = SHORTAGE_RULES
    time_of_day_bands: tuple[tuple[int, int, str], ...] = TIME_OF_DAY_BANDS
    other_time_of_day: str = "Other"

    def account(self, name: str) -> Account:
        return next(a for a in self.accounts if a.name == name)

    def vendors_for(self, category: str) -> list[str]:
        return [v for v, c in self.vendor_categories if c == category]

    def rule(self, flag: str) -> ShortageRule:
        return next(r for r in self.shortage_rules if r.flag == flag)


DEFAULT_RULES = Rules()

MAIN = "Checking Main"
SECONDARY = "Checking Secondary"
CARD = "Credit Card"
