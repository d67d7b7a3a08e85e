"""brewbooks: cash-flow analytics for a small multi-shop business, as Spark jobs.

Bank, card, till and payroll exports are cleaned, modelled as a star schema and summarised per month
with trailing baselines and cash-shortage flags; reports, data-quality checks, incremental merges and
streaming ingest build on the same operators.
"""

__version__ = "0.1.0"
