"""Structured Streaming versions of ledger ingest, hourly till revenue, daily cash and shortage alerts."""
