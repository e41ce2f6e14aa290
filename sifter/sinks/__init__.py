"""Idempotent writers for tickets, run logs, run reports and quarantine tables."""
