"""Structured Streaming jobs: event-driven triage and page ingestion."""
