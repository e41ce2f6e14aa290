"""Composed jobs: the triage pipeline and the per-run reports built on it."""
