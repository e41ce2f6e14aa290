"""sifter: customer-feedback triage as Spark DataFrame jobs.

Landed store reviews and hashtag searches are read as tables, screened for
spam, unsafe and machine-written text, sorted into bugs, feature requests,
questions and general feedback, deduplicated, enriched with impact, severity
and sentiment, and turned into tickets, per-item notices and per-run reports.
Every step is a ``DataFrame -> DataFrame`` function, so the same code runs in
batch jobs and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
