"""DataFrame operators of the triage flow (``DataFrame -> DataFrame``)."""
