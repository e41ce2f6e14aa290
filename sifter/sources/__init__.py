"""Readers for landed run events, API pages, model replies and labels."""
