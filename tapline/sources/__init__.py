"""Readers of the typed tables and the landed raw lines; writers of outputs."""
