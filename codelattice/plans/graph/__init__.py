"""Analyses of the stored graph: calls, structure and data flow."""
