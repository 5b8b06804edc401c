"""Analyses of source code: symbols, clones, imports, control flow and data flow."""
