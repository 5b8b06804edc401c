"""Test data and naive reference implementations for validating job output."""
