"""Whole-table and whole-schema jobs built from the operators."""
