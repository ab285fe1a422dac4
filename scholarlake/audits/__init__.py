"""Audits of input data quality issues and their impact on the reports."""
