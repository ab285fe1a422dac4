"""The six report tables that back the dashboards."""
