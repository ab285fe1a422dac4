"""Warehouse load jobs and the daily pipeline that orchestrates them."""
