"""Analyses of spend, accounts and rates for finance and account management.

In this package, "the fiscal year" means the last completed fiscal year as of `settings.report_date`.
"""
