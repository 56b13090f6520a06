"""Analyses of invoices: prices, contracts, revenue and offers."""
