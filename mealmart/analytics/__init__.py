"""Datasets and reports on customers, restaurants, deliveries and menus.

The modules transform input tables into DataFrames; ``queries`` runs them on a data directory.
Unless noted, metrics do not filter on order status: cancelled orders count as spend and revenue.
"""
