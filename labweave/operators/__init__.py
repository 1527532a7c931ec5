"""Reusable DataFrame operators: keys and windows, aggregates, rules, row changes."""
