"""Batch jobs built from the operators: dimensions, rules, ledger, balances, shipments."""
