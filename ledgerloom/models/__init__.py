"""Address, price and sender models, fitted with Spark on the full ledger."""
