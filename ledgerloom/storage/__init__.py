"""Output storage: versioned tables, JSON results and scratch space."""
