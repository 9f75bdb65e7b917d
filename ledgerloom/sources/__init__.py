"""Readers that parse raw lines from the four exports into validated, typed rows."""
