"""The five report jobs that turn text exports into JSON results, and their chart data."""
