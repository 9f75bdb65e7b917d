"""Full loads that parse raw lines into typed tables and quarantine all rejected rows."""
