"""Data quality audits of the exports: field profiles, timeliness, duplicates and completeness."""
