"""Data quality audits that explain missing or incorrect values in the report."""
