"""Data quality: row-level rule violations, validation suites and source audits."""
