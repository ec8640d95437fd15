"""Source data quality checks that explain or warn of anomalies in the reports."""
