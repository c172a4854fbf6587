"""DataFrame operators: ordered scans, cleaners, KPIs, quality scoring and reports."""
