"""DataFrame operators: conform, classify, de-duplicate, enrich, impute, check, load, report."""
