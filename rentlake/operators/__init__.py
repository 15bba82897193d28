"""DataFrame operators: extraction, cleaning, enrichment and outlier removal."""
