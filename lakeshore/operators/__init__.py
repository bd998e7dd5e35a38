"""DataFrame operators: curation, deduplication, aggregation, table changes,
warehouse loads, layouts, access policies and exports."""
