"""Jobs that prepare text for language-model training: deduplication, filters, scoring, mixing and packing."""
