"""Text-corpus operators: cleaning, scoring, deduplicating, tokenising and packing documents."""
