"""Jobs composed from the operators: cleaning, analyses, reports and feed work."""
