"""DataFrame -> DataFrame operators: cleaning rules, dedup, merges, joins and diffs."""
