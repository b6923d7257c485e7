"""DataFrame operators: relational, joins, ordered scans, windows, patterns, custom logic."""
