"""Movie metadata enrichment: lookup backlog, response parsing and unmatched-title diagnostics."""
