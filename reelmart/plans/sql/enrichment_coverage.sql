SELECT is_enriched, if(is_enriched = 1, 'Enriched', 'Not Enriched') AS label, count(*) AS records,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM wide_rows
GROUP BY is_enriched
