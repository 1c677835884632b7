SELECT DISTINCT md5(coalesce(distributor, 'None')) AS _sk_distributor, distributor
FROM current_rows
