WITH incoming AS (
    SELECT *
    FROM revenue_corrections
    QUALIFY row_number() OVER (
        PARTITION BY date, title
        ORDER BY _tf_ingestion_time DESC, id DESC, distributor DESC, revenue DESC, tickets DESC,
            _tf_ingestion_date DESC
    ) = 1
)
SELECT * EXCLUDE (side)
FROM (SELECT *, 0 AS side FROM current_rows UNION ALL BY NAME SELECT *, 1 AS side FROM incoming)
QUALIFY row_number() OVER (PARTITION BY date, title ORDER BY _tf_ingestion_time DESC, side DESC) = 1
