-- Valid cost rows with their local (America/Sao_Paulo) calendar date.
SELECT site_id, campaign_id, "timestamp", cost,
       CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) AS local_date
FROM cost_snapshots
WHERE cost IS NOT NULL AND NOT isnan(cost) AND NOT isinf(cost)
  AND site_id IS NOT NULL AND campaign_id IS NOT NULL AND "timestamp" IS NOT NULL
