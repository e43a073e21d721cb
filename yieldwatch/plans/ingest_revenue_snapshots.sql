-- Valid revenue rows as stored: revenue_micros a finite number, site_id, timestamp and date present.
SELECT site_id, domain, "timestamp", date, ad_unit, revenue_micros
FROM revenue_snapshots
WHERE revenue_micros IS NOT NULL AND NOT isnan(revenue_micros) AND NOT isinf(revenue_micros)
  AND site_id IS NOT NULL AND "timestamp" IS NOT NULL AND date IS NOT NULL
