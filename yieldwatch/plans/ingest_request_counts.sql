-- Usable request rows as stored: site_id, date and requests present.
SELECT site_id, domain, date, ad_unit, requests
FROM request_counts
WHERE site_id IS NOT NULL AND date IS NOT NULL AND requests IS NOT NULL
