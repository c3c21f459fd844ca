SELECT lower(domain) AS domain_key, COUNT(*) AS n_rows,
       COALESCE(list_sort(list(DISTINCT industry) FILTER (WHERE industry IS NOT NULL)), []) AS industries
FROM domain_industry GROUP BY lower(domain) HAVING COUNT(*) > 1
