-- uses: negotiated_code_list, company_years
SELECT vendor, count(*) AS company_count, count(*) FILTER (has_fare_code) AS fare_code_companies,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT vendor, societyId, bool_or(code_type = 'FareCode' AND code IS NOT NULL) AS has_fare_code
      FROM negotiated_code_list WHERE kind = 'flight' AND vendor IS NOT NULL GROUP BY ALL)
LEFT JOIN company_years ON companyId = societyId AND "range" = '2024-2025'
GROUP BY vendor
