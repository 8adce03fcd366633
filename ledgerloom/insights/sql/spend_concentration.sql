-- uses: company_years
SELECT "range", companyId, total_amount, row_number() OVER ranking AS place,
       total_amount::DOUBLE / sum(total_amount) OVER (PARTITION BY "range") AS share,
       (sum(total_amount) OVER ranking)::DOUBLE / sum(total_amount) OVER (PARTITION BY "range") AS cumulative_share
FROM company_years
WHERE total_amount > 0
WINDOW ranking AS (PARTITION BY "range" ORDER BY total_amount DESC, companyId)
