-- uses: company_base
SELECT salesName, pack_name, count(*) AS company_count,
       coalesce(sum(sub_price), 0)::DECIMAL(28, 2) AS sub_price_total,
       coalesce(sum(pack_price), 0)::DECIMAL(28, 2) AS pack_price_total,
       count(*) FILTER (ssoConnect) AS sso_companies, count(*) FILTER (fullVoucher) AS full_credit_companies
FROM company_base
GROUP BY ALL
