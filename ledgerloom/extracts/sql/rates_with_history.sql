-- uses: negotiated_rates
SELECT r.societyId, r.societyName, h.row_ord, h.year_month, h.totalAmount
FROM negotiated_rates r
LEFT JOIN consumption_history h
  ON h.companyId = r.societyId AND upper(replace(h.societyName, 'ß', 'ss')) = r.societyName
