-- uses: consumption_ledger, billing_entities
SELECT l.year_month, coalesce(e.payment, 'unknown') AS payment,
       coalesce(sum(l.totalAmount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(l."count"), 0)::BIGINT AS bill_count, count(DISTINCT l.billingId) AS entity_count
FROM consumption_ledger l
LEFT JOIN (SELECT societyId, raison,
                  arg_min(payment, list_position(['carte logée', 'mandat', 'virement'], payment)) AS payment
           FROM billing_entities GROUP BY ALL) e ON e.societyId = l.companyId AND e.raison = l.raison
GROUP BY ALL
