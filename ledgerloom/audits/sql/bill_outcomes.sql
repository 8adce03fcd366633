-- uses: owned_billings
WITH entities AS (
    SELECT e.id, count(o._id) AS owned, count(*) FILTER (o.name IS NOT NULL AND e.raison <> '' AND e.id <> '') AS usable
    FROM billings e LEFT JOIN owned_billings o ON o._id = e._id
    GROUP BY e.id
)
SELECT b._id, b.billingId, b.type, b.createdAt, b.price.amount AS amount, e.usable,
       CASE WHEN b.type IS NULL OR b.type NOT IN ('receipt', 'credit', 'unitary') THEN 'other_type'
            WHEN b.createdAt IS NULL THEN 'undated'
            WHEN b.createdAt < TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN 'before_cutoff'
            WHEN e.id IS NULL THEN 'no_entity'
            WHEN e.owned = 0 THEN 'no_company'
            WHEN e.usable = 0 THEN 'no_name'
            WHEN b.createdAt >= TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 'no_fiscal_year'
            ELSE 'reported' END AS outcome
FROM bills b LEFT JOIN entities e ON e.id = b.billingId
