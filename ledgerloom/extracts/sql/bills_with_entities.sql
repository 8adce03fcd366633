SELECT b._id, b.billingId, b.type, b.createdAt, b.price.amount AS amount, e._id AS entity_id, e.raison, e.companyId
FROM bills b JOIN billings e ON e.id = b.billingId
