-- uses: billing_entities
SELECT raison, societyId, societyName, address, service FROM billing_entities
