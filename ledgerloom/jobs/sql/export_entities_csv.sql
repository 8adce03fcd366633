-- uses: billing_entities
SELECT nullif(COLUMNS(*), '') FROM billing_entities
