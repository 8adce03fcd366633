SELECT * EXCLUDE (address) FROM billings WHERE status = 'unactive'
