SELECT _id, year(timezone('UTC', createdAt))::INTEGER AS year, month(timezone('UTC', createdAt))::INTEGER AS month
FROM bills
