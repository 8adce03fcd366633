"""Data quality audits that show where bad inputs cause spend to be dropped, duplicated or misattributed."""
