"""Company-level models trained with Spark ML. Each job saves its model and evaluation metrics."""
