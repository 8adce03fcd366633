"""Error handling for billing entities with a malformed company id."""

from pyspark.sql import DataFrame


class MalformedCompanyIds(ValueError):
    """Raised in strict mode when required billing entities have a malformed company id."""

    def __init__(self, bad_rows: int, example_id: str) -> None:
        super().__init__(
            f"{bad_rows} billing entities have a malformed company id, such as the one with _id {example_id}"
        )
        self.bad_rows = bad_rows


def raise_on_malformed_ids(malformed_df: DataFrame) -> None:
    """Raise if `malformed_df` has any rows. Call before writing so that a failure leaves existing outputs intact."""
    bad_rows, example_id = malformed_df.selectExpr("count(*)", "min(_id)").first()
    if bad_rows:
        raise MalformedCompanyIds(bad_rows, example_id)
