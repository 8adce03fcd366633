"""Test approximate aggregates against exact results, and evaluate models on held-out data."""

import json
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from ledgerloom import Books, Settings
from ledgerloom.definitions import load_sql_definition
from ledgerloom.functions.dates import shift_months
from ledgerloom.insights import estimates
from ledgerloom.models import churn, forecast, segments
from tests.support import (
    multiset,
    bill,
    billing,
    history_line,
    collect_ordered,
    money,
    oid,
    organization,
    page,
    rows,
    run_sql,
    society,
)


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


def run_sql_definition(data_dir, name):
    return run_sql(data_dir, load_sql_definition(name)).to_pandas()


def test_entity_estimates_are_within_five_percent(spark, large, out):
    bills_pdf = run_sql_definition(large, "billable_rows").dropna(
        subset=["createdAt", "billingId"]
    )
    periods = {
        "month": bills_pdf.year_month.astype(str).str[:7],
        "range": bills_pdf.fiscal_year,
        "total": ["all"] * len(bills_pdf),
    }
    exact = {
        (level, period): (len(group), group.nunique())
        for level, keys in periods.items()
        for period, group in bills_pdf.billingId.groupby(np.array(keys))
    }
    actual = collect_ordered(estimates.approx_billed_entities(spark, large, str(out)))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, bill_count) for key, (bill_count, _) in exact.items()
    )
    assert all(
        row[3] == pytest.approx(exact[row[:2]][1], rel=0.05, abs=2) for row in actual
    )
    assert rows(
        estimates.entities_per_period(
            spark.read.parquet(f"{out}/tables/monthly_entity_sketches")
        )
    ) == multiset(*actual)


def test_percentiles_are_input_amounts_within_rank_tolerance(spark):
    sizes = {"many": 300_001, "few": 3, "one": 1}
    max_amount = money("9999999999999999.99")
    dfs = [
        spark.range(size, numPartitions=7).withColumn("type", lit(bill_type))
        for bill_type, size in sizes.items()
    ]
    bills_df = (dfs[0].union(dfs[1]).union(dfs[2])).selectExpr(
        "type",
        "timestamp_seconds(0) AS createdAt",
        f"struct(CAST({max_amount} - id * 7 AS decimal(18,2)) AS amount) AS price",
    )
    actual = collect_ordered(
        estimates.estimate_amount_percentiles(bills_df),
        "type",
        "bill_count",
        "p50",
        "p90",
        "p99",
    )
    assert {bill_type: size for bill_type, size, *_ in actual} == sizes
    for _, size, *amounts in actual:
        for quantile, amount in zip((0.5, 0.9, 0.99), amounts, strict=True):
            steps_below_max, remainder = divmod(max_amount - amount, 7)
            assert remainder == 0
            assert (
                abs(size - int(steps_below_max) - quantile * size) <= 0.002 * size + 1
            )


def test_churn_risk_meets_auc_threshold_on_held_out_data(spark, large, out):
    scored = churn.churn_risk(spark, large, str(out)).toPandas()
    accounts = run_sql_definition(large, "crm_current_accounts")
    ledger = run_sql_definition(large, "consumption_ledger")
    billed_ids = ledger.companyId[
        pd.to_datetime(ledger.year_month).between("2024-10-01", "2025-03-31")
    ]
    known_ids = run_sql(large, "SELECT _id FROM societies")["_id"].to_pylist()
    churn_dates = pd.to_datetime(accounts.churn)
    is_active = (
        accounts.societyId.isin(billed_ids)
        & accounts.societyId.isin(known_ids)
        & ~(churn_dates < "2025-04-01")
    )
    expected = zip(
        accounts.societyId[is_active],
        (churn_dates < "2025-10-01")[is_active],
        strict=True,
    )
    assert sorted(
        zip(scored.societyId, scored.label, scored.held_out, strict=True)
    ) == sorted(
        (company_id, int(churned), company_id[-1] in "0123")
        for company_id, churned in expected
    )
    assert scored.risk.between(0, 1).all()

    held_out = scored[scored.held_out]
    risk_diffs = np.subtract.outer(
        held_out.risk[held_out.label == 1].values,
        held_out.risk[held_out.label == 0].values,
    )
    auc = (np.sign(risk_diffs).mean() + 1) / 2
    assert auc >= 0.62
    assert json.loads((out / churn.METRICS_PATH).read_text())[
        "held_out_auc"
    ] == pytest.approx(auc)

    outlook = churn.churn_outlook(spark, large, str(out)).toPandas()
    assert (
        len(outlook) > 1000
        and outlook.societyId.is_unique
        and outlook.risk.between(0, 1).all()
    )
    assert not (out / "_superseded").exists()


def test_churn_outlook_is_unchanged_with_stored_ledger(spark, inputs, out):
    data_dir = inputs(
        bills=[bill(when="2025-12-01")], crm_pages=[page(1, [organization()])]
    )
    Books(spark, data_dir).consumption_ledger.write.parquet(f"{out}/ledger")
    outlook = churn.churn_outlook(
        spark, data_dir, str(out), Settings(ledger_path=f"{out}/ledger")
    )
    assert (
        rows(outlook)
        == rows(churn.churn_outlook(spark, data_dir))
        == multiset((oid(1), "Acme", "Mo", None))
    )


def test_churn_features_exclude_bills_on_or_after_cutoff(spark, inputs):
    def collect_features(*later_bills):
        data_dir = inputs(
            bills=[bill(when="2025-03-31T23:59"), *later_bills],
            crm_pages=[page(1, [organization()])],
        )
        return collect_ordered(
            churn.build_company_features(Books(spark, data_dir), date(2025, 4, 1)),
            "inputs",
        )

    assert (
        collect_features()
        == collect_features(bill(when="2025-04-01", kind="credit"))
        != []
    )


def test_churn_training_excludes_held_out_companies(spark, inputs):
    indices = range(10)
    accounts = [
        organization(oid(n), cf_churn="2025-06-01" if n < 4 else None) for n in indices
    ]
    history = [history_line(n, companyId=oid(n), count=n or None) for n in indices]
    data_dir = inputs(
        societies=[society(n) for n in indices],
        consumption_history=history,
        crm_pages=[page(1, accounts)],
    )
    scored = churn.churn_risk(spark, data_dir)
    assert rows(scored, "label", "held_out") == multiset(
        *[(1, True)] * 4, *[(0, False)] * 6
    )
    assert len(rows(scored, "risk")) == 1


def test_forecast_outperforms_last_month_and_zero_baselines(spark, large, out):
    result = forecast.spend_forecast(spark, large, str(out)).toPandas()
    ledger = run_sql_definition(large, "consumption_ledger").dropna(
        subset=["companyId", "year_month"]
    )
    spend = defaultdict(
        int,
        ledger.dropna(subset="totalAmount")
        .groupby(["companyId", "year_month"])
        .totalAmount.sum()
        .items(),
    )
    billed_ids = set(
        ledger.companyId[ledger.year_month.between(date(2024, 7, 1), date(2025, 6, 30))]
    )
    company_months = [
        (company_id, date(2025, month, 1))
        for company_id in billed_ids
        for month in (7, 8, 9)
    ]
    assert sorted(
        zip(result.companyId, result.year_month, result.actual_amount, strict=True)
    ) == sorted((*key, spend[key]) for key in company_months)

    actual = result.actual_amount.astype(float)
    june_spend = np.array(
        [float(spend[company_id, date(2025, 6, 1)]) for company_id in result.companyId]
    )
    errors = [
        (actual - prediction).abs().sum(skipna=False)
        for prediction in (result.forecast, june_spend, 0)
    ]
    assert errors[0] <= 0.9 * min(errors[1:])
    assert list(
        json.loads((out / forecast.METRICS).read_text()).values()
    ) == pytest.approx(errors)


def test_future_spend_does_not_leak_into_forecast(spark, samples):
    ledger = Books(spark, str(samples / "sf0.01")).consumption_ledger
    forecasts = [
        rows(
            forecast.forecast_months(input_df, date(2025, 7, 1))[1],
            "companyId",
            "year_month",
            "forecast",
        )
        for input_df in (ledger, ledger.where("year_month < DATE '2025-07-01'"))
    ]
    assert forecasts[0] == forecasts[1]


def test_segments_meet_explained_variance_threshold(spark, large, out):
    result = (
        segments.seasonal_segments(spark, large, str(out))
        .toPandas()
        .set_index("companyId")
        .sort_index()
    )
    counts = run_sql_definition(large, "conformed_consumption").pivot_table(
        "count", "companyId", "month_labels", "sum", fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 24]
    assert result.bill_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        profiles - profiles.groupby(result.segment).transform("mean"), axis=1
    )
    assert result.distance.values == pytest.approx(distances)
    assert set(result.segment) <= {0, 1, 2, 3}
    assert (distances**2).sum() <= 0.55 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    sizes = dict(
        collect_ordered(
            spark.read.parquet(f"{out}/{segments.SEGMENTS_PATH}"), "segment", "size"
        )
    )
    assert sizes == result.segment.value_counts().to_dict()


@pytest.mark.parametrize("peaks", [[1], [1, 1], [1, 1, 7]])
def test_segmentation_handles_fewer_companies_than_clusters(spark, inputs, peaks):
    indices = range(len(peaks))
    data_dir = inputs(
        societies=[society(n) for n in indices],
        billings=[billing(f"B{n}", oid(n)) for n in indices],
        bills=[
            bill(f"B{n}", f"2025-{peaks[n]:02d}-01") for n in indices for _ in range(24)
        ],
    )
    result = segments.seasonal_segments(spark, data_dir)
    assert rows(result, "distance") == multiset(*[(0.0,)] * len(peaks))
    assert len(rows(result, "segment")) == len(set(peaks))


@pytest.mark.parametrize("july_2024", [100, 70])
def test_forecast_handles_single_company_with_steady_spend(spark, inputs, july_2024):
    months = [shift_months(date(2021, 7, 1), offset) for offset in range(48)]
    history = [
        history_line(n, str(month), july_2024 if month == date(2024, 7, 1) else 100)
        for n, month in enumerate(months)
    ]
    result = forecast.spend_forecast(spark, inputs(consumption_history=history))
    assert [
        50 <= amount <= 110 for (amount,) in collect_ordered(result, "forecast")
    ] == [True] * 3


def test_forecast_uses_full_history_and_scales_with_spend(spark, inputs):
    steady_spend = {
        str(shift_months(date(2023, 7, 1), offset)): 100 + offset
        for offset in range(24)
    }
    histories = {
        "steady": steady_spend,
        "billed once": {"2025-06-01": 900},
        "billed once, and more": {"2025-06-01": 90_000},
        "also billed long ago": {"2025-06-01": 900, "2015-07-01": 90_000},
    }
    records = [
        (company, month, amount)
        for company, months in histories.items()
        for month, amount in months.items()
    ]
    history = [
        history_line(n, month, amount, companyId=company)
        for n, (company, month, amount) in enumerate(records)
    ]
    result = forecast.spend_forecast(spark, inputs(consumption_history=history))
    july_forecasts = dict(
        collect_ordered(result.where("month(year_month) = 7"), "companyId", "forecast")
    )
    assert 0 < july_forecasts["billed once"] < july_forecasts["also billed long ago"]
    assert july_forecasts["billed once, and more"] == pytest.approx(
        100 * july_forecasts["billed once"], rel=0.01
    )
