"""End-to-end tests from CSV files to reports, checked against manually calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.operators import kpis, merchants, segments, velocity
from tallyhouse.plans import refresh, reports
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder
from tallyhouse.sources.warehouse import query_warehouse, create_scratch_warehouse
from tests.ledger import write_drop
from tests.support import get_physical_plan, collect_sorted_rows

MULTIPLE_TXNS_RULE = segments.SegmentRule(txns_over=1)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    warehouse = create_scratch_warehouse(spark)
    drop = write_drop(tmp_path_factory.mktemp("drop"))
    assert refresh.daily_refresh(spark, drop, warehouse.name).loaded
    return warehouse


@pytest.fixture(scope="module")
def chain(bank):
    return bank.customers, bank.accounts, bank.transactions


def test_summary_kpis(bank):
    assert kpis.total_volume(bank.transactions).collect() == [(Decimal("725.75"),)]
    assert kpis.active_accounts(bank.accounts).collect() == [(3,)]
    assert kpis.fraud_count(bank.transactions).collect() == [(2,)]
    assert kpis.data_exists(bank.transactions).collect() == [(6, True)]


def test_daily_volume_returns_latest_dates_with_data(bank):
    assert kpis.daily_volume(bank.transactions, days=3).collect() == [
        (date(2024, 4, 2), Decimal("150.75")),
        (date(2024, 3, 10), 25),
        (date(2024, 3, 1), 50),
    ]


def test_monthly_growth_skips_missing_months_and_starts_at_zero(bank):
    assert kpis.monthly_growth(bank.transactions).collect() == [
        (datetime(2024, 4, 1), Decimal("150.75"), 1, 75, 101),
        (datetime(2024, 3, 1), 75, 2, 300, -75),
        (datetime(2024, 2, 1), 300, 1, 200, 50),
        (datetime(2023, 12, 1), 200, 2, None, 0),
    ]


def test_original_segmentation_counts_balance_once_per_transaction(chain):
    result_df = segments.customer_segments(*chain, MULTIPLE_TXNS_RULE).drop(
        "first_name", "last_name"
    )
    assert result_df.collect() == [
        ("c1", 65000, 3, 250, "High Value - Active"),
        ("c5", 60000, 0, None, "High Value - Inactive"),
        ("c2", 50000, 1, Decimal("150.75"), "Standard User"),
        ("c3", 201, 2, 325, "Active User"),
    ]


def test_corrected_segmentation_counts_balance_once_per_account(chain):
    result_df = segments.segment_customers_per_account(*chain, MULTIPLE_TXNS_RULE)
    assert collect_sorted_rows(
        result_df, "customer_id", "total_balance", "customer_segment"
    ) == [
        ("c1", 25000, "Active User"),
        ("c2", 50000, "Standard User"),
        ("c3", Decimal("100.5"), "Active User"),
        ("c5", 60000, "High Value - Inactive"),
    ]


def test_fraud_rate_ranking_includes_null_merchant(bank):
    assert merchants.merchant_fraud(bank.transactions, txns_over=1).collect() == [
        ("Acme, Inc", 2, 1, 200, 100, 50),
        (None, 3, 1, 375, 50, pytest.approx(100 / 3)),
    ]


def test_velocity_window_starts_at_midnight_and_has_no_upper_bound(chain):
    result_df = velocity.account_velocity(*chain, as_of=date(2024, 3, 31), txns_over=0)
    assert result_df.drop("first_name", "last_name", "account_type").collect() == [
        ("a1", 1, 50),
        ("a3", 1, Decimal("150.75")),
        ("a4", 1, 25),
    ]


def test_velocity_query_pushes_down_date_filter_and_prunes_columns(chain):
    plan = get_physical_plan(velocity.account_velocity(*chain, as_of=date(2024, 3, 31)))
    assert "GreaterThanOrEqual(transaction_date,2024-03-01" in plan
    assert "merchant_name" not in plan


def test_kpi_report_overwrites_output_tables(spark, bank, tmp_path):
    for _ in range(2):
        totals_df = reports.write_kpi_report(
            spark, bank.name, date(2024, 3, 31), str(tmp_path)
        )
    assert collect_sorted_rows(totals_df) == [
        ("account_velocity", 0, 0, None),
        ("customer_segments", 4, 6, Decimal("725.75")),
        ("merchant_fraud", 0, 0, None),
        ("monthly_growth", 4, 6, Decimal("725.75")),
    ]
    assert ParquetFolder(spark, str(tmp_path)).read("monthly_growth").count() == 4


def test_dashboard_overwrites_previous_snapshot(spark, bank, warehouse, tmp_path):
    previous_df = reports.publish_dashboard(spark, bank.name, str(tmp_path))
    reports.publish_dashboard(spark, warehouse.name, str(tmp_path))
    stored_df = TableStore(spark, str(tmp_path)).read(reports.DASHBOARD_SNAPSHOT)
    assert stored_df.collect() == [("data_exists", None, 0, None, None)]
    assert ("fraud_count", None, 2, None, None) in previous_df.collect()


def test_ad_hoc_sql_supports_parameters_braces_and_order_by(spark, bank):
    statement = """
        WITH large AS (SELECT * FROM fact_transactions WHERE amount > :least)
        SELECT transaction_id FROM large JOIN dim_accounts USING (account_id)
        WHERE status RLIKE '^[A-Za-z]{6}$' ORDER BY amount DESC;
    """
    assert query_warehouse(bank, statement, {"least": 100}).collect() == [
        ("t4",),
        ("t6",),
    ]
    assert not spark.catalog.tableExists("fact_transactions")


@pytest.mark.parametrize(
    "statement", ["SELECT typo FROM dim_accounts", "DROP TABLE dim_accounts"]
)
def test_ad_hoc_sql_propagates_errors(bank, statement):
    with pytest.raises(AnalysisException):
        query_warehouse(bank, statement)
