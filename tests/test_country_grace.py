"""Test the general and service grace periods configured in a country's REGION lookup row."""

from datetime import date

from tests.support.tables import bag, query_expected_rows, write_tables
from unitledger.plans.lines.queries import line_country_grace


def test_general_grace_is_independent_of_service_grace_and_requires_active_lookup(
    spark, tmp_path
):
    region_defaults = {"lookup_type": "REGION", "enabled_flag": "Y", "number1": 60}
    country_overrides = {
        "US": {"attribute1": " 365 "},
        "DE": {"attribute1": "90", "enabled_flag": "N"},
        "FR": {"attribute1": "90", "end_date": date(2025, 6, 30)},
        "JP": {"attribute1": "90 days"},
        "BR": {"attribute1": "9" * 12},
        "CA": {"attribute1": "0", "number1": None},
    }
    sites = [
        {"site_use_id": n, "site_use_code": "BILL_TO", "country": code}
        for n, code in enumerate(country_overrides)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        lookup_values=[
            {**region_defaults, "lookup_code": code, **values}
            for code, values in country_overrides.items()
        ],
        customer_sites=[
            *sites,
            {"site_use_id": 6, "site_use_code": "SHIP_TO", "country": "US"},
        ],
        order_lines=[{"line_id": n, "bill_site_id": n} for n in range(7)],
    )

    expected = [
        (0, "US", 365, 60, 60),
        (1, "DE", None, None, 60),
        (2, "FR", None, None, 60),
        (3, "JP", None, 60, 60),
        (4, "BR", None, 60, 60),
        (5, "CA", 0, None, None),
        (6, None, None, None, None),
    ]
    assert (
        bag(line_country_grace(spark, data_dir))
        == bag(expected)
        == query_expected_rows(data_dir, "line_country_grace")
    )
