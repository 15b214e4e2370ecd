"""Test that tables are not broadcast based on their compressed size. All test data is synthetic."""

from random import Random

from tests.support.tables import physical_plan, write_tables
from unitledger import Tables
from unitledger.plans.lines.hierarchy import find_family_roots


def test_key_columns_of_wide_table_are_not_broadcast(spark, settings, tmp_path):
    # The IDs alone take 400 KB uncompressed, but their share of the file size is about a tenth of that.
    settings({"spark.sql.autoBroadcastJoinThreshold": "256k"})
    rng = Random(0)
    lines = [
        {"line_id": n, "order_number": n // 4, "po_number": rng.randbytes(12).hex()}
        for n in range(50_000)
    ]

    roots_df = find_family_roots(
        Tables.load(spark, write_tables(tmp_path / "data", order_lines=lines))
    )

    assert "Broadcast" not in physical_plan(roots_df)
    assert roots_df.where("root_line_id = line_id AND depth = 0").count() == len(lines)
