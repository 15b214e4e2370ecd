"""Test value parsing and formatting. Malformed inputs are synthetic."""

import csv
import io
from random import Random

import pytest

from unitledger.functions import money, text


def evaluate(spark, column_fn, values) -> dict:
    return dict(
        spark.createDataFrame([(value,) for value in values], "value string")
        .select("value", column_fn("value"))
        .collect()
    )


def test_csv_fields_round_trip_through_csv_writer(spark):
    rng = Random(0)
    rows = [
        [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(200)
    ]
    rows += [["x"] * 50_000, ['"' * 50_000, "end"]]
    fields_by_line = {}
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        fields_by_line[buffer.getvalue()] = [field or None for field in row]

    assert all(evaluate(spark, text.is_csv_line, fields_by_line).values())
    assert evaluate(spark, text.csv_fields, fields_by_line) == fields_by_line
