"""Test each exact query against its reference SQL or a row-by-row replay."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import replay
from tests.support.tables import bag, connect
from unitledger.catalog import get_named_queries
from unitledger.statements import build_statement, list_statement_names

QUERIES = get_named_queries()


def _make_link_replay(method: str, with_tier: bool):
    def replay_links(db):
        lines = [line for line in replay.link_lines(db) if line.get("method") == method]
        return [
            (line["resale_line_id"], *[line["tier"]] * with_tier, *line["found"])
            for line in lines
        ]

    return replay_links


def _replay_link_run(db):
    columns = ("resale_line_id", "resale_batch_id", "link_ref", "link_doc", "outcome")
    return [tuple(line[column] for column in columns) for line in replay.link_lines(db)]


REPLAYS = {
    "pos_link_serial": _make_link_replay("SERIAL", with_tier=False),
    "pos_link_by_po": _make_link_replay("PO", with_tier=True),
    "pos_link_coterm": _make_link_replay("COTERM", with_tier=True),
    "pos_link_run": _replay_link_run,
}

# Queries whose reference SQL covers all but one column. That column is tested separately.
PARTIAL_SQL_REFERENCES = {
    "release_events_run": ("released_event_details", "event_id"),
    "release_handover_run": ("handed_over_events", "event_id"),
    "pos_upload_run": ("pos_upload_counts", "linked_rows"),
}


@pytest.fixture(scope="module")
def folders(sample_dir, tangled_dir):
    return {"sample": sample_dir, "tangled": tangled_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected queries to a thread pool, since a single query on small data leaves most cores idle."""

    def run_query(name: str, data: str):
        result_df = QUERIES[name](spark, folders[data]).drop(
            *PARTIAL_SQL_REFERENCES.get(name, ())[1:]
        )
        return result_df.columns, bag(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as executor:
        yield {
            (case["name"], case["data"]): executor.submit(run_query, **case)
            for case in cases
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "tangled"])
@pytest.mark.parametrize("name", REPLAYS)
def test_query_matches_replay(name, data, folders, results):
    expected = bag(REPLAYS[name](connect(folders[data])))
    assert expected
    assert results[name, data].result()[1] == expected


@pytest.mark.parametrize("data", ["sample", "tangled"])
@pytest.mark.parametrize(
    "name",
    [
        *PARTIAL_SQL_REFERENCES,
        *(name for name in QUERIES if name in list_statement_names()),
    ],
)
def test_query_matches_reference_sql(name, data, folders, results):
    expected = connect(folders[data]).execute(
        build_statement(PARTIAL_SQL_REFERENCES.get(name, [name])[0])
    )
    columns, rows = results[name, data].result()
    assert columns == [column[0] for column in expected.description]
    assert rows
    assert rows == bag(expected.fetchall())
