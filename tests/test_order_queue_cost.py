"""Test which orders the order stream fetches per micro-batch. All test data is synthetic."""

from tests.support.business import make_sample_tables
from tests.support.tables import bag, query_expected_rows, write_tables
from unitledger import Tables
from unitledger.streaming import jobs
from unitledger.streaming.runner import StreamSourceConfig


def test_fully_processed_orders_are_not_fetched(workspace, tmp_path, monkeypatch):
    tables = make_sample_tables()
    tables["order_lines"][0]["queue_flag"] = "P"
    data_dir = write_tables(tmp_path / "data", **tables)
    ws = workspace(data_dir)
    fetched_orders = set()
    original_for_orders = Tables.for_orders

    def spy_for_orders(self, orders):
        fetched_orders.update(row.order_number for row in orders.collect())
        return original_for_orders(self, orders)

    monkeypatch.setattr(Tables, "for_orders", spy_for_orders)
    jobs.consume_order_queue(ws, StreamSourceConfig(data_dir)).awaitTermination()

    assert fetched_orders == {2}
    assert bag(ws.read(jobs.QUEUE_OUTCOMES)) == query_expected_rows(
        data_dir, "order_queue_stream"
    )
