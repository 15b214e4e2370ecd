"""Tests for atomic writes, scratch storage, broadcasting and text file reads."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.tables import bag, physical_plan
from unitledger import Tables
from unitledger.plans.lines.parties import with_product
from unitledger.sources import files, scratch, tables
from unitledger.sources import workspace as workspaces
from unitledger.sources.store import Table

STOCK = Table("stock", "id bigint, name string, units int", ("id",))
LOG = Table("log", "id bigint")


def rows(spark, *values):
    return spark.createDataFrame(list(values), "id int, name string, units int")


def test_writes_apply_in_order_and_persist_across_workspaces(
    spark, workspace, tangled_dir
):
    ws = workspace(tangled_dir)
    assert ws.read(STOCK).collect() == []
    ws.append(STOCK, rows(spark, (9, "replaced", 0)))
    ws.replace(STOCK, rows(spark, (1, "a", 1)))
    ws.append(STOCK, rows(spark, (2, "b", 2), (3, "c", 3)).drop("name"))
    ws.update(
        STOCK, rows(spark, (1, "ignored", None), (4, "not yet there", 0)), ["units"]
    )
    ws.upsert(STOCK, rows(spark, (3, "C", 30), (4, "D", 40)))

    assert bag(workspace(tangled_dir).read(STOCK)) == bag(
        [(1, "a", None), (2, None, 2), (3, "C", 30), (4, "D", 40)]
    )


def test_update_adds_no_join_when_reading_other_columns(spark, workspace, tangled_dir):
    ws = workspace(tangled_dir)
    ws.append(STOCK, rows(spark, (1, "a", 1)))
    ws.update(STOCK, rows(spark, (1, "b", 2)), ["units"])

    assert "Join" not in physical_plan(ws.read(STOCK).select("name"))


def test_failed_transaction_rolls_back_all_tables(spark, workspace, tangled_dir):
    ws = workspace(tangled_dir)
    ws.append(STOCK, rows(spark, (1, "a", 1)))
    with pytest.raises(Exception, match="disk full"), ws.store.transaction():
        ws.update(STOCK, rows(spark, (1, "changed", 2)))
        ws.append(
            LOG, spark.range(8).where("id < 7 OR raise_error('disk full') IS NULL")
        )

    for reader in (ws, workspace(tangled_dir)):
        assert bag(reader.read(STOCK)) == bag([(1, "a", 1)])
        assert reader.read(LOG).isEmpty()


def test_second_concurrent_writer_fails_to_commit(spark, workspace, tangled_dir):
    first_ws = workspace(tangled_dir)
    second_ws = workspace(tangled_dir)
    with pytest.raises(FileExistsError), second_ws.store.transaction():
        second_ws.append(LOG, spark.range(2, 3))
        first_ws.append(LOG, spark.range(1, 2))
    second_ws.append(LOG, spark.range(3, 4))

    assert bag(second_ws.read(LOG)) == bag([(1,), (3,)])


def test_pending_writes_are_compacted(spark, workspace, tangled_dir, monkeypatch):
    monkeypatch.setattr(workspaces, "MAX_PENDING_WRITES", 2)
    ws = workspace(tangled_dir)
    for n in range(3):
        ws.update(
            workspaces.RESALE_LINES,
            spark.sql(f"SELECT {n} AS resale_line_id, 'noted' AS link_message"),
        )

    assert ws.store.backlog(workspaces.RESALE_LINES) == (1, 1)
    assert ws.tables.resale_lines.where("link_message = 'noted'").count() == 3
    assert bag(ws.tables.resale_lines.drop("link_message")) == bag(
        ws.source.resale_lines.drop("link_message")
    )


def test_scratch_uses_checkpoint_dir_and_is_cleaned_up_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    (tmp_path / "not ours").write_text("")
    with scratch.scope(spark):
        assert scratch.materialize(spark.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))

    assert not list(tmp_path.rglob("*.parquet"))
    assert (tmp_path / "not ours").exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch.shared_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(make_cluster_session({}))


@pytest.mark.parametrize(
    ("limit", "broadcast"), [(tables.BROADCAST_LIMIT_BYTES, True), (1000, False)]
)
def test_master_data_is_broadcast_only_below_the_limit(
    spark, settings, tangled_dir, monkeypatch, limit, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_LIMIT_BYTES", limit)
    t = Tables.load(spark, tangled_dir)

    assert ("Broadcast" in physical_plan(with_product(t.order_lines, t))) == broadcast


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path: Path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    contents = {
        "big file+1%.csv": [f"line {n}" for n in range(1500)],
        "late/small.csv": ["head", "", "Güter"],
    }
    for name, lines in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())

    assert bag(
        files.read_numbered_lines(spark, str(tmp_path)).select(
            "file_path", "line_no", "line_text"
        )
    ) == bag(
        (f"file:{tmp_path}/{name}", n, line or None)
        for name, lines in contents.items()
        for n, line in enumerate(lines, 1)
    )
