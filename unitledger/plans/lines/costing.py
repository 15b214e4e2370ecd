"""Cost calculation for order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.money import COST_TYPE, money
from unitledger.operators.merge import union_all
from unitledger.operators.picks import aggregate_by_key
from unitledger.plans.lines.attributes import attribute
from unitledger.plans.lines.parties import with_product
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables

# Item number prefix for token kits. A kit is stocked as separate components but sold as one item.
TOKEN_KIT = "TKN"

_SHIPMENT_KEYS = ["line_id", "item_id", "warehouse"]


@attribute("cost_basis")
def with_cost(lines: DataFrame, t: Tables) -> DataFrame:
    """Add ``total_cost``, ``unit_cost`` and ``cost_basis``.

    Returns use the cost of their first receipt, token kits use the issue cost of their components,
    assembled items use their FIFO cost, and all other lines use their own issue cost.
    """
    return _compute_line_costs(
        lines, t, _aggregate_stock_costs(t.order_lines, t.stock_moves), "CAST"
    ).drop("unchecked_cost")


def with_cost_for_line_ids(
    lines: DataFrame, t: Tables, line_ids: DataFrame, lenient: bool = False
) -> DataFrame:
    """Add costs like ``with_cost``, aggregating only the stock moves relevant to a small set of ``line_ids``.

    All ``lines`` must be in ``line_ids``. If ``lenient``, a cost that overflows its type becomes null instead of
    raising an error, and the caller must validate ``unchecked_cost``.
    """
    pruned_lines = t.pruned(
        t.order_lines, line_ids, "line_id", "line_id", "top_model_line_id"
    )
    line_keys = pruned_lines.selectExpr(*_SHIPMENT_KEYS, "top_model_line_id")
    members = line_keys.join(
        line_ids.selectExpr("line_id AS top_model_line_id"),
        "top_model_line_id",
        "left_semi",
    )
    related = materialize(
        line_keys.join(line_ids, "line_id", "left_semi").unionByName(members).distinct()
    )
    costs = _aggregate_stock_costs(
        related,
        t.pruned(t.stock_moves, related, "line_id").join(
            related, "line_id", "left_semi"
        ),
    )
    return _compute_line_costs(lines, t, costs, "TRY_CAST" if lenient else "CAST")


def _compute_line_costs(
    lines: DataFrame, t: Tables, stock_costs: DataFrame, cast_func: str
) -> DataFrame:
    basis_expr = f"""CASE
        WHEN line_category = 'RETURN' THEN 'RETURN'
        WHEN item_type = 'PTO' AND startswith(item_number, '{TOKEN_KIT}') THEN 'KIT'
        WHEN ato_flag = 'Y' THEN 'FIFO'
        ELSE 'ISSUE'
    END"""
    cost_expr = """CASE cost_basis
        WHEN 'RETURN' THEN receipt_cost
        WHEN 'KIT' THEN member_cost
        WHEN 'FIFO' THEN coalesce(fifo_cost, 0)
        ELSE issue_cost
    END"""
    return (
        with_product(lines.join(stock_costs, "line_id", "left"), t)
        .withColumn("cost_basis", F.expr(basis_expr))
        .withColumns(
            {
                "unchecked_cost": F.expr(cost_expr),
                "total_cost": F.expr(f"{cast_func}({cost_expr} AS {COST_TYPE})"),
            }
        )
        .withColumn("unit_cost", money("try_divide(total_cost, quantity)"))
        .drop("issue_cost", "member_cost", "receipt_cost")
    )


def _aggregate_stock_costs(lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Aggregate each line's issue cost (own warehouse only), bundle member issue cost and first receipt cost."""
    issues = aggregate_by_key(
        moves.where("source_code = 'ORDER ENTRY'"),
        _SHIPMENT_KEYS,
        "sum(unit_cost * abs(bigint(quantity))) AS cost",
    )
    attributed_costs = issues.join(
        lines.select(*_SHIPMENT_KEYS, "top_model_line_id"), _SHIPMENT_KEYS
    ).selectExpr(
        "stack(2, line_id, cost, NULL, top_model_line_id, NULL, cost) AS (line_id, issue_cost, member_cost)"
    )
    receipts = moves.where("source_code = 'RMA'").selectExpr(
        "line_id", "move_id", "unit_cost * quantity AS cost"
    )
    return aggregate_by_key(
        union_all([attributed_costs, receipts]),
        ["line_id"],
        "sum(issue_cost) AS issue_cost",
        "sum(member_cost) AS member_cost",
        "min_by(cost, move_id) AS receipt_cost",
    )
