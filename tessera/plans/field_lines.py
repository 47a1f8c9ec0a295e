"""Reports over a folder's ``purchase_lines`` and ``call_lines`` tables.

Lines are parsed once. Accepted and rejected ones are stored in separate folders, and the
report reads the accepted ones only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import field_lines as ops
from tessera.plans import inputs
from tessera.session import new_work_path, store_apart


def purchase_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Sales per day, store, category and payment method.

    The lines go to the new folder ``store``: rejected ones, with their text, to ``accepted=false``.
    """
    lines = ops.parse_purchases(inputs.read_table(spark, root, "purchase_lines"))
    parsed = store_apart(lines, "accepted", store or new_work_path(spark, "purchases"))
    return ops.purchase_totals(parsed.where("accepted"))


def call_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Calls, numbers called and talk time per subscriber; ``store`` as in :func:`purchase_report`."""
    lines = ops.parse_calls(inputs.read_table(spark, root, "call_lines"))
    parsed = store_apart(lines, "accepted", store or new_work_path(spark, "calls"))
    return ops.call_totals(parsed.where("accepted"))


def call_ranking(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    """The most central numbers and subscribers of the folder's ``call_lines``."""
    calls = ops.parse_calls(inputs.read_table(spark, root, "call_lines")).where("accepted")
    return ops.call_ranking(calls, rounds)
