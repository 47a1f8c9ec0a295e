"""Purchase and call reports on lines made up for the tests, and on the stored tables."""

from __future__ import annotations

from decimal import Decimal

from helpers import rows

from tessera.operators import field_lines as ops
from tessera.plans import field_lines as plans

PURCHASES = [
    "2024-03-05\t10:42\tValbri\tJardin\t18.5\tCarte",
    "2024-03-05\t10:42\tValbri\tJardin\t18.5\tCarte",
    " 2024-03-05 \t11:00\t Valbri\r\tJouets\t-3\tCarte\r",
    "2024-02-30\t10:42\tValbri\tJardin\t1\tCarte",
    "2024-3-5\t10:42\tValbri\tJardin\t1\tCarte",
    "2024-03-05\t10:42\tValbri\tJardin\t12,50\tCarte",
    "2024-03-05\t10:42\tValbri\tJardin\t3.999\tCarte",
    "2024-03-05\t\tValbri\tJardin\t1\tCarte",
    "2024-03-05\t10:42\tValbri\tJardin\t1\tCarte\t",
    "",
    None,
]
CALLS = ["abo1|0611|3:07", "abo1|0611|3:07", " abo1 |+33611|0:00\r", "ABO1|0611|999999:59", "abo1|0611|2:75", "abo1|0611|2:5", "abo1||2:05", "abo1|0611", "", None]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_purchases_total_by_every_dimension(spark):
    parsed = ops.parse_purchases(lines(spark, PURCHASES))
    assert parsed.where("NOT accepted").count() == 8
    assert rows(ops.purchase_totals(parsed.where("accepted"))) == [
        ("category", "Jardin", 2, Decimal("37.00")),
        ("category", "Jouets", 1, Decimal("-3.00")),
        ("date", "2024-03-05", 3, Decimal("34.00")),
        ("payment", "Carte", 3, Decimal("34.00")),
        ("store", "Valbri", 3, Decimal("34.00")),
    ]


def test_calls_total_by_subscriber(spark):
    parsed = ops.parse_calls(lines(spark, CALLS))
    assert parsed.where("NOT accepted").count() == 6
    assert rows(ops.call_totals(parsed.where("accepted"))) == [("ABO1", 1, 1, 59999999), ("abo1", 3, 2, 374)]


def test_all_lines_are_stored_rejected_ones_apart(spark, small_dir, scratch):
    for report, table in ((plans.purchase_report, "purchase_lines"), (plans.call_report, "call_lines")):
        store = f"{scratch}/{table}"
        assert report(spark, small_dir, store).count() > 0
        assert rows(spark.read.parquet(store).select("value")) == rows(spark.read.parquet(f"{small_dir}/{table}.parquet"))
        assert spark.read.parquet(f"{store}/accepted=false").count() > 0


def test_empty_tables_give_empty_reports(spark, scratch):
    for report, table in ((plans.purchase_report, "purchase_lines"), (plans.call_report, "call_lines")):
        lines(spark, []).write.parquet(f"{scratch}/{table}.parquet")
        assert report(spark, scratch).count() == 0
