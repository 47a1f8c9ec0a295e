"""Raw lines of separated fields: purchases and calls.

A line becomes one row with its text, whether it is accepted, and its typed fields. Lines
that do not have the expected fields stay in the result, so a job can set them aside.
Equal lines are separate purchases or calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import computed_once, parse_iso_date, trim_controls
from tessera.session import materialize, new_work_path

DIMENSIONS = ["date", "store", "category", "payment"]


def _fields(separator: str) -> Column:
    """The fields of column ``value``, without spaces and controls around them."""
    return F.transform(F.split("value", f"[{separator}]", -1), trim_controls)


def _complete(n: int) -> Column:
    """Whether there are exactly ``n`` fields and none is empty."""
    return (F.size("fields") == n) & ~F.array_contains("fields", "")


def parse_purchases(lines: DataFrame) -> DataFrame:
    """``value, accepted, date, store, category, amount, payment`` for tab-separated lines.

    The order of fields is date, time, store, category, amount, payment. Dates are written yyyy-mm-dd. Amounts
    have up to eight digits and at most two decimals; refunds are negative.
    """
    fields = computed_once(lines, {"fields": _fields(r"\t")}, ["value"])
    date, amount = F.get("fields", F.lit(0)), F.get("fields", F.lit(4))
    accepted = (
        _complete(6)
        & date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & parse_iso_date(date).isNotNull()
        & amount.rlike(r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z")
    )
    return fields.select(
        "value",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        date.alias("date"),
        F.get("fields", F.lit(2)).alias("store"),
        F.get("fields", F.lit(3)).alias("category"),
        amount.try_cast("decimal(10,2)").alias("amount"),
        F.get("fields", F.lit(5)).alias("payment"),
    )


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Purchases and their exact total for each value of each of ``DIMENSIONS``.

    Every task adds up its own rows before the shuffle, so a store with a third of all
    purchases costs one row per task.
    """
    return (
        purchases.unpivot("amount", DIMENSIONS, "dimension", "value")
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("nb_purchases"), F.sum("amount").alias("total"))
    )


def parse_calls(lines: DataFrame) -> DataFrame:
    """``value, accepted, subscriber, number, seconds`` for lines of subscriber, number called and
    duration (minutes:seconds), separated by pipes."""
    fields = computed_once(lines, {"fields": _fields("|")}, ["value"])
    duration = F.get("fields", F.lit(2))
    accepted = _complete(3) & duration.rlike(r"\A[0-9]{1,6}:[0-5][0-9]\z")
    minutes, seconds = (F.split_part(duration, F.lit(":"), F.lit(i)).try_cast("bigint") for i in (1, 2))
    return fields.select(
        "value",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        F.get("fields", F.lit(0)).alias("subscriber"),
        F.get("fields", F.lit(1)).alias("number"),
        (minutes * 60 + seconds).alias("seconds"),
    )


def call_totals(calls: DataFrame) -> DataFrame:
    """Calls, distinct numbers called and talk time of each subscriber.

    Calls are added up per subscriber and number first, which spreads a busy subscriber
    over all tasks and makes the distinct count a plain one.
    """
    pairs = calls.groupBy("subscriber", "number").agg(F.count(F.lit(1)).alias("calls"), F.sum("seconds").alias("seconds"))
    return pairs.groupBy("subscriber").agg(
        F.sum("calls").alias("nb_calls"),
        F.count(F.lit(1)).alias("nb_numbers"),
        F.sum("seconds").alias("total_seconds"),
    )


# Rounds between two stored results. A round multiplies scores by less than the square of the number
# of calls, so they stay within the range of a double.
ROUNDS_AT_ONCE = 4


def call_ranking(calls: DataFrame, rounds: int = 20) -> DataFrame:
    """How central each subscriber and each number is: ``role, name, nb_calls, score``.

    Every subscriber starts with score 1. In each round a number gets the sum of its callers' scores over all calls, then a
    subscriber the sum of the called numbers' scores; in each role the greatest score counts as 1. Dividing by the
    greatest commutes with the sums, so it is done for stored results only.
    """
    spark = calls.sparkSession
    pairs = materialize(calls.groupBy("subscriber", "number").agg(F.count(F.lit(1)).alias("n")), new_work_path(spark, "call-pairs"))

    def passed_on(scores: DataFrame, giver: str, taker: str) -> DataFrame:
        return pairs.join(scores, giver).groupBy(taker).agg(F.sum(F.col("n") * F.col("score")).alias("score"))

    def divided(scores: DataFrame, name: str) -> DataFrame:
        stored = materialize(scores, new_work_path(spark, name))
        greatest = stored.agg(F.max("score")).first()[0]
        return stored.withColumn("score", F.col("score") / F.lit(greatest).cast("double"))

    subscribers = pairs.select("subscriber").distinct().withColumn("score", F.lit(1.0))
    for done in range(1, rounds + 1):
        numbers = passed_on(subscribers, "subscriber", "number")
        if done == rounds:
            numbers = divided(numbers, "number-scores")
        subscribers = passed_on(numbers, "number", "subscriber")
        if done == rounds or done % ROUNDS_AT_ONCE == 0:
            subscribers = divided(subscribers, "subscriber-scores")

    def role(name: str, scores: DataFrame) -> DataFrame:
        totals = pairs.groupBy(name).agg(F.sum("n").alias("nb_calls"))
        return totals.join(scores, name).select(F.lit(name).alias("role"), F.col(name).alias("name"), "nb_calls", "score")

    return role("subscriber", subscribers).unionByName(role("number", numbers))


# DuckDB forms over the tables purchase_lines and call_lines.
_TRIMMED = "list_transform(string_split(value, {cut}), lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"
PURCHASE_REPORT_SQL = f"""
WITH fields AS (SELECT {_TRIMMED.format(cut="chr(9)")} AS f FROM purchase_lines),
accepted AS (
  SELECT f[1] AS date, f[3] AS store, f[4] AS category, f[6] AS payment, CAST(f[5] AS DECIMAL(10,2)) AS amount
  FROM fields
  WHERE len(f) = 6 AND NOT list_contains(f, '') AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_cast(f[1] AS DATE) IS NOT NULL AND regexp_full_match(f[5], '-?[0-9]{{1,8}}([.][0-9]{{1,2}})?')
)
SELECT dimension, value, count(*) AS nb_purchases, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM (UNPIVOT accepted ON date, store, category, payment INTO NAME dimension VALUE value)
GROUP BY ALL
"""
CALL_REPORT_SQL = f"""
WITH fields AS (SELECT {_TRIMMED.format(cut="'|'")} AS f FROM call_lines)
SELECT f[1] AS subscriber, count(*) AS nb_calls, count(DISTINCT f[2]) AS nb_numbers,
       CAST(sum(60 * CAST(string_split(f[3], ':')[1] AS BIGINT) + CAST(string_split(f[3], ':')[2] AS BIGINT)) AS BIGINT)
         AS total_seconds
FROM fields
WHERE len(f) = 3 AND NOT list_contains(f, '') AND regexp_full_match(f[3], '[0-9]{{1,6}}:[0-5][0-9]')
GROUP BY ALL
"""
