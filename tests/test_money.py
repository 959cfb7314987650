"""Share rounding and the allocated percent against exact Python decimal
arithmetic, over many generated rows (negative, zero and tie values too)."""

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from apportion.functions import allocation_percent, share_amount

CENT = Decimal("0.01")


def _amounts(rng, n):
    fixed = ["0.00", "0.01", "-0.01", "1.005", "2.01", "100.01", "9999999999.99", "-9999999999.99", "0.10"]
    values = [Decimal(v).quantize(CENT) for v in fixed]
    while len(values) < n:
        cents = rng.choice([rng.randint(-10**4, 10**4), rng.randint(-10**12, 10**12)])
        values.append(Decimal(cents) / 100)
    return values


def test_share_matches_half_up_rounding(spark):
    rng = random.Random(7)
    amounts = _amounts(rng, 3000)
    percents = [Decimal(rng.randint(0, 10050)) / 100 for _ in amounts]
    percents[:4] = [Decimal("50.00"), Decimal("33.33"), Decimal("100.00"), Decimal("0.00")]
    frame = spark.createDataFrame(list(zip(amounts, percents)), "amount decimal(12,2), percent decimal(5,2)")
    rows = frame.select("amount", "percent", share_amount(F.col("amount"), F.col("percent")).alias("share")).collect()
    for row in rows:
        exact = (row.amount * row.percent / 100).quantize(CENT, rounding=ROUND_HALF_UP)
        if abs(exact) < Decimal("1e10"):
            assert row.share == exact, (row.amount, row.percent)


def _exact_percent(total: Decimal, amount: Decimal) -> Decimal:
    if amount == 0:
        return Decimal("0.00")
    ratio = Fraction(total) / Fraction(amount) * 10000
    magnitude = (abs(ratio) * 2 + 1) // 2
    sign = -1 if ratio < 0 else 1
    return Decimal(sign * int(magnitude)) / 100


def test_percent_is_exact_and_rounded_once(spark):
    rng = random.Random(11)
    amounts = _amounts(rng, 3000)
    totals = [Decimal(rng.randint(-10**13, 10**13)) / 100 for _ in amounts]
    totals[:3] = [Decimal("499999.99"), Decimal("0.00"), Decimal("0.01")]
    amounts[:3] = [Decimal("9999999800.01"), Decimal("0.00"), Decimal("0.03")]
    frame = spark.createDataFrame(list(zip(totals, amounts)), "total decimal(22,2), amount decimal(12,2)")
    rows = frame.select(
        "total", "amount", allocation_percent(F.col("total"), F.col("amount")).alias("percent")
    ).collect()
    for row in rows:
        assert row.percent == _exact_percent(row.total, row.amount), (row.total, row.amount)


def test_percent_of_extreme_ratios_is_exact(spark):
    row = [(Decimal("10000000000000.00"), Decimal("0.01"))]
    frame = spark.createDataFrame(row, "total decimal(22,2), amount decimal(12,2)")
    percent = frame.select(allocation_percent(F.col("total"), F.col("amount")).alias("p")).first().p
    assert percent == Decimal("100000000000000000.00")
