"""Which customers will buy again, judged by how others like them did four weeks earlier.

Customers are alike when their last order is about as old and they bought in about as
many of the last thirteen four-week periods.  Each such cell's rate of buyers leans on
the rate of its recency, and that on the rate of all customers, the more so the less the
cells differ beyond chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize
from lakeshore.sources.store import flat_schema, local_rows

WINDOW_DAYS = 28
PERIODS = 13
GUEST = "9000001"
#: Cells are powers of two: of periods since the last order, and of active periods.
RECENCIES, FREQUENCIES = 7, 5


def repurchase_propensity(fact: DataFrame) -> DataFrame:
    """``customer_id``, ``buy_probability`` and ``bought`` for every customer with an order
    before the last WINDOW_DAYS days of orders.  The guest account and sales dated 1970,
    which are misread dates, are left out."""
    orders = fact.where((F.col("customer_id") != GUEST) & (F.year("order_timestamp") != 1970)).select(
        "customer_id", F.unix_date(F.to_date("order_timestamp")).alias("day"))
    newest = orders.agg(F.max("day")).first()[0] or 0
    start = newest - WINDOW_DAYS + 1
    customers = materialize(orders.groupBy("customer_id").agg(
        *seen_from(start, ""), *seen_from(start - WINDOW_DAYS, "earlier_")), "repurchase-customers")

    def cells(prefix: str) -> DataFrame:
        return customers.where(F.col(f"{prefix}recency").isNotNull()).groupBy(
            F.col(f"{prefix}recency").alias("recency"), F.col(f"{prefix}frequency").alias("frequency")
        ).agg(F.count(F.lit(1)).alias("n"), F.count_if(f"{prefix}bought").alias("bought"))

    known = customers.where("recency IS NOT NULL")
    share = known.agg(F.avg(F.col("earlier_bought").cast("double"))).first()[0] or 0.0
    # At most RECENCIES * FREQUENCIES rows, whatever the number of customers.
    rates = local_rows(customers.sparkSession, cell_rates(
        {(r.recency, r.frequency): (r.n, r.bought) for r in cells("earlier_").collect()}, share),
        flat_schema("recency int, frequency int, buy_probability double"))
    return known.join(F.broadcast(rates), ["recency", "frequency"]).select(
        "customer_id", "buy_probability", "bought")


def seen_from(start: int, prefix: str) -> list[Column]:
    """A customer's cell by the orders before day ``start``, and whether they ordered in
    the window that it opens."""
    day = F.col("day")
    period = F.floor((F.lit(start - 1) - day) / WINDOW_DAYS).cast("int")
    past = day < start
    bit = F.call_function("shiftleft", F.lit(1), period)
    active = F.bit_count(F.bit_or(F.when(past & (period < PERIODS), bit).otherwise(0)))

    def power(n: Column, most: int) -> Column:
        return F.least(F.floor(F.log2(n + 1)), F.lit(most - 1)).cast("int")

    return [F.when(F.max(past), power(F.min(F.when(past, period)), RECENCIES))
            .alias(f"{prefix}recency"),
            power(active, FREQUENCIES).alias(f"{prefix}frequency"),
            F.max((day >= start) & (day < start + WINDOW_DAYS)).alias(f"{prefix}bought")]


def cell_rates(cells: dict[tuple[int, int], tuple[int, int]], share: float) -> list[tuple]:
    """The rate of every cell, also of those without customers."""
    by_recency = {r: tuple(map(sum, zip((0, 0), *[c for (of, _), c in cells.items() if of == r],
                                        strict=True))) for r in range(RECENCIES)}
    recency_rates = leaning_rates(by_recency, dict.fromkeys(by_recency, share))
    every = {(r, f): cells.get((r, f), (0, 0)) for r in range(RECENCIES) for f in range(FREQUENCIES)}
    rates = leaning_rates(every, {(r, f): recency_rates[r] for r, f in every})
    return [(r, f, rate) for (r, f), rate in rates.items()]


def leaning_rates(groups: dict, above: dict) -> dict:
    """Each group's share of buyers, leaning on the rate ``above`` it by as many customers
    as the variance within groups exceeds that between them (method of moments)."""
    total = sum(n for n, _ in groups.values())
    used = {g: (n, b / n) for g, (n, b) in groups.items() if n}
    within = sum(n * rate * (1 - rate) for n, rate in used.values()) / max(total - len(used), 1)
    spread = sum(n * (rate - above[g]) ** 2 for g, (n, rate) in used.items())
    between = (spread - len(used) * within) / max(total, 1)
    lean = min(max(within / between, 1.0), 1e6) if between > 0 else 1e6
    return {g: (b + lean * above[g]) / (n + lean) for g, (n, b) in groups.items()}
