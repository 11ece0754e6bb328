"""The order table as it can be trusted, and as it was known at each month's close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.columns import export_date, price_times_grams, round_half_up, safe_ratio
from aurum.operators.dedup import TRADE_COLUMNS, TRADE_VALUE_ORDER, latest_trades
from aurum.operators.joins import join_users
from aurum.operators.rollups import known_users

TOLERANCE_PCT = 1
LOST_SEPARATOR = 1_000  # an amount with its thousands comma read as the decimal point
CURATED_COLUMNS = [*TRADE_COLUMNS, "repaired", "reasons"]


def curated_trades(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """One repaired row per order, with the ``reasons`` why it can't be trusted (none for trusted orders).

    Starts from the latest copy of each order. If one of value, price and grams
    is 0, a failed parse, it is worked out from the other two. A value 1,000
    times too small for its price and grams is multiplied. The reasons, in this
    order, are ``no_time``, ``no_user``, ``no_account`` (also given where the user
    is missing) and ``bad_value``: a number that isn't positive, or a value more
    than 1 % away from price times grams.
    """
    amount, price, grams = F.col("amount"), F.col("unit_price"), F.col("quantity")

    def value():
        return price_times_grams().try_cast("decimal(30,6)")

    def close(a, b, of):
        return F.abs(a - b) * 100 <= of * TOLERANCE_PCT

    def quotient(over):
        return F.round(safe_ratio(amount, over, "decimal(24,6)", "decimal(24,6)"), 4).try_cast("decimal(24,6)")

    one_lost = sum(((c == 0).cast("int") for c in (amount, price, grams)), F.lit(0)) == 1
    shrunk = (F.least(amount, price, grams) > 0) & close(amount * LOST_SEPARATOR, value(), value())
    fixed_amount = F.when(one_lost & (amount == 0), value()).when(shrunk, amount * LOST_SEPARATOR).otherwise(amount)
    fixed = {
        "amount": fixed_amount.try_cast("decimal(24,6)"),
        "unit_price": F.when(one_lost & (price == 0), quotient(grams)).otherwise(price),
        "quantity": F.when(one_lost & (grams == 0), quotient(price)).otherwise(grams),
    }
    same = F.struct(*fixed).eqNullSafe(F.struct(*[new.alias(name) for name, new in fixed.items()]))
    orders = latest_trades(trades).withColumns({**fixed, "repaired": ~same})

    # Few users order without an account. A list of them is far shorter than one of all accounts, and mostly
    # short enough for each task to hold, so the orders needn't be shuffled and sorted again by user.
    traders = known_users(trades).select("user_id").distinct()
    strangers = traders.join(accounts, "user_id", "left_anti").withColumn("stranger", F.lit(True))
    good = (F.least(amount, price, grams) > 0) & close(amount, value(), F.greatest(amount, value()))
    complete = F.array_size(F.array_compact(F.array(amount, price, grams))) == 3
    checks = {
        "no_time": F.col("ordered_at").isNull(),
        "no_user": F.col("user_id").isNull(),
        "no_account": F.col("user_id").isNull() | F.col("stranger").isNotNull(),
        "bad_value": ~F.coalesce(good & complete, F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(failed, name) for name, failed in checks.items()]))
    return join_users(orders, strangers, "left").withColumn("reasons", reasons).select(*CURATED_COLUMNS)


def store_curated_trades(trades: DataFrame, accounts: DataFrame, path: str) -> DataFrame:
    """Write trusted orders to ``path/table=trusted`` and all others to ``path/table=quarantine``; return both.

    One job writes the two tables, and replaces earlier ones.
    """
    table = F.when(F.size("reasons") == 0, "trusted").otherwise("quarantine").alias("table")
    rows = curated_trades(trades, accounts).select("*", table)
    rows.write.mode("overwrite").partitionBy("table").parquet(path)
    return trades.sparkSession.read.schema(rows.schema).parquet(path).select(*CURATED_COLUMNS)


CLOSING_DAY = 7


def monthly_close_restatements(trades: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Orders and value of each month as known at its close and now, with what changed since.

    A month closes on day ``closing_day`` of the next one, with the export files
    dated up to then. Rows of undated files are known only now. An order counts
    in the month that its latest known copy gives; a later file may move it to
    another month, take its date away or change its amount.

    Copies are first reduced to one for each order and close, so even an order
    exported very often has no more rows than there are months.
    """

    def month_no(date):
        return F.year(date) * 12 + F.month(date) - 1

    dated_file = export_date("source_file")
    known = month_no(dated_file) - (F.day(dated_file) <= closing_day).cast("int")  # the first close that has the file
    never = F.lit(1_000_000)
    copy = F.struct("source_file", *TRADE_VALUE_ORDER)
    copies = trades.groupBy("order_id", F.coalesce(known, never).alias("known")).agg(F.max(copy).alias("copy"))
    arrivals = Window.partitionBy("order_id").orderBy("known")
    states = copies.select(
        "order_id",
        "known",
        F.max("copy").over(arrivals.rowsBetween(Window.unboundedPreceding, 0)).alias("copy"),
        F.lead("known").over(arrivals).alias("next"),
    ).where("copy.ordered_at is not null")
    month = month_no(F.col("copy.ordered_at"))
    at_close = (F.col("known") <= month) & (F.col("next").isNull() | (month < F.col("next")))
    orders = (
        states.select("order_id", month.alias("month"), "copy.amount", at_close.alias("at_close"), F.isnull("next").alias("now"))
        .where("at_close or now")
        .groupBy("order_id", "month")
        .agg(
            F.max(F.when(F.col("at_close"), F.col("amount"))).alias("closed"),
            F.max(F.when(F.col("now"), F.col("amount"))).alias("current"),
        )
    )
    closed, current = F.col("closed"), F.col("current")
    months = orders.groupBy("month").agg(
        F.count("closed").alias("close_orders"),
        F.count("current").alias("current_orders"),
        F.count_if(closed.isNull()).alias("added_orders"),
        F.count_if(current.isNull()).alias("removed_orders"),
        F.count_if(closed != current).alias("changed_orders"),
        F.coalesce(F.sum("closed"), F.lit(0)).alias("closed"),
        F.coalesce(F.sum("current"), F.lit(0)).alias("current"),
    )
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return months.select(
        label.alias("month"),
        "close_orders",
        "current_orders",
        "added_orders",
        "removed_orders",
        "changed_orders",
        round_half_up("closed", 2).alias("close_revenue"),
        round_half_up("current", 2).alias("current_revenue"),
        round_half_up(safe_ratio((current - closed) * 100, closed), 2).alias("restated_pct"),
    ).orderBy("month")
