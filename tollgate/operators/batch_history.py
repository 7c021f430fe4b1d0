"""What each batch changed in the published history of the users it touched.

The functions take published rows with the ``batch`` that added them: 1, 2, ... in the
order of the runs, and 0 for rows from before.  Everything is answered for all batches at
once, from counts per user and batch, never by following the batches one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.schemas import TOTAL_TYPE

USER_BATCH = ["user_id", "batch"]


def _dated() -> list:
    """A row's day in the order of the history: undated rows come first.  Never null."""
    return [F.col("transaction_date").isNotNull().alias("dated"),
            F.coalesce("transaction_date", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("day")]


def _earlier_batches():
    return Window.partitionBy("user_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)


def compact_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with each ``transaction_id`` as the bytes that its hex digits stand for: the same order in half the space.

    If any id is something else than lower-case hex digits in pairs, all stay as they are.
    """
    is_hex = F.regexp_like("transaction_id", F.lit(r"^([0-9a-f]{2})*\z"))
    if rows.filter(~is_hex).isEmpty():
        return rows.withColumn("transaction_id", F.unhex("transaction_id"))
    return rows


def rows_pushed_back(rows: DataFrame, firsts: DataFrame, batches: int) -> DataFrame:
    """Per user and batch, how many older rows come after the batch's ``first`` row in the history: ``shifted``.

    This counts by two orders at once, batch and place in the history.  A batch's
    predecessors are split by the binary digits of its number into blocks, at most one
    per digit, and each block's rows are counted by one running sum over days.  Rows of the first row's
    own day are compared by id.
    """
    counts = rows.groupBy(*USER_BATCH, *_dated()).agg(F.count(F.lit(1)).alias("n"))
    asked = firsts.select(*USER_BATCH, "first.dated", "first.day", F.lit(None).cast("long").alias("n"))
    digits = F.explode(F.sequence(F.lit(0), F.lit(max(batches, 1).bit_length() - 1))).alias("digit")
    is_set = F.expr("(shiftright(batch, digit) & 1) = 1")
    # a block with the digit 0 comes before its twin with the digit 1
    parts = counts.unionByName(asked).select("*", digits).filter(is_set == F.col("n").isNull()).withColumn("twins", F.expr("shiftright(batch, digit + 1)"))
    later = Window.partitionBy("user_id", "digit", "twins").orderBy(
        F.desc("dated"), F.desc("day"), F.col("n").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    later_days = parts.withColumn("later", F.coalesce(F.sum("n").over(later), F.lit(0))).filter("n is null").select(*USER_BATCH, "later")

    first = firsts.select("user_id", F.col("batch").alias("asking"), F.col("first.id").alias("first_id"), "first.dated", "first.day")
    same_day = rows.select(*USER_BATCH, *_dated(), "transaction_id").join(first, ["user_id", "dated", "day"]).filter(
        "batch < asking and transaction_id > first_id").select("user_id", F.col("asking").alias("batch"), F.lit(1).cast("long").alias("later"))
    return later_days.unionByName(same_day).groupBy(*USER_BATCH).agg(F.sum("later").alias("shifted"))


def user_changes(rows: DataFrame, batches: int) -> DataFrame:
    """Per user and batch that added rows of the user: ``new_rows, old_rows, late_rows, shifted, new_mean``.

    ``late_rows`` are new rows placed before an older row of the user, ``shifted`` the older
    rows placed after a new one, and ``new_mean`` says whether the user's exact mean amount changed.
    """
    rows = compact_ids(rows)  # ids are only compared here
    place = F.struct(*_dated(), F.col("transaction_id").alias("id"))
    cells = rows.groupBy(*USER_BATCH).agg(
        F.count(F.lit(1)).alias("new_rows"), F.count("amount").alias("_n"), (F.coalesce(F.sum("amount"), F.lit(0)) * 100).cast("decimal(20,0)").alias("_sum"),
        F.min(place).alias("first"), F.max(place).alias("_last"))
    before = lambda total: total.over(_earlier_batches())
    seen = cells.withColumns({
        "old_rows": F.coalesce(before(F.sum("new_rows")), F.lit(0)), "_old_n": F.coalesce(before(F.sum("_n")), F.lit(0)),
        "_old_sum": F.coalesce(before(F.sum("_sum")), F.lit(0)), "old_last": before(F.max("_last"))}).filter("batch > 0")
    # the mean changes unless the new rows have the old mean themselves; whole cents keep that exact
    scaled = lambda total, count: F.col(total).cast("decimal(20,0)") * F.col(count).cast("decimal(17,0)")
    new_mean = (F.col("_n") > 0) & ((F.col("_old_n") == 0) | (scaled("_sum", "_old_n") != scaled("_old_sum", "_n")))
    late = rows.join(seen.filter("first < old_last").select(*USER_BATCH, "old_last"), USER_BATCH).filter(place < F.col("old_last")).groupBy(
        *USER_BATCH).agg(F.count(F.lit(1)).alias("late_rows"))
    shifted = rows_pushed_back(rows, seen.filter("first < old_last").select(*USER_BATCH, "first"), batches)
    none = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return seen.join(late, USER_BATCH, "left").join(shifted, USER_BATCH, "left").select(
        *USER_BATCH, "new_rows", "old_rows", none("late_rows"), none("shifted"), new_mean.alias("new_mean"))


def _first_seen(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Per user and batch, how many values of ``column`` no earlier batch had."""
    return rows.filter(F.col(column).isNotNull()).groupBy("user_id", column).agg(F.min("batch").alias("batch")).groupBy(
        *USER_BATCH).agg(F.count(F.lit(1)).alias(name))


def user_versions(standardized: DataFrame) -> DataFrame:
    """Every state of the user dimension: one row per user and batch that added rows of the user.

    Each state adds the batch's own counts to those of the user's earlier batches.  A value
    counts as distinct in the batch that brought it first.  ``next_batch`` ends a state.
    """
    cells = standardized.groupBy(*USER_BATCH).agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("n_amount"), F.sum("amount").alias("total"),
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    for column, name in (("product_category", "categories"), ("currency", "currencies")):
        cells = cells.join(_first_seen(standardized, column, name), USER_BATCH, "left")
    so_far = Window.partitionBy("user_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.sum(name).over(so_far)
    distinct = lambda name: F.coalesce(total(name), F.lit(0)).cast("long")
    return cells.select(
        *USER_BATCH, F.lead("batch").over(Window.partitionBy("user_id").orderBy("batch")).alias("next_batch"),
        total("n").cast("long").alias("txn_count"), total("total").cast(TOTAL_TYPE).alias("total_amount"),
        (total("total").cast("double") / F.nullif(total("n_amount"), F.lit(0))).alias("avg_amount"),
        F.min("first").over(so_far).alias("first_transaction_date"), F.max("last").over(so_far).alias("last_transaction_date"),
        distinct("categories").alias("distinct_categories"), distinct("currencies").alias("distinct_currencies"))


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Sales per month, category and currency, with each category's share of its month and currency."""
    groups = fact.groupBy(F.trunc("transaction_day", "month").alias("month"), "product_category", "currency").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("user_id").alias("buyers"), F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"))
    whole = F.sum("total_amount").over(Window.partitionBy("month", "currency"))
    share: Column = F.try_divide(F.col("total_amount").cast("double"), whole.cast("double"))
    return groups.withColumn("share", share)
