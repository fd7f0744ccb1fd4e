"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The one status text that counts as a completed sale. Case and spaces matter.
COMPLETED = "completed"
CANCELLED = "cancelled"
REFUNDED = "refunded"
PENDING = "pending"


def col(name_or_col: str | Column) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def is_completed(status: str | Column = "order_status") -> Column:
    """True for lines whose status is exactly 'completed'; NULL for a NULL status.

    A plain equality, so that ``where(is_completed())`` reaches the Parquet
    scan as a pushed filter; ``where`` and ``when`` treat NULL as false.
    """
    return col(status) == F.lit(COMPLETED)


def fill_missing_columns(order_lines: DataFrame) -> DataFrame:
    """Order lines with stand-ins for the optional columns that they lack.

    Without a status every line counts as completed, without cost or quantity
    the revenue is the profit, and without customers or categories there are
    none. Lines that have all columns are returned as they are.
    """
    missing = {"order_status", "unit_cost", "quantity", "customer_phone", "category"} - set(order_lines.columns)
    stand_ins = {c: F.lit(None).cast("string") for c in missing & {"customer_phone", "category"}}
    if "order_status" in missing:
        stand_ins["order_status"] = F.lit(COMPLETED)
    if missing & {"unit_cost", "quantity"}:
        stand_ins["unit_cost"] = F.lit(0).cast("long")
    if "quantity" in missing:
        stand_ins["quantity"] = F.lit(0).cast("long")
    return order_lines.withColumns(stand_ins) if stand_ins else order_lines


def line_profit(
    total_price: str | Column = "total_price",
    unit_cost: str | Column = "unit_cost",
    quantity: str | Column = "quantity",
) -> Column:
    """Revenue minus cost of goods; NULL when any factor is NULL."""
    return col(total_price) - col(unit_cost) * col(quantity)


def round_ratio(numerator: str | Column, denominator: str | Column, digits: int = 0, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero, as a double.

    The quotient is taken in decimal arithmetic so that the rounding applies to
    the exact ratio rather than to a binary approximation of it. NULL when the
    denominator is zero or NULL.
    """
    num = col(numerator).cast("decimal(20,0)")
    if scale != 1:
        num = num * F.lit(scale).cast("decimal(6,0)")
    den = col(denominator).cast("decimal(20,0)")
    quotient = F.when(den != 0, num / den)
    return F.round(quotient, digits).cast("double")


def discount_band(discount: str | Column = "discount_pct") -> Column:
    """Discount band of a line: exact 0, then at most 10, 20, 30 percent, else 30%+.

    NULL and whole-percent values such as 15 fall in '30%+', negatives in '1-10%'.
    """
    d = col(discount)
    return (
        F.when(d == 0, "No Discount")
        .when(d <= 0.10, "1-10%")
        .when(d <= 0.20, "11-20%")
        .when(d <= 0.30, "21-30%")
        .otherwise("30%+")
    )


def week_start(day: str | Column = "order_date") -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(col(day), "week")


# --- Persian (Solar Hijri) calendar arithmetic -------------------------------
#
# Days since 1970-01-01 of Persian y/m/d are
#   365(y-1) + floor((8y+21)/33) + offset(m) + d - 492269,
# with offset(m) = 31(m-1) for m <= 7 and 30(m-1)+6 after. Months 1-6 have 31
# days, 7-11 have 30, and month 12 has 30 days when (25y+11) mod 33 < 8.


def persian_year_start(year: Column) -> Column:
    """Epoch day of 1 Farvardin of ``year``."""
    return F.lit(365) * (year - 1) + F.floor((year * 8 + 21) / 33).cast("int") + 1 - 492269


def persian_epoch_day(year: Column, month: Column, day: Column) -> Column:
    offset = F.when(month <= 7, (month - 1) * 31).otherwise((month - 1) * 30 + 6)
    return persian_year_start(year) - 1 + offset + day


def persian_month_length(year: Column, month: Column) -> Column:
    leap = F.pmod(year * 25 + 11, F.lit(33)) < 8
    return (
        F.when(month <= 6, 31)
        .when(month <= 11, 30)
        .when(leap, 30)
        .otherwise(29)
    )


def persian_parts(day: str | Column) -> Column:
    """Struct ``(year, month, day)`` of the Persian date of a Gregorian ``day``."""
    epoch_day = F.unix_date(col(day))
    guess = F.floor((epoch_day + 492268) / F.lit(365.24219)).cast("int") + 1
    start = persian_year_start(guess)
    year = (
        F.when(epoch_day < start, guess - 1)
        .when(epoch_day >= persian_year_start(guess + 1), guess + 1)
        .otherwise(guess)
    )
    day_of_year = epoch_day - persian_year_start(year)
    month = F.when(day_of_year < 186, F.floor(day_of_year / 31) + 1).otherwise(
        F.floor((day_of_year - 186) / 30) + 7
    ).cast("int")
    dom = F.when(day_of_year < 186, day_of_year - (month - 1) * 31).otherwise(
        day_of_year - 186 - (month - 7) * 30
    ) + 1
    return F.when(
        col(day).isNotNull(),
        F.struct(year.alias("year"), month.alias("month"), dom.cast("int").alias("day")),
    )


def with_persian_month(df: DataFrame, day: str, out: str) -> DataFrame:
    """Add ``out``, the 'YYYY-MM' Persian month of ``day``, in staged projections.

    Each stage references the previous one's columns, so the optimizer keeps
    the stages apart instead of inlining (and repeating) the calendar
    arithmetic, which keeps the generated code small.
    """
    epoch = F.unix_date(F.col(day))
    staged = df.withColumn("_pe", epoch).withColumn(
        "_pg", F.floor((F.col("_pe") + 492268) / F.lit(365.24219)).cast("int") + 1
    )
    staged = staged.withColumn("_ps", persian_year_start(F.col("_pg"))).withColumn(
        "_pn", persian_year_start(F.col("_pg") + 1)
    )
    staged = staged.withColumn(
        "_py",
        F.when(F.col("_pe") < F.col("_ps"), F.col("_pg") - 1)
        .when(F.col("_pe") >= F.col("_pn"), F.col("_pg") + 1)
        .otherwise(F.col("_pg")),
    )
    staged = staged.withColumn("_pd", F.col("_pe") - persian_year_start(F.col("_py")))
    month = F.when(F.col("_pd") < 186, F.floor(F.col("_pd") / 31) + 1).otherwise(
        F.floor((F.col("_pd") - 186) / 30) + 7
    )
    staged = staged.withColumn(
        out, F.when(F.col("_pe").isNotNull(), F.format_string("%04d-%02d", F.col("_py"), month.cast("int")))
    )
    return staged.drop("_pe", "_pg", "_ps", "_pn", "_py", "_pd")
