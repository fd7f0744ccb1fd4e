"""Conforming uploaded exports to the canonical order-line schema.

Each export's header is matched once against a vocabulary of known header
names, giving the position of the source column for every canonical field.
The records then take their canonical cells by position, so conforming is a
projection on the records: no join and no shuffle.

Matching modes:

- ``strict`` (default): a field first takes a header equal to one of its
  aliases after normalising case, spaces, underscores and Arabic letter forms
  (when two fields claim one header the later field keeps it); fields still
  unmatched then take the first unclaimed header that contains an alias as a
  whole word. ``UnitPrice`` stays the unit price and ``Country`` never
  becomes a quantity.
- ``loose``: the lenient substring rules of older shop tools: an exact match,
  else the first alias that is a substring of a header.
- ``either``: looser still, for merging: per alias, an exact match or
  containment in either direction. In both the later field wins a header
  claimed twice.

Missing measures are derived per file from the fields that file has:
quantity defaults to 1, total_price comes from unit price and quantity (or
profit plus cost), unit_cost is estimated as 60% of the unit price (or backed
out of profit).
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from bazaar.functions.dates import ascii_digits, parse_order_date
from bazaar.operators.vocabulary import (
    CANONICAL_NAMES,
    MERGED_ONLY,
    MISSING_TOKENS,
    PERSIAN_STATUS_WORDS,
    Vocabulary,
    complete,
)
from bazaar.sources.exports import read_headers, read_records

COST_SHARE_OF_PRICE = 0.60

_SEPARATORS = re.compile(r"[\s_\-./]+")
_ARABIC_FORMS = str.maketrans({"\u064a": "\u06cc", "\u0643": "\u06a9", "\ufeff": None})


def normalize_header(name: str) -> str:
    """Lower case, Persian letter forms, and one space for any run of separators."""
    return _SEPARATORS.sub(" ", name.translate(_ARABIC_FORMS).strip().lower()).strip()


def _aliases(aliases: list[str]) -> list[str]:
    seen: list[str] = []
    for alias in aliases:
        norm = normalize_header(alias)
        if norm and norm not in seen:
            seen.append(norm)
    return seen


def _match_strict(headers: list[str], vocabulary: Vocabulary) -> list[tuple[int | None, str | None]]:
    norm = [normalize_header(h) for h in headers]
    fields = [_aliases(aliases) for _, aliases in vocabulary]
    chosen: list[tuple[int | None, str | None]] = [(None, None)] * len(vocabulary)
    owner: dict[int, int] = {}
    for f, aliases in enumerate(fields):
        for alias in aliases:
            if alias in norm:
                pos = norm.index(alias)
                if pos in owner:
                    chosen[owner[pos]] = (None, None)
                owner[pos] = f
                chosen[f] = (pos, "exact")
                break
    for f, aliases in enumerate(fields):
        if chosen[f][0] is not None:
            continue
        padded = [f" {h} " for h in norm]
        for alias in aliases:
            hit = next(
                (i for i, h in enumerate(padded) if i not in owner and f" {alias} " in h),
                None,
            )
            if hit is not None:
                owner[hit] = f
                chosen[f] = (hit, "word")
                break
    return chosen


def _match_loose(headers: list[str], vocabulary: Vocabulary, both_ways: bool) -> list[tuple[int | None, str | None]]:
    lowered = [h.strip().lower() for h in headers]
    chosen: list[tuple[int | None, str | None]] = []
    for _, aliases in vocabulary:
        hit = None
        if both_ways:
            for alias in (a.strip().lower() for a in aliases):
                if alias in lowered:
                    hit = (lowered.index(alias), "exact")
                    break
                loose = next((i for i, h in enumerate(lowered) if alias in h or h in alias), None)
                if loose is not None:
                    hit = (loose, "contains")
                    break
        else:
            for alias in (a.lower() for a in aliases):
                if alias in lowered:
                    hit = (lowered.index(alias), "exact")
                    break
            if hit is None:
                for alias in (a.lower() for a in aliases):
                    loose = next((i for i, h in enumerate(lowered) if alias in h), None)
                    if loose is not None:
                        hit = (loose, "contains")
                        break
        chosen.append(hit or (None, None))
    claimed: dict[int, int] = {}
    for f, (pos, _) in enumerate(chosen):
        if pos is not None:
            if pos in claimed:
                chosen[claimed[pos]] = (None, None)
            claimed[pos] = f
    return chosen


def match_headers(headers: list[str], vocabulary: Vocabulary, mode: str = "strict") -> list[tuple[int | None, str | None]]:
    """For each vocabulary field, the 0-based header position it takes and how it matched."""
    if mode == "strict":
        return _match_strict(headers, vocabulary)
    if mode in ("loose", "either"):
        return _match_loose(headers, vocabulary, both_ways=mode == "either")
    raise ValueError(f"unknown matching mode {mode!r}")


def field_names(vocabulary: Vocabulary) -> list[str]:
    return [name for name, _ in vocabulary]


_FILE = ("file_id", "file_name", "uploaded_at")
_POSITIONS = pa.list_(pa.int32())
_MATCHED = pa.struct({"header": pa.list_(pa.string()), "positions": _POSITIONS, "kinds": pa.list_(pa.string())})
_MATCHED_TYPE = StructType([
    StructField("header", ArrayType(StringType())),
    StructField("positions", ArrayType(IntegerType())),
    StructField("kinds", ArrayType(StringType())),
])


def _matcher(vocabulary: Vocabulary, mode: str) -> Callable[[list[str]], dict]:
    """A function from header cells to the 1-based position and kind of match of every field."""

    def match(header: list[str]) -> dict:
        chosen = match_headers(header, vocabulary, mode)
        return {"header": header, "positions": [None if p is None else p + 1 for p, _ in chosen], "kinds": [k for _, k in chosen]}

    return match


def map_exports(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> DataFrame:
    """Records of readable exports with the matched header position of every field."""
    match = _matcher(vocabulary, mode)
    records = read_records(files, _FILE, lambda header: pa.scalar(match(header)["positions"], _POSITIONS), ArrayType(IntegerType()))
    return records.withColumnRenamed("header", "positions")


def map_headers(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> DataFrame:
    """Readable exports' header cells with the matched position of every field,
    reading only the first record of each file."""
    match = _matcher(vocabulary, mode)
    matched = read_headers(files, _FILE, lambda header: pa.scalar(match(header), _MATCHED), _MATCHED_TYPE)
    return matched.select(*_FILE, "header.*")


def mapping_report(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> DataFrame:
    """Per export and canonical field: the source header matched, its 1-based
    position and the kind of match, or NULLs when none was found."""
    mapped = map_headers(files, vocabulary, mode)
    names = F.array(*[F.lit(n) for n in field_names(vocabulary)])
    rows = mapped.select(
        "file_id",
        "file_name",
        "header",
        F.posexplode(F.arrays_zip(names.alias("field"), F.col("positions").alias("position"),
                                  F.col("kinds").alias("match"))).alias("_i", "_f"),
    )
    return rows.select(
        "file_id",
        F.col("file_name").alias("source_file"),
        (F.col("_i") + 1).cast("int").alias("field_no"),
        F.col("_f.field").alias("field"),
        F.col("_f.position").alias("position"),
        F.when(F.col("_f.position").isNotNull(), F.try_element_at("header", F.col("_f.position"))).alias("header"),
        F.coalesce(F.col("_f.match"), F.lit("not found")).alias("match"),
    )


def _cell(position: Column) -> Column:
    value = F.when(position.isNotNull(), F.try_element_at(F.col("cells"), position))
    return F.when(~F.lower(F.trim(value)).isin(*MISSING_TOKENS), value)


def conform_exports(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> DataFrame:
    """One row per data record with a text column per canonical field.

    Columns: file_id, source_file, uploaded_at, record_no, the canonical
    fields in vocabulary order (NULL where the export has no such column or
    the cell is a missing-value token), and ``fields_found``, the fields the
    export's header provides. Exports whose header matches no field are left out.
    """
    names = field_names(vocabulary)
    position = [F.col("positions")[i] for i in range(len(names))]
    found = F.array_compact(F.array(*[F.when(p.isNotNull(), name) for p, name in zip(position, names)]))
    records = map_exports(files, vocabulary, mode).where(F.exists("positions", lambda p: p.isNotNull()))
    return records.select(
        "file_id",
        F.col("file_name").alias("source_file"),
        "uploaded_at",
        "record_no",
        *[_cell(p).alias(name) for p, name in zip(position, names)],
        found.alias("fields_found"),
    )


def conform_orders(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> DataFrame:
    """Exports renamed to the canonical order fields, as text."""
    return conform_exports(files, complete(vocabulary), mode)


def conform_for_merge(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> DataFrame:
    """Exports renamed to the canonical fields and those that only merged tables have, as text."""
    return conform_exports(files, complete(vocabulary, MERGED_ONLY), mode)


# --- typing and derivations ------------------------------------------------------


def parse_number(text: str | Column, kind: str = "decimal(24,4)") -> Column:
    """Numeric value of a cell: Persian digits, thousands separators and spaces allowed.

    A comma separates thousands unless one or two digits end the number after
    it: ``12,50`` and ``1.234,50`` have decimals, ``12,500`` has none.
    """
    clean = F.regexp_replace(ascii_digits(text), r"\s", "")
    with_decimals = clean.rlike(r"^[+-]?(\d+|\d{1,3}(\.\d{3})+),\d{1,2}$")
    clean = F.when(with_decimals, F.translate(clean, ",.", "٫")).otherwise(F.translate(clean, ",٬", ""))
    clean = F.regexp_replace(clean, "٫", ".")
    return clean.try_cast(kind)


def parse_money(text: str | Column) -> Column:
    """Rial amount of a cell, rounded to a whole number."""
    return F.round(parse_number(text)).try_cast("long")


def normalize_status(status: str | Column) -> Column:
    """Persian status words to their English status; other text lower-cased and trimmed."""
    s = F.col(status) if isinstance(status, str) else status
    trimmed = F.trim(s)
    mapped = F.lit(None).cast("string")
    for word, canonical in reversed(list(PERSIAN_STATUS_WORDS.items())):
        mapped = F.when(trimmed == word, F.lit(canonical)).otherwise(mapped)
    return F.coalesce(mapped, F.lower(trimmed))


def has_field(present: Column | bool) -> Column:
    return present if isinstance(present, Column) else F.lit(present)


def total_price_rule(
    total: Column, unit_price: Column, quantity: Column, profit: Column, unit_cost: Column,
    has_total, has_unit_price, has_quantity, has_profit, has_unit_cost,
) -> Column:
    """First available of: the total itself; unit_price x quantity; unit_price;
    profit + unit_cost x quantity (profit + unit_cost without quantity)."""
    return (
        F.when(has_field(has_total), total)
        .when(has_field(has_unit_price) & has_field(has_quantity), F.try_multiply(unit_price, quantity))
        .when(has_field(has_unit_price), unit_price)
        .when(has_field(has_profit) & has_field(has_unit_cost) & has_field(has_quantity), F.try_add(profit, F.try_multiply(unit_cost, quantity)))
        .when(has_field(has_profit) & has_field(has_unit_cost), F.try_add(profit, unit_cost))
    )


def unit_cost_rule(
    cost: Column, unit_price: Column, total: Column, profit: Column, quantity: Column,
    has_cost, has_unit_price, has_total, has_profit, has_quantity,
) -> Column:
    """First available of: the cost itself; 60% of the unit price;
    (total_price - profit) / quantity."""
    return (
        F.when(has_field(has_cost), cost.cast("double"))
        .when(has_field(has_unit_price), unit_price * F.lit(COST_SHARE_OF_PRICE))
        .when(
            has_field(has_total) & has_field(has_profit) & has_field(has_quantity),
            F.try_divide(F.try_subtract(total, profit).cast("double"), quantity.cast("double")),
        )
    )


def derive_total_price(df: DataFrame) -> DataFrame:
    """Add total_price when the table lacks it, by the first rule its columns allow."""
    if "total_price" in df.columns:
        return df
    cols = set(df.columns)

    def c(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None)

    rule = total_price_rule(
        F.lit(None), c("unit_price"), c("quantity"), c("profit"), c("unit_cost"),
        False, "unit_price" in cols, "quantity" in cols, "profit" in cols, "unit_cost" in cols,
    )
    if not ({"unit_price"} <= cols or {"profit", "unit_cost"} <= cols):
        return df
    return df.withColumn("total_price", rule.cast("long"))


def derive_unit_cost(df: DataFrame) -> DataFrame:
    """Add unit_cost (a double) when the table lacks it: 60% of the unit price,
    else (total_price - profit) / quantity."""
    if "unit_cost" in df.columns:
        return df
    cols = set(df.columns)
    if not ({"unit_price"} <= cols or {"total_price", "profit", "quantity"} <= cols):
        return df

    def c(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None)

    rule = unit_cost_rule(
        F.lit(None), c("unit_price"), c("total_price"), c("profit"), c("quantity"),
        False, "unit_price" in cols, "total_price" in cols, "profit" in cols, "quantity" in cols,
    )
    return df.withColumn("unit_cost", rule)


def default_quantity(df: DataFrame) -> DataFrame:
    """Give every line a quantity of 1 when the table has no quantity column."""
    if "quantity" in df.columns:
        return df
    return df.withColumn("quantity", F.lit(1).cast("long"))


# --- ingest -----------------------------------------------------------------------

INGEST_COLUMNS = [
    "file_id", "source_file", "uploaded_at", "record_no", "order_id", "order_date", "customer_phone",
    "product_name", "category", "quantity", "unit_price", "unit_cost", "total_price", "profit",
    "discount_pct", "utm_campaign", "utm_source", "order_status", "date_text",
]


def type_order_fields(
    conformed: DataFrame, status_fill: str | None = None, discount_scale: float = 1.0, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed canonical order lines from conformed text records.

    Dates are read per row as Persian or Gregorian text; money becomes whole
    Rials; quantity defaults to 1 for exports without one, then total_price
    and unit_cost are derived per export from the fields it provides. Status
    words are mapped to the English statuses. ``discount_scale`` divides the
    discount (100 for exports that write whole percents). ``status_fill`` is
    used for exports with no status column. Columns named in ``keep`` stay as they are.
    """
    found = F.col("fields_found")

    def has(name: str) -> Column:
        return F.array_contains(found, name)

    qty_text = parse_number("quantity")
    quantity = F.when(has("quantity"), F.round(qty_text).try_cast("long")).otherwise(F.lit(1).cast("long"))
    unit_price = parse_money("unit_price")
    profit = parse_money("profit")
    cost_text = parse_number("unit_cost").cast("double")
    total = total_price_rule(
        parse_money("total_price"), unit_price, quantity, profit, F.round(cost_text).try_cast("long"),
        has("total_price"), has("unit_price"), F.lit(True), has("profit"), has("unit_cost"),
    ).cast("long")
    status = F.when(has("order_status"), normalize_status("order_status")).otherwise(F.lit(status_fill))
    typed = conformed.select(
        "file_id",
        "source_file",
        "uploaded_at",
        "record_no",
        F.trim(F.col("order_id")).alias("order_id"),
        parse_order_date(F.col("order_date")).alias("order_date"),
        F.col("customer_phone"),
        F.col("product_name"),
        F.col("category"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        total.alias("total_price"),
        profit.alias("profit"),
        cost_text.alias("_cost"),
        (parse_number("discount_pct").cast("double") / F.lit(discount_scale)).alias("discount_pct"),
        F.trim("campaign").alias("utm_campaign"),
        F.trim("utm_source").alias("utm_source"),
        status.alias("order_status"),
        F.col("order_date").alias("date_text"),
        found.alias("fields_found"),
        *keep,
    )
    unit_cost = unit_cost_rule(
        F.col("_cost"), F.col("unit_price"), F.col("total_price"), F.col("profit"), F.col("quantity"),
        has("unit_cost"), has("unit_price"), F.lit(True), has("profit"), F.lit(True),
    )
    return typed.withColumn("unit_cost", unit_cost).select(*INGEST_COLUMNS, *keep)


def ingest_export_files(
    files: DataFrame,
    vocabulary: Vocabulary = CANONICAL_NAMES,
    mode: str = "strict",
    status_fill: str | None = None,
    discount_scale: float = 1.0,
) -> DataFrame:
    """Every uploaded export as canonical, typed order lines (one row per record)."""
    return type_order_fields(conform_orders(files, vocabulary, mode), status_fill, discount_scale)
