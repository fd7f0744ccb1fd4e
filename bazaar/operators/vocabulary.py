"""Header vocabularies: the canonical fields and the header names each goes by.

A shop keeps its own list in the ``header_vocabulary`` table: field order is
matching order, name order is match priority. Without a list, exports are read
by the canonical names alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Vocabulary = list[tuple[str, list[str]]]

# Fields of a canonical order line that an export may hold.
ORDER_FIELDS = (
    "order_date", "product_name", "quantity", "unit_price", "total_price", "unit_cost", "customer_phone",
    "order_id", "utm_source", "campaign", "order_status", "category", "profit", "discount_pct",
)
CANONICAL_NAMES: Vocabulary = [(field, [field]) for field in ORDER_FIELDS]

# Merged exports keep these columns too; they have no place in an order line.
MERGED_ONLY: Vocabulary = [("region", ["region", "country"])]

# Order status words of Persian exports and the status each one means.
PERSIAN_STATUS_WORDS = {
    "تکمیل شده": "completed",
    "لغو شده": "cancelled",
    "مرجوعی": "refunded",
    "در انتظار": "pending",
}

# Cell texts that mean "no value".
MISSING_TOKENS = ("", "na", "n/a", "null", "none", "nan", "-")


def read_vocabulary(table: DataFrame) -> Vocabulary:
    """The list kept in a ``header_vocabulary`` table (field, position, aliases).

    The table has a row per field, written by hand, so it fits any driver.
    """
    rows = table.where("field IS NOT NULL").orderBy("position", "field").select("field", "aliases").collect()
    return [(r.field, [name for name in r.aliases or [] if name]) for r in rows]


def with_headers(vocabulary: Vocabulary, headers: Mapping[str, str]) -> Vocabulary:
    """``vocabulary`` with headers picked by hand, given as {field: header name}.

    The field takes that header before any other, and no other field takes it.
    """
    picked = {name.strip().lower() for name in headers.values()}
    unknown = set(headers) - {field for field, _ in vocabulary}
    if unknown:
        raise ValueError(f"no such fields: {sorted(unknown)}")
    rest = [(field, [name for name in names if name.strip().lower() not in picked]) for field, names in vocabulary]
    return [(field, [headers[field], *names] if field in headers else names) for field, names in rest]


def complete(vocabulary: Vocabulary, more: Vocabulary | None = None) -> Vocabulary:
    """``vocabulary`` with the order fields that it lacks, which then match nothing,
    and the fields of ``more``."""
    known = {field for field, _ in vocabulary}
    lacking = [(field, []) for field in ORDER_FIELDS if field not in known]
    return vocabulary + lacking + [entry for entry in more or [] if entry[0] not in known]
