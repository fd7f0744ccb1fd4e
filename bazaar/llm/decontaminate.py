"""Find benchmark passages in documents with suffix arrays.

Every block of documents is a shard with a suffix array of its own: the word
positions sorted by the words that follow. Each benchmark suffix is searched
in it by bisection, which gives the range of all places where its first
``window`` words stand. Only positions whose first words start some benchmark
window enter the array, as no other can match.

Windows that follow each other in both texts join up to the longest verbatim
matches, each with its place in the document and in the benchmark item.

Tasks get the benchmark's text and search it in blocks of at most
``BLOCK_BYTES``. One larger than ``STEP_BYTES`` takes further passes over the
documents, each adding to the matches found before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.annotate import annotate
from bazaar.llm.words import ALNUM, U64, Words, window_hashes, words_of
from bazaar.session import table_path

WINDOW = 13
BLOCK_BYTES = 4 << 20
STEP_BYTES = 128 << 20
# Pairs of places that are joined up to matches at once.
PAIRS = 1 << 21
# Hit words as a share of all words from which a document is contaminated: 1 in 20.
SHARE = 20

_FILTER_BITS = 22
_MATCH = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item", pa.string()), ("place", pa.int32())])
_FOUND = "n_words long, hit_words array<int>, matches array<struct<start:int,length:int,item:string,place:int>>"


class Probes(NamedTuple):
    """The distinct windows of a benchmark block, as search keys.

    Window ``w`` stands in items ``rows[first[w]:first[w + 1]]``, at their words ``places``.
    """

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    first: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    gram: int
    starts: np.ndarray


def _keys(hashes: np.ndarray, at: np.ndarray, room: np.ndarray, window: int, fill: int = 0) -> np.ndarray:
    """Big-endian byte strings that order suffixes by their next words."""
    steps = np.arange(window)
    inside = steps < room[:, None]
    index = np.minimum(at[:, None] + steps, max(len(hashes) - 1, 0))
    codes = np.where(inside, hashes[index] | U64(1), U64(fill))
    return np.ascontiguousarray(codes.astype(">u8")).view(f"S{8 * window}").ravel()


def benchmark_probes(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Probes | None:
    """Search keys of ``(item_id, text)`` pairs; None if no item has a word."""
    low, high, length, rows, places, grams = [], [], [], [], [], []
    for block in words_of(pa.array([t for _, t in items], pa.string()), ALNUM):
        count = np.diff(block.bounds)
        size = np.minimum(np.repeat(count, count), window)
        at = np.flatnonzero((block.room() >= size) & (size > 0))
        size = size[at]
        low.append(_keys(block.hashes, at, size, window))
        high.append(_keys(block.hashes, at, size, window, fill=(1 << 64) - 1))
        length.append(size)
        item = block.document_of_word()[at]
        rows.append(item + block.first_row)
        places.append(at - block.bounds[item])
        grams.append((block.hashes, at))
    length = np.concatenate(length) if length else np.zeros(0, int)
    if not len(length):
        return None
    gram = min(4, int(length.min()))
    starts = np.zeros(1 << _FILTER_BITS, dtype=bool)
    for hashes, at in grams:
        starts[window_hashes(hashes, at, gram) >> U64(64 - _FILTER_BITS)] = True
    high, one, same = np.unique(np.concatenate(high), return_index=True, return_inverse=True)
    order = np.argsort(same.ravel(), kind="stable")
    first = np.r_[0, np.cumsum(np.bincount(same.ravel()))]
    return Probes(
        np.concatenate(low)[one], high, length[one], first, np.concatenate(rows)[order], np.concatenate(places)[order], gram, starts
    )


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range ``first[i]:last[i]``, with ``i`` beside them."""
    count = last - first
    which = np.repeat(np.arange(len(first)), count)
    return which, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[which]


def locate(block: Words, probes: Probes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Where benchmark windows stand in a block: word positions and window numbers."""
    at = np.flatnonzero(block.room() >= probes.gram)
    at = at[probes.starts[window_hashes(block.hashes, at, probes.gram) >> U64(64 - _FILTER_BITS)]]
    suffixes = _keys(block.hashes, at, block.room()[at], window)
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    first = np.searchsorted(suffixes, probes.low, side="left")
    last = np.searchsorted(suffixes, probes.high, side="right")
    which, place = _ranges(first, last)
    return at[order[place]], which


def longest_matches(block: Words, probes: Probes, window: int = WINDOW) -> Iterator[np.ndarray]:
    """Rows of (word position, length, item, place in the item), one for each longest match."""
    at, which = locate(block, probes, window)
    order = np.argsort(at, kind="stable")
    at, which = at[order], which[order]
    total = np.cumsum(probes.first[which + 1] - probes.first[which])
    doc = np.searchsorted(block.bounds, at, side="right")
    # Cut between documents, so that no match is cut.
    ends = np.flatnonzero(np.r_[doc[1:] != doc[:-1], True]) + 1 if len(at) else []
    begin, done = 0, 0
    for end in ends:
        if total[end - 1] - done < PAIRS and end < len(at):
            continue
        hit, pair = _ranges(probes.first[which[begin:end]], probes.first[which[begin:end] + 1])
        start, size = at[begin:end][hit], probes.length[which[begin:end][hit]]
        item, place = probes.rows[pair], probes.places[pair]
        order = np.lexsort((start, place - start, item))
        start, size, item, place = start[order], size[order], item[order], place[order]
        new = np.r_[True, (item[1:] != item[:-1]) | (start[1:] != start[:-1] + 1) | (place[1:] != place[:-1] + 1)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(new)] - 1
        yield np.stack([start[first], start[last] + size[last] - start[first], item[first], place[first]])
        begin, done = end, total[end - 1]


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.ListArray:
    """``values``, sorted by their ``owner``, as one list for each of ``rows``."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def _search(blocks: list[list[tuple[str | None, str | None]]], window: int):
    """Search all ``blocks`` of benchmark items; a task keeps the keys of one at a time."""
    ready: dict[int, Probes | None] = {}

    def probes_of(number: int) -> Probes | None:
        if number not in ready:
            ready.clear()
            ready[number] = benchmark_probes(blocks[number], window)
        return ready[number]

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = list(words_of(texts, ALNUM))
        edges = [np.zeros(len(w.starts) + 1, dtype=np.int64) for w in words]
        owners, found, names = [np.zeros(0, np.int64)], [np.zeros((3, 0), np.int64)], []
        for number, items in enumerate(blocks):
            probes = probes_of(number)
            for w, edge in zip(words, edges) if probes else ():
                for start, length, item, place in longest_matches(w, probes, window):
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + length, -1)
                    doc = np.searchsorted(w.bounds, start, side="right") - 1
                    owners.append(doc + w.first_row)
                    found.append(np.stack([start - w.bounds[doc], length, place]))
                    names.append(pa.array([i for i, _ in items], pa.string()).take(pa.array(item)))
        owner, (start, length, place) = np.concatenate(owners), np.concatenate(found, axis=1)
        order = np.lexsort((start, owner))
        name = pa.chunked_array(names, pa.string()).combine_chunks().take(pa.array(order))
        start, length, place = (pa.array(x[order], pa.int32()) for x in (start, length, place))
        matches = pa.StructArray.from_arrays([start, length, name, place], fields=list(_MATCH))
        hits, hit_owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for w, edge in zip(words, edges):
            at = np.flatnonzero(np.cumsum(edge)[:-1])
            doc = np.searchsorted(w.bounds, at, side="right") - 1
            hits.append(at - w.bounds[doc])
            hit_owner.append(doc + w.first_row)
        return [
            pa.array(np.concatenate([np.zeros(0, np.int64), *(np.diff(w.bounds) for w in words)])),
            _lists(pa.array(np.concatenate(hits), pa.int32()), np.concatenate(hit_owner), len(texts)),
            _lists(matches, owner[order], len(texts)),
        ]

    return compute


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int, step_bytes: int):
    """The distinct items: for each pass over the documents, blocks of about ``block_bytes`` of text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    steps = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // step_bytes) or 1
    for step in range(steps):
        blocks, size = [[]], 0
        for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(steps)) == step).toLocalIterator():
            if size >= block_bytes:
                blocks.append([])
                size = 0
            blocks[-1].append(tuple(row))
            size += len((row.text or "").encode())
        yield blocks


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    carry: list[str] | None = None,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    step_bytes: int = STEP_BYTES,
) -> DataFrame:
    """Which words of each document stand inside a benchmark passage.

    A passage is any ``window`` consecutive words of an item, or all words of a
    shorter item. Adds to the ``carry`` columns (all by default): n_words,
    hit_words (their positions), matches (the longest verbatim ones: start and
    length in words, item, and place of the first word in the item), items (ids
    as text, sorted) and contaminated (at least one word in 20 is hit).

    A NULL or empty text has no words and is never contaminated. Items without
    words match nothing; an item without an id marks words but isn't listed.
    Repeated items count once, repeated documents each get their own row.
    """
    carried = docs.columns if carry is None else carry
    own = set(carried) - {"n_words", "hit_words", "matches", "items", "contaminated"}
    # Under names of their own, as input columns may be called the same.
    out, hits, matches = docs, [], []
    for number, blocks in enumerate(_benchmark_blocks(benchmark, block_bytes, step_bytes)):
        out = annotate(out.drop("n_words", "hit_words", "matches"), "text", _search(blocks, window), _FOUND, [*own, "text", *hits, *matches])
        hits.append(f"_hits_{number}")
        matches.append(f"_matches_{number}")
        out = out.withColumnsRenamed({"hit_words": hits[-1], "matches": matches[-1]})
    return out.select(
        *[c for c in docs.columns if c in own],
        "n_words",
        (F.array_distinct(F.concat(*hits)) if len(hits) > 1 else F.col(hits[0])).alias("hit_words"),
        F.concat(*matches).alias("matches"),
    ).select(
        "*",
        F.array_sort(F.array_distinct(F.array_compact(F.col("matches.item")))).alias("items"),
        ((F.size("hit_words") > 0) & (SHARE * F.size("hit_words") >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    own = [f"c{i}" for i in range(len(docs.columns))]
    own[docs.columns.index("text")] = "text"
    found = benchmark_hits(docs.toDF(*own), benchmark)
    return found.where(~F.col("contaminated")).select(*own).toDF(*docs.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every row of ``documents`` by the ``benchmark`` table."""
    docs, benchmark = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark"))
    found = benchmark_hits(docs, benchmark, carry=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
