"""Remove long passages that an earlier document already holds.

A window of ``window`` words that stands in two documents is found without
hashing every window. Shorter anchors are hashed only at the positions of a
difference cover: residues modulo a period such that, however two documents are
shifted against each other, some position of any common window is a cover
position in both. Anchors found in more than one document mark the stretches
that may repeat, and only those are extended and compared.

Extension has two steps. First each shared anchor is compared with its whole
surroundings, the words of all windows that hold it. Where an earlier document
has the same, all these windows repeat. Windows without such an anchor, at the
edges of a copied stretch and in the first document of each group, are then
compared one by one. A window's first document is always among those, as none of
its surroundings stand in an earlier one.

Groups are reduced to their first document with partial aggregates, and rows
find that result by a join that adaptive execution splits, so a passage that a
third of all documents share isn't gathered in one task.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.words import SPACED, U64, Words, mix, span_hashes, window_hashes, words_of
from bazaar.llm.store import map_batches, stored
from bazaar.session import table_path

WINDOW = 50
# Perfect difference sets: every residue modulo the period is the difference of
# two members.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 31: (1, 5, 11, 24, 25, 27)}

_SECOND_BASE = 0xC2B2AE3D27D4EB4F
_LAST = (1 << 63) - 1


def _period(window: int) -> int:
    return max(p for p in COVERS if p <= max(7, 2 * window // 3))


def _anchor_starts(block: Words, window: int) -> tuple[np.ndarray, int]:
    """Words at cover positions of their document from which an anchor fits."""
    period = _period(window)
    length = window - period + 1
    covered = np.zeros(period, dtype=bool)
    covered[list(COVERS[period])] = True
    counts = np.diff(block.bounds)
    at = np.arange(len(block.starts)) - np.repeat(block.bounds[:-1], counts)
    enough = np.repeat(counts >= window, counts)
    return np.flatnonzero(enough & covered[at % period] & (block.room() >= length)), length


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _anchors(window: int):
    """(anchor, doc, place): place is the text's version and the word position."""

    def run(batches):
        for batch in batches:
            doc, version = (batch.column(c).to_numpy() for c in ("doc", "version"))
            for block in words_of(batch.column("text"), SPACED):
                at, length = _anchor_starts(block, window)
                row = block.document_of_word()[at]
                place = (version[block.first_row + row] << 32) | (at - block.bounds[row])
                yield pa.RecordBatch.from_arrays(
                    [_signed(window_hashes(block.hashes, at, length)), pa.array(doc[block.first_row + row]), pa.array(place)],
                    names=["anchor", "doc", "place"],
                )

    return run


def _marked(batches):
    """Blocks of documents with the positions that ``at`` lists for each."""
    for batch in batches:
        listed = batch.column("at")
        for block in words_of(batch.column("text"), SPACED):
            rows = range(block.first_row, block.first_row + block.documents)
            yield batch, block, [listed[i].values.to_numpy().astype(np.int64) for i in rows]


def _hashed(batch: pa.RecordBatch, block: Words, row: np.ndarray, at: np.ndarray, high: np.ndarray, low: np.ndarray):
    doc, version = (batch.column(c).to_numpy()[block.first_row + row] for c in ("doc", "version"))
    place = (version << 32) | (at - block.bounds[row])
    return pa.RecordBatch.from_arrays(
        [_signed(high), _signed(low), pa.array(doc), pa.array(place)], names=["high", "low", "doc", "place"]
    )


def _surroundings(window: int):
    """(high, low, doc, place): 128-bit hashes of the words around shared anchors."""
    period = _period(window)

    def run(batches):
        for batch, block, rows in _marked(batches):
            row = np.repeat(np.arange(len(rows)), [len(a) for a in rows])
            at = np.concatenate(rows) + block.bounds[row]
            begin = np.maximum(at - period + 1, block.bounds[row])
            end = np.minimum(at + window, block.bounds[row + 1])
            # The same words around an anchor elsewhere in them are no match.
            shift = mix((at - begin).astype(U64) + U64(1))
            yield _hashed(batch, block, row, at, span_hashes(block.hashes, begin, end) ^ shift,
                          span_hashes(block.hashes, begin, end, _SECOND_BASE) ^ shift)

    return run


def _windows(window: int):
    """(high, low, doc, place): 128-bit hashes of the windows that hold a shared
    anchor but none whose surroundings repeat (given as ~position)."""
    period = _period(window)

    def run(batches):
        for batch, block, rows in _marked(batches):
            marks = np.zeros((2, len(block.starts) + 1), dtype=np.int64)
            for i, at in enumerate(rows):
                repeats = (at < 0).astype(np.int64)
                at = np.where(at < 0, ~at, at) + block.bounds[i]
                np.add.at(marks, (repeats, np.maximum(at - period + 1, block.bounds[i])), 1)
                np.add.at(marks, (repeats, at + 1), -1)
            shared, repeats = np.cumsum(marks[:, :-1], axis=1)
            at = np.flatnonzero((shared > 0) & (repeats == 0) & (block.room() >= window))
            yield _hashed(batch, block, block.document_of_word()[at], at, window_hashes(block.hashes, at, window),
                          window_hashes(block.hashes, at, window, _SECOND_BASE))

    return run


def _cut(window: int):
    """Join the words outside repeated windows and repeated surroundings (~position)."""
    period = _period(window)

    def run(batches):
        for batch in batches:
            texts, repeated = batch.column("text"), batch.column("at")
            words, removed, kept = [], [], []
            for text, at in zip(texts, repeated):
                found = (text.as_py() or "").encode().split()
                words.append(len(found))
                if at.is_valid and len(at):
                    edges = np.zeros(len(found) + 1, dtype=np.int64)
                    at = at.values.to_numpy()
                    np.add.at(edges, np.where(at < 0, np.maximum(~at - period + 1, 0), at), 1)
                    np.add.at(edges, np.minimum(np.where(at < 0, ~at, at) + window, len(found)), -1)
                    found = [found[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(words[-1] - len(found))
                kept.append(b" ".join(found).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut from each document the words of every window that also starts in a
    document with a smaller doc_id.

    Words are runs of anything but ASCII white space. Returns doc_id, n_words,
    n_removed and kept_text (the other words, joined by one space), one row per
    input row. A NULL text has no words. NULL ids count as larger than all
    others. Rows that share a doc_id don't remove each other's words.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The version tells apart rows that share an id.
    rows = rows.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.hash("text").cast("long").alias("version")
    )
    texts = rows.drop("doc_id")
    version = F.shiftright("place", 32).alias("version")
    at = F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")

    anchors = map_batches(texts, _anchors(window), "anchor long, doc long, place long")
    shared = anchors.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    spots = stored(
        anchors.join(shared.select("anchor"), "anchor").groupBy("doc", version).agg(F.collect_list(at).alias("at")),
        "shared-anchors",
    )

    hashed = "high long, low long, doc long, place long"
    around = stored(map_batches(texts.join(spots, ["doc", "version"]), _surroundings(window), hashed), "surroundings")
    repeated = F.when(F.col("doc") > F.col("first"), F.bitwise_not(at)).otherwise(at)
    spots = stored(
        _with_first(around).groupBy("doc", version).agg(F.collect_list(repeated).alias("at")), "compared-anchors"
    )

    windows = stored(map_batches(texts.join(spots, ["doc", "version"]), _windows(window), hashed), "windows")
    single = _with_first(windows).where("doc > first").select("doc", version, at.alias("at"))
    wide = spots.select("doc", "version", F.explode("at").alias("at")).where("at < 0")
    repeats = single.union(wide).groupBy("doc", "version").agg(F.collect_set("at").alias("at"))
    return map_batches(
        rows.join(repeats, ["doc", "version"], "left").select("doc_id", "text", "at"),
        _cut(window),
        "doc_id long, n_words long, n_removed long, kept_text string",
    )


def _with_first(hashed: DataFrame) -> DataFrame:
    """Add the smallest doc that holds the same words."""
    first = hashed.groupBy("high", "low").agg(F.min("doc").alias("first"))
    return hashed.join(first, ["high", "low"])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated passages from the ``documents`` table and digest what is left."""
    cut = remove_repeats(spark.read.parquet(table_path(folder, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
