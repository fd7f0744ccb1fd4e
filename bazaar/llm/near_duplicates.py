"""Join documents whose sets of word n-grams are similar, with a MinHash LSH forest.

Each tree of the forest is a trie over short sequences of minimum hashes. Two
documents with Jaccard similarity ``s`` share a prefix of ``d`` hashes in one
tree with probability ``s**d``, so starting from the full depth the prefix is
shortened until ``trees`` of them together find a pair at the threshold with the
target recall. Documents under one trie node are candidates; all links are then
verified on the exact sets of n-grams.

Documents with the same n-grams are one class and take part once. Candidates
that are linked through common trie nodes form families, and a family is
verified in square blocks: a task gets the n-grams of two blocks of classes,
counts their links and returns one row per class. So neither copies nor near
copies are ever expanded into pairs of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.words import ALNUM, U64, Words, mix, window_hashes, words_of
from bazaar.llm.store import map_batches, stored
from bazaar.session import table_path

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.9999
TREES = 32
DEPTH = 10
# A block of a family: about so many classes, or n-grams if its texts are long.
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 1 << 20


def prefix_depth(threshold: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """Shorten the matched prefix from ``depth`` until the recall is reached."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _shingles(block: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams and their documents; a shorter text is one n-gram."""
    count = np.diff(block.bounds)
    at = np.flatnonzero(block.room() >= size)
    doc = block.document_of_word()[at]
    hashes = window_hashes(block.hashes, at, size)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.array([window_hashes(block.hashes, block.bounds[i : i + 1], count[i])[0] for i in short], dtype=U64)
        order = np.argsort(np.r_[doc, short], kind="stable")
        doc, hashes = np.r_[doc, short][order], np.r_[hashes, whole][order]
    return hashes, doc


def _sign(size: int, trees: int, depth: int):
    """Per document: the number of n-grams, a 128-bit key of their set and a prefix per tree."""
    count = trees * depth
    factor = mix(np.arange(1, count + 1, dtype=U64)) | U64(1)

    def run(batches):
        for batch in batches:
            for block in words_of(batch.column("text"), ALNUM):
                hashes, doc = _shingles(block, size)
                # Repeated n-grams of a document count once.
                order = np.lexsort((hashes, doc))
                hashes, doc = hashes[order], doc[order]
                new = np.r_[True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])][: len(doc)]
                hashes, doc = hashes[new], doc[new]
                ids, first = np.unique(doc, return_index=True)
                prefix = np.zeros((len(ids), trees), dtype=U64)
                for k in range(count if len(ids) else 0):
                    least = np.minimum.reduceat(hashes * factor[k], first)
                    prefix[:, k // depth] = mix(prefix[:, k // depth] + least)
                # Texts without words have no key.
                row = np.full(block.documents, -1)
                row[ids] = np.arange(len(ids))
                row = pa.array(row, mask=row < 0)
                keys = [
                    np.add.reduceat(mix(hashes ^ U64(salt)), first) if len(ids) else np.zeros(0, U64)
                    for salt in (0x5851F42D, 0x4C957F2D)
                ]
                made = [
                    pa.array(np.diff(np.r_[first, len(doc)])),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        np.arange(0, prefix.size + 1, trees, dtype=np.int32), pa.array(prefix.ravel().view(np.int64))
                    ),
                ]
                part = batch.slice(block.first_row, block.documents)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("version"), *(m.take(row) for m in made)],
                    names=["doc", "version", "size", "high", "low", "prefixes"],
                )

    return run


def _sets(size: int):
    """The sorted n-gram hashes of each text, as bytes."""

    def run(batches):
        for batch in batches:
            for block in words_of(batch.column("text"), ALNUM):
                hashes, doc = _shingles(block, size)
                edges = np.searchsorted(doc, np.arange(block.documents + 1))
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])]
                part = batch.slice(block.first_row, block.documents)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("cls", "copies", "family", "blocks", "block")] + [pa.array(sets, pa.binary())],
                    names=["cls", "copies", "family", "blocks", "block", "shingles"],
                )

    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of a block of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    shared = np.flatnonzero(df > 1)
    place = np.full(len(values), -1, dtype=np.int64)
    place[shared] = np.arange(len(shared))
    column = place[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    step = 4096
    for first in range(0, len(shared), step):
        a, b = np.searchsorted(column, [first, first + step])
        present = np.zeros((len(sets), min(step, len(shared) - first)), dtype=np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        common += present @ present.T
    return common


def _verify(threshold: float):
    """Links of one pair of blocks: per class its linked documents and one link of each component."""

    def run(table: pa.Table) -> pa.Table:
        # Rows repeated in the input bring their class twice.
        table = table.sort_by("cls")
        cls = table["cls"].to_numpy()
        table = table.take(np.flatnonzero(np.r_[True, cls[1:] != cls[:-1]]))
        cls, copies, block = (table[c].to_numpy() for c in ("cls", "copies", "block"))
        sets = [np.frombuffer(s, dtype=U64) for s in table["shingles"].to_pylist()]
        first, second = table["pair"][0].as_py() >> 32, table["pair"][0].as_py() & 0xFFFFFFFF
        size = np.array([len(s) for s in sets], dtype=np.float64)
        common = _overlaps(sets).astype(np.float64)
        linked = common >= threshold * (size[:, None] + size - common) - 1e-9
        np.fill_diagonal(linked, False)
        if first != second:
            linked &= block[:, None] != block
        links = linked @ copies
        # The smallest class reachable inside this pair of blocks.
        root = np.arange(len(cls))
        while True:
            near = np.where(linked, root, len(cls)).min(axis=1, initial=len(cls))
            new = np.minimum(root, near)
            new = new[new]
            if (new == root).all():
                break
            root = new
        found = links > 0
        return pa.table({"cls": cls[found], "links": links[found].astype(np.int64), "root": cls[root[found]]})

    return run


def similar_documents(
    docs: DataFrame, threshold: float = THRESHOLD, shingle: int = SHINGLE, recall: float = RECALL
) -> DataFrame:
    """Near duplicates: one row per document with its class and number of links.

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle`` consecutive words is at least ``threshold``; a text of fewer
    words is one n-gram. Returns doc_id, class_id (the smallest doc_id linked to
    the document, directly or through others, else its own) and n_links (how
    many other documents are linked to it).

    Texts that are NULL or have no words, and rows without a doc_id, are linked
    to nothing. Repeated rows count as copies of each other.
    """
    depth = prefix_depth(threshold, recall)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc"), F.hash("text").alias("version"), F.col("text").cast("string").alias("text")
    )
    signed = stored(
        map_batches(
            rows, _sign(shingle, TREES, depth), "doc long, version int, size long, high long, low long, prefixes array<long>"
        ),
        "signatures",
    )
    classes = stored(
        signed.where("doc IS NOT NULL AND high IS NOT NULL")
        .groupBy("high", "low")
        .agg(
            F.min(F.struct("doc", "version")).alias("least"),
            F.count(F.lit(1)).alias("copies"),
            F.first("size").alias("size"),
            F.first("prefixes").alias("prefixes"),
        )
        .select("high", "low", F.col("least.doc").alias("cls"), "least.version", "copies", "size", "prefixes"),
        "classes",
    )
    nodes = classes.select("cls", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = (
        nodes.groupBy("tree", "prefix")
        .agg(F.min("cls").alias("least"), F.max("cls").alias("most"))
        .where("least < most")
    )
    candidates = nodes.join(shared, ["tree", "prefix"]).select(F.col("cls").alias("a"), F.col("least").alias("b"))
    members = classes.drop("prefixes").join(
        connected_components(candidates).select(F.col("node").alias("cls"), F.col("root").alias("family")), "cls"
    )
    families = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_CLASSES, F.sum("size") / BLOCK_SHINGLES)).cast("long").alias("blocks")
    )
    placed = members.join(families, "family").select(
        F.col("cls").alias("doc"), "version", "cls", "copies", "family", "blocks",
        F.pmod(F.xxhash64("cls"), "blocks").alias("block"),
    )
    sets = map_batches(
        rows.join(placed, ["doc", "version"]).select("text", "cls", "copies", "family", "blocks", "block"),
        _sets(shingle),
        "cls long, copies long, family long, blocks long, block long, shingles binary",
    )
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pair = F.transform(others, lambda o: F.shiftleft(F.least(o, "block"), 32) + F.greatest(o, "block"))
    links = stored(
        sets.select("family", "cls", "copies", "block", "shingles", F.explode(pair).alias("pair"))
        .groupBy("family", "pair")
        .applyInArrow(_verify(threshold), "cls long, links long, root long"),
        "links",
    )
    roots = connected_components(links.select(F.col("cls").alias("a"), F.col("root").alias("b")))
    per_class = (
        classes.select("high", "low", "cls", "copies")
        .join(links.groupBy("cls").agg(F.sum("links").alias("links")), "cls", "left")
        .join(roots.select(F.col("node").alias("cls"), "root"), "cls", "left")
        .select("high", "low", F.coalesce("root", "cls").alias("root"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    keyed = signed.select("doc", F.when(F.col("doc").isNotNull(), F.col("high")).alias("high"), "low")
    return keyed.join(per_class, ["high", "low"], "left").select(
        F.col("doc").alias("doc_id"),
        F.coalesce("root", "doc").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest doc_id.

    Different texts that share a doc_id are different documents. Of rows that
    repeat both doc_id and text one stays. Rows without a doc_id all stay.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    own = docs.toDF(*names)
    doc, text = (F.col(names[docs.columns.index(c)]).cast(kind) for c, kind in (("doc_id", "long"), ("text", "string")))
    document = F.when(doc.isNotNull(), F.xxhash64(doc, text))
    linked = stored(
        similar_documents(own.select(document.alias("doc_id"), text.alias("text")))
        .where("n_links > 0")
        .select(F.col("doc_id").alias("document"), "class_id")
        .distinct(),
        "linked",
    )
    kept = (
        linked.join(own.select(document.alias("document"), doc.alias("doc")), "document")
        .groupBy("class_id")
        .agg(F.min(F.struct("doc", "document")).alias("least"))
        .select(F.col("least.document").alias("document"))
    )
    dropped = linked.join(kept, "document", "left_anti").select("document")
    # A number of its own for each row without a doc_id.
    numbered = own.withColumn("document", F.coalesce(document, F.monotonically_increasing_id()))
    return numbered.join(dropped, "document", "left_anti").dropDuplicates(["document"]).select(*names).toDF(*docs.columns)


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near duplicates in the ``documents`` table."""
    return similar_documents(spark.read.parquet(table_path(folder, "documents")))
