"""Score texts for toxicity by the labelled examples nearest to them.

A text is a TF-IDF vector over parts of words (runs of ``PART_BYTES`` bytes, or
shorter words whole), so insults count in any inflection. Labelled examples
choose the vocabulary, all documents give the document frequencies.

The examples form an inverted index in blocks: for each block the terms that
occur in it, their weights in each example, and their largest weight. The
largest weights bound the cosine of a text with every example of a block, so a
block that can't hold one of the nearest examples is passed over and the search
is still exact. The nearest examples vote, weighted by their closeness, and the
share of votes is turned into a probability that was fitted on the examples
themselves, each scored without its own vote.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.annotate import annotate
from bazaar.llm.store import map_batches, stored
from bazaar.llm.words import ALNUM, U64, Words, mix, span_hashes, words_of
from bazaar.session import table_path

PART_BYTES = 5
CELLS = 1 << 18
# At most about so many labelled texts are examples, described by so many terms.
EXAMPLES = 8_192
VOCABULARY = 2_048
# Terms less tied to the label than this (chi-squared, one chance in a thousand) are left out.
ASSOCIATION = 10.83
NEIGHBOURS = 25
EVIDENCE = 3
BLOCK_EXAMPLES = 64

_BYTES = mix(np.arange(1, 257, dtype=U64) * U64(0xA0761D6478BD642F))
_QUERIES = 512


class Examples(NamedTuple):
    """Labelled texts in blocks, and what is needed to compare a text with them."""

    place: np.ndarray  # per cell the term's number, -1 for cells outside the vocabulary
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]  # terms, and their weights in each example
    largest: np.ndarray  # per block and term
    elsewhere: float  # share of label 1 among examples without any term
    slope: float
    offset: float


def _parts(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """The document and cell of every part of a word."""
    values = _BYTES[ALNUM.folded[block.data]]
    size = block.ends - block.starts
    count = np.maximum(size - PART_BYTES + 1, 1)
    word = np.repeat(np.arange(len(size)), count)
    starts = block.starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    hashes = span_hashes(values, starts, np.minimum(starts + PART_BYTES, block.ends[word]))
    return block.document_of_word()[word], (hashes % U64(CELLS)).astype(np.int64)


def _terms(texts: pa.Array, place: np.ndarray):
    """Blocks of texts: the first row, number of rows, and each row's terms with their counts."""
    size = int(place.max(initial=0)) + 1
    for block in words_of(texts, ALNUM):
        doc, cell = _parts(block)
        term = place[cell]
        keys, counts = np.unique(doc[term >= 0] * size + term[term >= 0], return_counts=True)
        yield block.first_row, block.documents, keys // size, keys % size, counts


def _document_counts(place: np.ndarray, label: str | None = None):
    """In how many texts each term occurs, per value of ``label`` if given."""
    size = int(place.max(initial=0)) + 1

    def run(batches):
        total = np.zeros((2, size), dtype=np.int64)
        for batch in batches:
            labels = batch.column(label).to_numpy() if label else np.zeros(batch.num_rows, dtype=np.int64)
            for first, _, rows, terms, _ in _terms(batch.column("text"), place):
                np.add.at(total, (labels[first + rows], terms), 1)
        labels, terms = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(labels), pa.array(terms), pa.array(total[labels, terms])], names=["label", "term", "n"]
        )

    return run


def _counted(docs: DataFrame, place: np.ndarray, label: str | None = None) -> np.ndarray:
    rows = (
        map_batches(docs, _document_counts(place, label), "label long, term long, n long")
        .groupBy("label", "term").agg(F.sum("n").alias("n")).toArrow()
    )
    out = np.zeros((2, int(place.max(initial=0)) + 1), dtype=np.int64)
    out[rows["label"].to_numpy(), rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out


def _vocabulary(counts: np.ndarray, texts: np.ndarray, size: int) -> np.ndarray:
    """Number the cells that depend on the label, at most ``size``, by the chi-squared statistic."""
    with_term = counts.sum(axis=0)
    expected = with_term * texts[1] / max(texts.sum(), 1)
    spread = expected * (1 - with_term / max(texts.sum(), 1)) * texts[0] / max(texts.sum(), 1)
    tied = np.where(with_term >= 3, (counts[1] - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    best = np.argsort(-tied, kind="stable")[:size]
    best = best[tied[best] >= ASSOCIATION]
    place = np.full(CELLS, -1, dtype=np.int64)
    place[best] = np.arange(len(best))
    return place


def _vectors(rows: int, doc: np.ndarray, term: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; a text without known terms is all 0."""
    out = np.zeros((rows, len(idf)), dtype=np.float32)
    out[doc, term] = (1 + np.log(count)) * idf[term]
    length = np.sqrt((out**2).sum(axis=1, keepdims=True))
    return out / np.maximum(length, 1e-12)


def nearest(examples: Examples, vectors: np.ndarray, neighbours: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Number and cosine of the nearest examples of each vector, nearest first.

    Of equally near ones the first count. ``own`` is an example that each vector
    must not be compared with.
    """
    best = np.full((len(vectors), neighbours), -1, dtype=np.int64)
    cosine = np.zeros((len(vectors), neighbours), dtype=np.float32)
    bound = vectors @ examples.largest.T
    for i, (terms, weights) in enumerate(examples.blocks):
        # Room for rounding: a bound must never be too low.
        rows = np.flatnonzero(bound[:, i] * 1.0001 > cosine[:, -1])
        if not len(rows):
            continue
        found = vectors[np.ix_(rows, terms)] @ weights
        number = i * BLOCK_EXAMPLES + np.arange(weights.shape[1])
        if own is not None:
            found[own[rows, None] == number] = 0
        both = np.concatenate([cosine[rows], found], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :neighbours]
        cosine[rows] = np.take_along_axis(both, order, axis=1)
        numbers = np.concatenate([best[rows], np.broadcast_to(number, found.shape)], axis=1)
        best[rows] = np.take_along_axis(numbers, order, axis=1)
    return best, cosine


def _votes(examples: Examples, best: np.ndarray, cosine: np.ndarray) -> np.ndarray:
    """Share of label 1 among the neighbours, or among other examples that are near nothing."""
    closeness = cosine.astype(np.float64)
    total = closeness.sum(axis=1)
    return np.where(total > 0, (closeness * examples.labels[best]).sum(axis=1) / np.maximum(total, 1e-12), examples.elsewhere)


def _fit_probability(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from votes to labels."""
    x = np.c_[votes, np.ones(len(votes))]
    weights, ridge = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step
        if abs(step).max() < 1e-9:
            break
    # More votes never make a text less toxic.
    return max(float(weights[0]), 0.0), float(weights[1])


def learn(docs: DataFrame, labels: DataFrame, neighbours: int = NEIGHBOURS, max_examples: int = EXAMPLES) -> Examples | None:
    """Index labelled texts: ``labels`` has doc_id and toxic (0 or 1).

    About ``max_examples`` of them are used, chosen by a hash of the id. An id
    with both labels counts as 1; NULL labels and texts are left out. All of
    ``docs`` give the document frequencies. None if there is nothing to learn from.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("label"))
    known = stored(known, "known-labels")
    share = min(1.0, max_examples / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    # The sample is bounded, so it can be sent to the texts.
    sample = stored(texts.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "examples")
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes:
        return None
    everything = np.arange(CELLS)
    place = _vocabulary(_counted(sample.select("text", "label"), everything, "label"), np.array([sizes.get(0, 0), sizes.get(1, 0)]), VOCABULARY)
    frequency = _counted(texts.select("text"), place)[0]
    idf = np.log(1 + texts.count() / np.maximum(frequency, 1)).astype(np.float32)
    rows = sample.orderBy("doc_id").toArrow()
    vectors = np.concatenate([
        _vectors(n, doc, term, count, idf) for _, n, doc, term, count in _terms(rows["text"].combine_chunks(), place)
    ])
    # Examples with the same leading term stand together, which makes the bounds of blocks tight.
    order = np.argsort(np.where(vectors.any(axis=1), vectors.argmax(axis=1), len(idf)), kind="stable")
    vectors = vectors[order]
    blocks, largest = [], []
    for first in range(0, len(vectors), BLOCK_EXAMPLES):
        part = vectors[first : first + BLOCK_EXAMPLES]
        terms = np.flatnonzero(part.any(axis=0))
        blocks.append((terms, np.ascontiguousarray(part[:, terms].T)))
        largest.append(part.max(axis=0))
    label = rows["label"].to_numpy()[order].astype(np.float64)
    alone = ~vectors.any(axis=1)
    elsewhere = (label[alone].sum() + label.mean()) / (alone.sum() + 1)
    examples = Examples(place, idf, rows["doc_id"].to_numpy()[order], label, blocks, np.array(largest), elsewhere, 0.0, 0.0)
    votes = []
    for first in range(0, len(vectors), _QUERIES):
        part = vectors[first : first + _QUERIES]
        votes.append(_votes(examples, *nearest(examples, part, neighbours, first + np.arange(len(part)))))
    slope, offset = _fit_probability(np.concatenate(votes), examples.labels)
    return examples._replace(slope=slope, offset=offset)


def _score(examples: Examples | None, neighbours: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        score, evidence = np.zeros(len(texts)), [[]] * len(texts)
        if examples is None:
            return [pa.array(score), pa.array(evidence, pa.list_(pa.int64()))]
        for start, n, doc, term, count in _terms(texts, examples.place):
            for first in range(0, n, _QUERIES):
                a, b = np.searchsorted(doc, [first, first + _QUERIES])
                size = min(_QUERIES, n - first)
                best, cosine = nearest(examples, _vectors(size, doc[a:b] - first, term[a:b], count[a:b], examples.idf), neighbours)
                p = 1 / (1 + np.exp(-(examples.slope * _votes(examples, best, cosine) + examples.offset)))
                score[start + first : start + first + size] = p
                agrees = (cosine > 0) & (examples.labels[best] == (p >= 0.5)[:, None])
                for i in range(size):
                    evidence[start + first + i] = examples.ids[best[i][agrees[i]][:EVIDENCE]].tolist()
        return [pa.array(score), pa.array(evidence, pa.list_(pa.int64()))]

    return compute


def score_toxicity(docs: DataFrame, examples: Examples | None, neighbours: int = NEIGHBOURS, carry: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``evidence``: ids of the
    nearest examples whose label agrees with it (up to ``EVIDENCE``).

    A NULL or empty text, or one without any known term, is scored like the
    examples without any. Without examples all scores are 0.
    """
    return annotate(docs, "text", _score(examples, neighbours), "score double, evidence array<long>", carry)


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of the id, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with examples from the ``labels`` of the others."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    examples = learn(docs, spark.read.parquet(table_path(folder, "labels")).where(~held_out()))
    return score_toxicity(docs, examples, carry=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
