"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one to four characters per language, hashed into
``BUCKETS`` cells, over a bounded sample of labelled texts. The matrix of log
probabilities (buckets x languages, a few megabytes however large the corpus)
is shipped to the tasks, which score a batch of texts with one gather and one
segmented sum per n-gram length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.annotate import annotate
from bazaar.llm.store import map_batches
from bazaar.llm.words import U64, mix
from bazaar.session import table_path

BUCKETS = 1 << 16
ORDERS = (1, 2, 3, 4)
# At most about so many labelled texts are used for training.
TRAINING_TEXTS = 20_000
UNDETERMINED = "und"
# Texts whose best language is less probable than this are rejected.
MIN_SCORE = 0.5
# So are texts whose n-grams are rarer than this in that language (see ``identify``).
MAX_RARITY = 1.0

_BLOCK_CHARS = 1 << 18


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probability: np.ndarray


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _gram_blocks(texts: list[str | None]) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Hashed n-grams of consecutive texts: for each n the cells and where each text's begin.

    Letters are compared in lower case and everything else in ASCII counts as a
    space, so digits, markup and punctuation say nothing about the language.
    Every text begins and ends with a space.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (size == 0 or size + len(texts[last] or "") <= _BLOCK_CHARS):
            size += len(texts[last] or "") + 1
            last += 1
        # A text is followed by enough spaces that no n-gram crosses into the next.
        pad = " " * max(ORDERS)
        parts = [pad + (t or "").lower() for t in texts[first:last]]
        begins = np.cumsum([0] + [len(p) for p in parts])
        codes = np.frombuffer(("".join(parts) + pad).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(U64)
        letter = (codes >= 128) | ((codes >= 97) & (codes <= 122))
        codes = np.where(letter, codes, U64(32))
        grams, value = [], np.zeros(begins[-1], dtype=U64)
        for n in range(1, max(ORDERS) + 1):
            value = value * U64(0x100000001B3) + codes[n - 1 : n - 1 + begins[-1]] + U64(1)
            if n in ORDERS:
                cells = (mix(value + U64(n)) % U64(BUCKETS)).astype(np.int32)
                # A run of spaces is no evidence.
                cells[~letter[: begins[-1]] & ~letter[min(n, 2) - 1 : min(n, 2) - 1 + begins[-1]]] = -1
                grams.append(cells)
        yield first, begins, grams
        first = last


def _count_grams(batches):
    """Per language, how often each cell occurs in the texts of this task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        texts = batch.column("text").to_pylist()
        for first, begins, grams in _gram_blocks(texts):
            for i, language in enumerate(languages[first : first + len(begins) - 1]):
                own = counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
                for cells in grams:
                    cells = cells[begins[i] : begins[i + 1]]
                    own += np.bincount(cells[cells >= 0], minlength=BUCKETS)
    for language, own in counts.items():
        cells = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(cells), pa.string()), pa.array(cells.astype(np.int32)), pa.array(own[cells])],
            names=["lang", "cell", "n"],
        )


def train(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Learn from rows of (text, lang); rows with a NULL in either are left out.

    About ``max_texts`` rows are used, chosen by a hash of the text. Returns
    None if nothing is labelled. Languages are equally likely beforehand.
    """
    usable = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, max_texts / max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counted = map_batches(sample, _count_grams, "lang string, cell int, n long")
    # At most BUCKETS rows a language.
    rows = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    if not rows.num_rows:
        return None
    languages = sorted(set(rows["lang"].to_pylist()))
    number = {language: i for i, language in enumerate(languages)}
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[rows["cell"].to_numpy(), [number[x] for x in rows["lang"].to_pylist()]] += rows["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _score(model: LanguageModel | None):
    if model is not None:
        # Mean and spread of an n-gram's log probability in texts like the labelled ones.
        logs = model.log_probability.astype(np.float64)
        usual = (np.exp(logs) * logs).sum(axis=0)
        spread = np.sqrt((np.exp(logs) * (logs - usual) ** 2).sum(axis=0))

    def compute(texts: pa.Array) -> list[pa.Array]:
        values = texts.to_pylist()
        language, score, rarity = [UNDETERMINED] * len(values), np.zeros(len(values)), np.zeros(len(values))
        if model is None:
            return [pa.array(language, pa.string()), pa.array(score), pa.array(rarity)]
        table = np.vstack([model.log_probability, np.zeros((1, len(model.languages)), np.float32)])
        for first, begins, grams in _gram_blocks(values):
            total = np.zeros((len(begins) - 1, len(model.languages)))
            count = np.zeros(len(begins) - 1)
            for cells in grams:
                count += np.add.reduceat(cells >= 0, begins[:-1], dtype=np.int64)
                for k in range(len(model.languages)):
                    total[:, k] += np.add.reduceat(table[:, k].take(cells, mode="wrap"), begins[:-1], dtype=np.float64)
            best, count = total.argmax(axis=1), np.maximum(count, 1)
            # Chance moves the mean of a short text further, so it gets two standard errors of room.
            room = spread[best] * (1 + 2 / np.sqrt(count))
            rare = (usual[best] - total.max(axis=1) / count) / np.maximum(room, 1e-9)
            total -= total.max(axis=1, keepdims=True)
            posterior = 1 / np.exp(total).sum(axis=1)
            for i, text in enumerate(values[first : first + len(best)], first):
                if text is not None and _has_letter(text):
                    language[i], score[i] = model.languages[best[i - first]], posterior[i - first]
                    rarity[i] = rare[i - first]
        return [pa.array(language, pa.string()), pa.array(score), pa.array(rarity)]

    return compute


def identify(docs: DataFrame, model: LanguageModel | None, carry: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the language's posterior probability) and ``rarity``.

    The score only compares the learned languages, so a text in any other one
    also gets a high score for the nearest. ``rarity`` tells them apart: how much
    rarer the text's n-grams are in ``lang_pred`` than those of its labelled
    texts, in standard deviations of a single n-gram's log probability.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if there is no model. Equally probable languages: the first by name.
    """
    return annotate(docs, "text", _score(model), "lang_pred string, score double, rarity double", carry)


def held_out() -> F.Column:
    """A third of the documents, by a checksum of the id, never used in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, with a model trained on the others' labels."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = train(docs.where(~held_out()))
    return identify(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters and doubtful ones go."""
    own = [f"c{i}" for i in range(len(docs.columns))]
    own[docs.columns.index("text")] = "text"
    found = identify(docs.toDF(*own), train(docs.where(~held_out())))
    accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score) & (F.col("rarity") <= MAX_RARITY)
    return found.where(accepted).select(*own).toDF(*docs.columns)
