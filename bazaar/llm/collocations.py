"""Collocations: phrases whose words stand together far more often than apart.

Every n-gram gets a Rabin-Karp fingerprint, all of a block of text at once from
running sums of a polynomial over its word hashes. Three passes over the texts
keep the shuffles small:

1. Words and pairs are counted by fingerprint alone. Those that reach the
   minimum count are marked in a bitmap of fixed size.
2. Longer n-grams made of marked pairs are counted and marked in the same way.
3. Only marked n-grams are shuffled again, now with a second fingerprint and the
   place of an occurrence. The pair of fingerprints tells phrases apart that
   share one of them.

The text of a phrase is read once, at its place, and only if it is frequent;
text that doesn't give both fingerprints again is rejected. Parts of a phrase
are at least as frequent as the phrase, so all counts that a score needs are
among the frequent ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.store import map_batches, stored
from bazaar.llm.words import PUNCTUATED, U64, Words, mix, span_hashes, words_of
from bazaar.session import table_path

MIN_COUNT = 10
LONGEST = 3
# A phrase goes if a longer one makes up this percentage of its occurrences.
COVERED_PERCENT = 50
TOP = 2000
UNKNOWN = "und"

# The bitmap of frequent words and pairs has 2**BITMAP_BITS bits (16 MB). With more
# than some 10**8 frequent ones it holds back less, but never loses a phrase.
BITMAP_BITS = 27
# N-grams that a task counts at once.
HELD_GRAMS = 1 << 18

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SECOND_BYTES = mix(np.arange(1, 257, dtype=U64) * U64(0x165667B19E3779F9))
_PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))


def _second_hashes(block: Words) -> np.ndarray:
    """Word hashes that are independent of ``block.hashes``."""
    return span_hashes(_SECOND_BYTES[PUNCTUATED.folded[block.data]], block.starts, block.ends, _BASES[1])


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, lang: np.ndarray, which: int) -> np.ndarray:
    """Fingerprint of the words from each of ``starts`` to ``ends`` in a language."""
    return mix(span_hashes(hashes, starts, ends, _BASES[which]) ^ lang)


def _room(block: Words) -> np.ndarray:
    """For each word, how many words its piece of the text has from there on."""
    piece = np.cumsum(_PIECE_END[block.data])[block.starts] + block.document_of_word()
    last = np.flatnonzero(np.r_[piece[1:] != piece[:-1], True][: len(piece)]) + 1
    return np.repeat(last, np.diff(np.r_[0, last])) - np.arange(len(piece))


def _blocks(batches):
    """Blocks of words with each document's language hash and key."""
    for batch in batches:
        lang, doc = (batch.column(c).to_numpy().view(U64) for c in ("lang_hash", "doc"))
        for block in words_of(batch.column("text"), PUNCTUATED):
            rows = slice(block.first_row, block.first_row + block.documents)
            yield block, lang[rows], doc[rows]


def _count(lengths: range, pairs: np.ndarray | None = None):
    """Fingerprints of n-grams with their counts, repeated for each part of a task.

    With a bitmap of ``pairs``, only n-grams whose pairs are all marked.
    """

    def counted(held):
        fp, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(fp.view(np.int64)), pa.array(n)], names=["fp", "n"])

    def run(batches):
        held, size = [], 0
        for block, lang, _ in _blocks(batches):
            room, lang = _room(block), lang[block.document_of_word()]
            if pairs is not None:
                at = np.flatnonzero(room >= 2)
                frequent = np.zeros(len(room), dtype=bool)
                frequent[at] = _marked(pairs, _fingerprints(block.hashes, at, at + 2, lang[at], 0))
            for length in lengths:
                at = np.flatnonzero(room >= length)
                for i in range(length - 1 if pairs is not None else 0):
                    at = at[frequent[at + i]]
                held.append(_fingerprints(block.hashes, at, at + length, lang[at], 0))
                size += len(at)
            if size >= HELD_GRAMS:
                yield counted(held)
                held, size = [], 0
        if size:
            yield counted(held)

    return run


def _bitmap(fingerprints: DataFrame) -> np.ndarray:
    """A bit for the leading ``BITMAP_BITS`` bits of each ``fp``, in words of 64 bits."""
    cell = F.shiftrightunsigned("fp", 64 - BITMAP_BITS)
    words = (
        fingerprints.groupBy(F.shiftright(cell, 6).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fp, {64 - BITMAP_BITS}) % 64 as int))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=U64)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy().view(U64)
    return bitmap


def _marked(bitmap: np.ndarray, fp: np.ndarray) -> np.ndarray:
    cell = fp >> U64(64 - BITMAP_BITS)
    return (bitmap[(cell >> U64(6)).astype(np.int64)] >> (cell & U64(63)) & U64(1)).astype(bool)


def _locate(bitmap: np.ndarray, longest: int):
    """N-grams that may be frequent: both fingerprints, count and the place of one occurrence.

    The n-gram of no words stands for the language and counts all its words.
    """
    names = ["fp", "second", "n", "doc", "start", "stop"]

    def counted(held):
        fp, second, n, *place = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(fp, kind="stable")
        fp, second = fp[order], second[order]
        first = np.flatnonzero(np.r_[True, (fp[1:] != fp[:-1]) | (second[1:] != second[:-1])])
        columns = [fp[first], second[first], np.add.reduceat(n[order], first), *(p[order[first]] for p in place)]
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=names)

    def run(batches):
        held, size = [], 0
        for block, lang, doc in _blocks(batches):
            if not len(block.starts):
                continue
            room, owner, second = _room(block), block.document_of_word(), _second_hashes(block)
            words = np.diff(block.bounds)
            some = np.flatnonzero(words)
            none = np.zeros(len(some), dtype=np.int64)
            held.append((
                *(_fingerprints(h, none, none, lang[some], i) for i, h in enumerate((block.hashes, second))),
                words[some], doc[some], none, none,
            ))
            begins = block.edges[owner]
            for length in range(1, longest + 1):
                at = np.flatnonzero(room >= length)
                fp = _fingerprints(block.hashes, at, at + length, lang[owner[at]], 0)
                known = _marked(bitmap, fp)
                at, fp = at[known], fp[known]
                held.append((
                    fp, _fingerprints(second, at, at + length, lang[owner[at]], 1), np.ones(len(at), dtype=np.int64),
                    doc[owner[at]], block.starts[at] - begins[at], block.ends[at + length - 1] - begins[at],
                ))
                size += len(at)
            if size >= HELD_GRAMS:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    return run


def _read_phrases(batches):
    """The phrases at the places listed with each text, if both fingerprints agree."""
    for batch in batches:
        texts, places = batch.column("text").to_pylist(), batch.column("places").to_pylist()
        row = np.repeat(np.arange(len(texts)), [len(p) for p in places])
        spans = []
        for text, wanted in zip(texts, places):
            data = (text or "").encode().lower()
            spans += [b" ".join(data[p["start"] : p["stop"]].split()).decode(errors="replace") for p in wanted]
        wanted = [p for place in places for p in place]
        phrases = pa.array(spans, pa.string())
        lang_hash = batch.column("lang_hash").to_numpy().view(U64)[row]
        agrees = np.zeros(len(spans), dtype=bool)
        for block in words_of(phrases, PUNCTUATED):
            rows = slice(block.first_row, block.first_row + block.documents)
            both = [
                _fingerprints(h, block.bounds[:-1], block.bounds[1:], lang_hash[rows], i).view(np.int64)
                for i, h in enumerate((block.hashes, _second_hashes(block)))
            ]
            agrees[rows] = (both[0] == [p["fp"] for p in wanted[rows]]) & (both[1] == [p["second"] for p in wanted[rows]])
        found = pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(row)), phrases, pa.array([p["n"] for p in wanted], pa.int64())],
            names=["lang", "phrase", "n"],
        )
        yield found.filter(pa.array(agrees))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``min_count`` times in a language.

    Returns lang, phrase (words joined by one space) and n. The empty phrase
    holds the number of all words of the language.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    text = F.col("text").cast("string")
    rows = docs.select(
        F.xxhash64("doc_id", lang, text).alias("doc"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), text.alias("text")
    )
    hashed = rows.select("doc", "lang_hash", "text")

    def frequent_ones(count) -> DataFrame:
        counts = map_batches(hashed, count, "fp long, n long").groupBy("fp").agg(F.sum("n").alias("n"))
        return stored(counts.where(F.col("n") >= min_count).select("fp"), "frequent-ngrams")

    known = frequent_ones(_count(range(1, 3)))
    if longest > 2:
        known = known.union(frequent_ones(_count(range(3, longest + 1), _bitmap(known))))
    grams = map_batches(
        hashed, _locate(_bitmap(known), longest), "fp long, second long, n long, doc long, start long, stop long"
    )
    # The first values all come from one row, so they are one place.
    frequent = stored(
        grams.groupBy("fp", "second")
        .agg(F.sum("n").alias("n"), *[F.first(c).alias(c) for c in ("doc", "start", "stop")])
        .where((F.col("n") >= min_count) | (F.col("stop") == 0)),
        "frequent-places",
    )
    places = frequent.groupBy("doc").agg(F.collect_list(F.struct("fp", "second", "n", "start", "stop")).alias("places"))
    read = map_batches(
        rows.join(places, "doc").select("lang", "lang_hash", "text", "places"), _read_phrases, "lang string, phrase string, n long"
    )
    # A document whose row is repeated is read more than once.
    return stored(read.distinct(), "phrases")


def score_phrases(phrases: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Score the phrases of two words and more that no longer phrase covers.

    Takes the result of ``frequent_phrases``. A phrase that occurs a times is cut
    in two parts that occur l and r times; its score is the lowest value of
    floor(1000000 * a * a / (l * r)) over all cuts. Of equal cuts the first counts.
    """
    words = F.split("phrase", " ")
    candidates = phrases.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def part(start, length) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    ).select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(1000000BD * cast(a as decimal(19, 0)) * a) div (cast(l as decimal(19, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # All shorter phrases of two words and more inside a candidate.
    inner = F.expr(
        """flatten(transform(sequence(2, size(words) - 1), m ->
             transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"""
    )
    covers = (
        candidates.where(F.size("words") > 2)
        .select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    covered = F.coalesce(100 * F.col("longer") >= covered_percent * F.col("a"), F.lit(False))
    return scored.join(covers, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, top: int = TOP, longest: int = LONGEST, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """The ``top`` collocations of each language.

    Texts are split into pieces at sentence punctuation and line breaks, and
    pieces into words at blanks; A-Z count as lower case. Returns lang, rank
    (from 1), phrase, a (its occurrences), l and r (those of its two parts), n
    (all words of the language) and score, by falling score, then falling a,
    then phrase.

    A NULL lang counts as ``und``, a NULL text as empty. Repeated rows count each time.
    """
    phrases = frequent_phrases(docs, longest, min_count)
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each part of a language is cut to the top first, so no task sorts a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = score_phrases(phrases, covered_percent).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    totals = phrases.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of each language in the ``documents`` table."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))
