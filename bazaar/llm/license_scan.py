"""Find license wording in documents by matching template markup.

A template is compiled into an automaton over words: mandatory words are single
steps, optional stretches can be skipped and replaceable ones take any few
words. A text is accepted where the automaton reaches its end, that is where all
mandatory wording stands in order and nothing else stands between. Places to
start from are found for a whole block of documents at once, by the hash of the
template's first words.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.annotate import annotate
from bazaar.llm.license_templates import PHRASES, TEMPLATES
from bazaar.llm.words import ALNUM, Words, window_hashes, words_of
from bazaar.session import table_path

FIELDS = """n_words long, n_base long, first_word long, last_word long,
base_labels string, labels string, score double"""
ANY = None


class Automaton(NamedTuple):
    """``steps[s]`` lists the moves from state s as (word or ANY, next state);
    ``free[s]`` the states reached from s without a word."""

    label: str
    opening: tuple[str, ...]
    steps: list[list[tuple[str | None, int]]]
    free: list[list[int]]


def compile_template(label: str, template: str) -> Automaton:
    """Build the automaton of one template; it must open with a mandatory word."""
    parts = re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template)
    steps: list[list] = [[]]
    free: list[list[int]] = [[]]
    opened: list[int] = []
    opening: list[str] = []
    fixed = True

    def step(word: str | None) -> None:
        steps[-1].append((word, len(steps)))
        steps.append([])
        free.append([])

    for part in parts:
        fixed &= part[0] not in "[{"
        if part == "[":
            opened.append(len(steps) - 1)
        elif part == "]":
            free[opened.pop()].append(len(steps) - 1)
        elif part[0] == "{":
            first = len(steps) - 1
            for _ in range(int(part[1:-1])):
                step(ANY)
            for state in range(first, len(steps) - 1):
                free[state].append(len(steps) - 1)
        else:
            opening += [part] * fixed
            step(part)
    return Automaton(label, tuple(opening[:4]), steps, free)


def accepted_length(automaton: Automaton, words: list[str]) -> int:
    """Words of the longest match that begins with the first word, or 0."""

    def reach(states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in automaton.free[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    last, length = len(automaton.steps) - 1, 0
    states = reach({0})
    for read, word in enumerate(words, 1):
        states = reach({to for s in states for wanted, to in automaton.steps[s] if wanted is ANY or wanted == word})
        if not states:
            break
        if last in states:
            length = read
    return length


def _phrase_hash(phrase: tuple[str, ...]) -> np.uint64:
    block = next(words_of(pa.array([" ".join(phrase)]), ALNUM))
    return window_hashes(block.hashes, block.bounds[:1], len(phrase))[0]


@lru_cache(maxsize=1)
def _compiled():
    automata = [compile_template(*t) for t in TEMPLATES]
    phrases = [(tuple(p.split()), label) for p, label in PHRASES.items()]
    return (
        [(len(p), _phrase_hash(p), label) for p, label in phrases],
        [(len(a.opening), _phrase_hash(a.opening), a) for a in automata],
    )


def _places(block: Words, hashed: dict[int, tuple[np.ndarray, np.ndarray]], length: int, wanted: np.uint64) -> np.ndarray:
    """Words from which a stretch of ``length`` words has the hash ``wanted``."""
    if length not in hashed:
        at = np.flatnonzero(block.room() >= length)
        hashed[length] = at, window_hashes(block.hashes, at, length)
    at, hashes = hashed[length]
    return at[hashes == wanted]


def _scan(texts: pa.Array) -> list[pa.Array]:
    phrases, automata = _compiled()
    rows = len(texts)
    n_words, n_base = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    first, last = np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1)
    base: dict[int, set[str]] = {}
    found: dict[int, set[str]] = {}
    covered: dict[int, set[int]] = {}
    for block in words_of(texts, ALNUM):
        n_words[block.first_row : block.first_row + block.documents] = np.diff(block.bounds)
        hashed: dict = {}
        longest = 1 + max(len(a.steps) for _, _, a in automata)

        def note(labels: dict[int, set[str]], at: int, length: int, label: str) -> int:
            doc = int(np.searchsorted(block.bounds, at, side="right")) - 1
            labels.setdefault(block.first_row + doc, set()).add(label)
            begin = at - int(block.bounds[doc])
            covered.setdefault(block.first_row + doc, set()).update(range(begin, begin + length))
            return doc

        for length, wanted, label in phrases:
            for at in _places(block, hashed, length, wanted):
                doc = note(base, at, length, label)
                row, begin = block.first_row + doc, at - block.bounds[doc]
                n_base[row] += 1
                first[row], last[row] = min(first[row], begin), max(last[row], begin)
        for length, wanted, automaton in automata:
            for at in _places(block, hashed, length, wanted):
                end = min(block.bounds[np.searchsorted(block.bounds, at, side="right")], at + longest)
                words = [block.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(block.starts[at:end], block.ends[at:end])]
                words = [w.translate(_LOWER) for w in words]
                if length := accepted_length(automaton, words):
                    note(found, at, length, automaton.label)
    none = last < 0
    join = lambda *sets: ",".join(sorted(set().union(*sets)))
    return [
        pa.array(n_words),
        pa.array(n_base),
        pa.array(first, mask=none),
        pa.array(last, mask=none),
        pa.array([join(base.get(i, ())) for i in range(rows)], pa.string()),
        pa.array([join(base.get(i, ()), found.get(i, ())) for i in range(rows)], pa.string()),
        pa.array([len(covered.get(i, ())) / max(1, int(n_words[i])) for i in range(rows)], pa.float64()),
    ]


_LOWER = {c: c + 32 for c in range(65, 91)}


def find_licenses(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Add the license wording found in each text.

    n_words; n_base, first_word and last_word (places of the phrases that name a
    license, and the first and last word where one starts); base_labels (of
    those phrases) and labels (of accepted templates too), sorted and joined by
    commas; score, the share of the text's words that are license wording.

    A NULL or empty text has no words, empty labels and score 0.
    """
    return annotate(docs, "text", _scan, FIELDS, carry)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License wording in the ``documents`` table."""
    return find_licenses(spark.read.parquet(table_path(folder, "documents")), ["doc_id"])
