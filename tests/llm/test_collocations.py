"""Collocations against counting phrases one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

from bazaar.llm.collocations import collocations

DOCS = "doc_id long, text string, lang string, n long, phrase string"
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def expected(rows, longest, min_count, top):
    n, f = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    longer = Counter()
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    for (lang, *words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, *words[i : i + k])
                longer[inner] = max(longer[inner], a)
    out = {}
    for (lang, *words), a in candidates.items():
        if longer[(lang, *words)] and 100 * longer[(lang, *words)] >= 50 * a:
            continue
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def made_up_rows():
    rng = random.Random(3)
    words = ["New", "york", "Été", "a", "the", "of", "x-y", "ça", "ÀB", "(z)"]
    breaks = [" ", " ", " ", "\t", "  ", ". ", "\n", ",", " "]
    texts = ["".join(rng.choice(words) + rng.choice(breaks) for _ in range(rng.randint(0, 40))) for _ in range(200)]
    rows = [(i, t, rng.choice(["en", "en", "fr", None, "und"]), 1, "clash") for i, t in enumerate(texts)]
    odd = [(None, "new york " * 30, "en", None, None), (7, None, "en", 1, ""), (7, "", None, 1, ""), (9, " \t.", "xx", 1, "")]
    return rows + rows[:20] + odd


def test_counts_and_scores_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS)
    for longest, min_count, top in ((3, 4, 2000), (4, 3, 15)):
        found = [tuple(r) for r in collocations(docs, top=top, longest=longest, min_count=min_count).collect()]
        assert len(found) == len(set(found)) > 0
        assert set(found) == expected(rows, longest, min_count, top)


def test_long_text_and_empty_table(spark):
    long_text = "black hole " * 200_000
    found = collocations(spark.createDataFrame([(1, long_text, "en", 0, "")], DOCS)).collect()
    assert ("black hole", 200_000, 400_000) not in {(r.phrase, r.a, r.n) for r in found}
    # Both phrases of three words make up half of the pairs' occurrences and more.
    assert {(r.phrase, r.a) for r in found} == {("black hole black", 199_999), ("hole black hole", 199_999)}
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
