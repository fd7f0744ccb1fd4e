"""Toxicity scores: the search against comparing with every example, accuracy on unseen texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from bazaar.llm import toxicity

DOCS = "doc_id long, text string, score string, label string"


def made_up_texts(count=600):
    """Made-up sentences; a third hold an invented insult, in several inflections."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    texts, labels = [], []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(5, 60))
        labels.append(int(i % 3 == 0))
        if labels[-1]:
            text.insert(rng.randrange(len(text)), rng.choice(["Zwackelig", "zwackel", "zwackels", "grumpfig", "GRUMPF"]))
        texts.append(" ".join(text))
    return texts, labels


def tables(spark, texts, labels):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)
    return docs, spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "doc_id long, toxic int")


def test_finds_toxic_texts_it_has_not_seen(spark):
    texts, labels = made_up_texts()
    odd = [None, "", " \n", "?!", "one", "zwackelig " * 100_000, texts[0]]
    docs, known = tables(spark, texts + odd, labels[:400])
    examples = toxicity.learn(docs, known.union(spark.createDataFrame([(1, None), (None, 1)], known.schema)))
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, examples).collect()}
    assert len(rows) == len(texts) + len(odd)
    right = [(rows[i].score >= 0.5) == bool(labels[i]) for i in range(400, 600)]
    assert np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert rows[600].score == rows[601].score == rows[602].score < 0.5
    assert rows[605].score > 0.5
    assert rows[606].score == rows[0].score
    for r in rows.values():
        assert all(labels[e] == (r.score >= 0.5) for e in r.evidence)


def test_search_is_exact(spark):
    texts, labels = made_up_texts()
    examples = toxicity.learn(*tables(spark, texts[:300], labels[:300]))
    vectors = np.concatenate([
        toxicity._vectors(n, doc, term, count, examples.idf)
        for _, n, doc, term, count in toxicity._terms(pa.array(texts), examples.place)
    ])
    known = np.zeros((len(examples.ids), vectors.shape[1]), dtype=np.float32)
    for i, (terms, weights) in enumerate(examples.blocks):
        first = i * toxicity.BLOCK_EXAMPLES
        known[first : first + weights.shape[1], terms] = weights.T
    all_cosines = np.sort(vectors @ known.T, axis=1)[:, ::-1]
    for neighbours in (1, 10):
        best, cosine = toxicity.nearest(examples, vectors, neighbours)
        assert abs(cosine - all_cosines[:, :neighbours]).max() < 1e-5
        near = cosine > 0
        assert abs(np.einsum("ijk,ik->ij", known[best], vectors) - cosine)[near].max() < 1e-5


def test_without_labels_or_rows(spark):
    docs, known = tables(spark, ["a text", None], [0])
    assert toxicity.learn(docs, known.where("false")) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    # One label only: nothing tells texts apart, but all get a score.
    assert len(toxicity.score_toxicity(docs, toxicity.learn(docs, known)).collect()) == 2
    assert toxicity.score_toxicity(docs.where("false"), toxicity.learn(docs, known)).count() == 0
