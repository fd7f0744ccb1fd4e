"""Corpus operators against brute force on small made-up rows, odd ones included:
NULLs, empty texts, repeated rows, ties and extra columns with clashing names."""

from __future__ import annotations

import hashlib
import itertools
import json
import multiprocessing
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bazaar.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    license_scan,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    substring_dedup,
    token_files,
)
from bazaar.llm.components import connected_components
from bazaar.llm.words import ALNUM, SPACED, words_of

DOCS = "doc_id long, text string, lang string, source string, n_words string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def docs(spark, texts, first=0):
    rows = [(i, t, "xx", f"s{i % 3}", "clash") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS)


def made_up_texts(seed: int = 5, count: int = 60) -> list[str | None]:
    """Texts that copy stretches of each other, with edits."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(count)]
    for i in range(10, count, 3):
        source = texts[rng.randrange(i)].split(" ")
        begin = rng.randrange(max(1, len(source) // 2))
        texts[i] = texts[i][:60] + " " + "  \n".join(source[begin:])
    for i in range(11, count, 5):
        source = texts[rng.randrange(i)].split(" ")
        source[rng.randrange(len(source))] = "changed"
        texts[i] = " ".join(source)
    return [*texts, texts[3], texts[4].upper(), None, "", " \t", "one"]


def test_words_match_regular_expressions():
    texts = ["", "a", " a  b\n", "É-x9Y", None, "\x0b\x00z", "last"]
    for rule, pattern, fold in ((SPACED, r"[^\x20\x09-\x0D]+", str), (ALNUM, WORD.pattern, lower)):
        for part in (pa.array(texts), pa.array(["skip", *texts])[1:]):
            found = [w for b in words_of(part, rule) for w in np.split(b.hashes, b.bounds[1:-1])]
            expected = [re.findall(pattern, fold(t or "")) for t in texts]
            assert [len(f) for f in found] == [len(e) for e in expected]
            by_word = {}
            for f, e in zip(found, expected):
                for h, w in zip(f.tolist(), e):
                    assert by_word.setdefault(w, h) == h


def test_repeated_passages(spark):
    texts, window = made_up_texts(), 12
    first: dict = {}
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        cut = set()
        for j in range(len(words) - window + 1):
            if first.setdefault(tuple(words[j : j + window]), i) < i:
                cut.update(range(j, j + window))
        expected.append((i, len(words), len(cut), b" ".join(w for j, w in enumerate(words) if j not in cut).decode()))
    assert any(e[2] for e in expected)
    found = substring_dedup.remove_repeats(docs(spark, texts), window).collect()
    assert sorted(map(tuple, found)) == expected


def test_difference_covers_align_any_two_windows():
    for period, cover in substring_dedup.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_exact_copies(spark):
    texts = made_up_texts()
    rows = [*((i, t) for i, t in enumerate(texts)), (None, "one"), (None, "alone"), (7, texts[7])]
    found = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups: dict = {}
    for i, t in rows:
        groups.setdefault(lower(t or ""), []).append(i)
    expected = []
    for i, t in rows:
        same = groups[lower(t or "")]
        keep = max((x for x in same if x is not None), default=None)
        expected.append((i, keep, len(same), i == keep, hashlib.sha256(lower(t or "").encode()).hexdigest()))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_near_duplicates(spark):
    texts = made_up_texts(seed=8)
    sets = []
    for t in texts:
        w = WORD.findall(lower(t or ""))
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    links = {i: set() for i in range(len(texts))}
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j]):
            links[i].add(j)
            links[j].add(i)
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(texts))]
    assert any(links.values())
    found = near_duplicates.similar_documents(docs(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(i, group[i], len(links[i])) for i in range(len(texts))]
    kept = near_duplicates.keep_one_of_each(docs(spark, texts))
    assert kept.columns == docs(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_texts_that_share_an_id_are_kept_apart(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (5, a), (5, b), (6, c), (6, c), (6, c + " end"), (7, b + " end"), (8, ""), (8, ""), (None, a), (None, a)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted(((r.doc_id or 0, r.text) for r in kept))
    assert [x for x in found if x[0] != 6] == [(0, a), (0, a), (1, a), (5, b), (8, "")]
    # Both versions have the smallest id of their class; one of them stays.
    assert [x[0] for x in found].count(6) == 1


def test_large_groups_are_verified_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 4)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(30)]
    found = near_duplicates.similar_documents(docs(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 29)}


def test_connected_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 102), (102, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(map(tuple, found)) == dict.fromkeys(range(41), 0) | dict.fromkeys((100, 101, 102), 100)


@pytest.mark.parametrize(("block_bytes", "step_bytes"), [(1 << 20, 1 << 20), (200, 1 << 20), (200, 500)])
def test_benchmark_passages(spark, block_bytes, step_bytes):
    texts = made_up_texts(seed=3)
    items = [(1, texts[0]), (10, "one"), (2, texts[12]), (2, texts[12]), (3, None), (4, "..."), (None, texts[20])]
    windows: dict = {}
    for item, text in items:
        w = WORD.findall(lower(text or ""))
        n = min(len(w), 13)
        for j in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[j : j + n]), set()).add(item)
    expected = []
    for i, text in enumerate(texts):
        w, hit, names = WORD.findall(lower(text or "")), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit.update(range(j, j + n))
                    names |= windows[tuple(w[j : j + n])]
        names = sorted(str(x) for x in names if x is not None)
        expected.append((i, len(w), sorted(hit), names, bool(hit) and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_hits(docs(spark, texts), benchmark, ["doc_id"], block_bytes=block_bytes, step_bytes=step_bytes).collect()
    assert sorted((r.doc_id, r.n_words, sorted(r.hit_words), r["items"], r.contaminated) for r in found) == expected
    # Each match is verbatim, can't be longer, and together they cover what is hit.
    by_item = {str(i) if i else None: WORD.findall(lower(t or "")) for i, t in items}
    for r in found:
        w, covered = WORD.findall(lower(texts[r.doc_id] or "")), set()
        for m in r.matches:
            other = by_item[m["item"]]
            a, b, n = m.start, m.place, m.length
            assert w[a : a + n] == other[b : b + n] and n >= min(13, len(other))
            assert a == 0 or b == 0 or w[a - 1] != other[b - 1]
            assert a + n == len(w) or b + n == len(other) or w[a + n] != other[b + n]
            covered.update(range(a, a + n))
        assert covered == set(r.hit_words)
    clean = decontaminate.remove_contaminated(docs(spark, texts), benchmark)
    assert clean.columns == docs(spark, []).columns
    assert sorted(r.doc_id for r in clean.collect()) == [e[0] for e in expected if not e[4]]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    # Two made-up languages with different letters and endings.
    syllables = {"aa": ["ka", "lo", "mi", "tan"], "bb": ["sche", "ung", "ü", "pf"]}

    def text(language):
        return " ".join("".join(rng.choices(syllables[language], k=3)) for _ in range(20))

    rows = [(i, text(x), x) for i, x in enumerate(["aa", "bb"] * 60)] + [(500, None, "aa"), (501, "12 !", "bb"), (502, "kalo", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 60 OR doc_id >= 500"))
    found = {r.doc_id: r for r in language_id.identify(table, model).collect()}
    assert all(found[i].lang_pred == x for i, _, x in rows[60:120])
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify(table, None).where("lang_pred <> 'und'").count() == 0


def test_texts_in_a_language_never_learned_are_dropped(spark):
    rng = random.Random(2)
    # Made-up languages; only the first two are labelled.
    syllables = {"aa": ["ka", "lo", "mi", "tan"], "bb": ["sche", "ung", "ü", "pf"], None: ["wyr", "zhe", "qu", "ob"]}

    def text(language, words):
        return " ".join("".join(rng.choices(syllables[language], k=3)) for _ in range(words))

    rows = [(i, text(x, 300), x) for i, x in enumerate(["aa", "bb", None] * 40)]
    rows += [(200 + i, text(x, 2), x) for i, x in enumerate(["aa", "bb"] * 10)]
    kept = language_id.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, x in rows if x]


def test_token_files_round_trip(spark):
    path = token_files.default_tokenizer()
    texts = [*made_up_texts(), "a  b   c \n d ", "x<|endoftext|>y", " lead", "it's 1st  　 ok", "trail  "]
    whole, tokens, start = Tokenizer.from_file(path), [], 0
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4").tobytes()
        tokens.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.tokenise(docs(spark, texts), path).collect())) == tokens


@pytest.mark.parametrize("across_bounds", [False, True])
def test_words_are_encoded_as_in_their_text(across_bounds):
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        definition = json.load(f)
    if across_bounds:
        # The plain words "a" and "." would become one token if merged without their bounds.
        definition["model"]["vocab"]["a."] = max(definition["model"]["vocab"].values()) + 2
        definition["model"]["merges"].insert(0, ["a", "."])
    encoder = token_files.Encoder(json.dumps(definition))
    assert (encoder._merges is None) == across_bounds
    # Made-up texts of letters, marks and white space in any order.
    rng = random.Random(5)
    parts = ["a", "the", "É", "ß", "×", "ª", "'s", "'", "12", "½", ".", ",", "(", "\n", "\n\n", "\t", "\r\n", "\u2028", "\u00a0", "…", "中", "्", "😀", "\0"]
    texts = ["".join(rng.choices([*parts, *[" "] * 9], k=rng.randint(0, 14))) for _ in range(5000)]
    whole = Tokenizer.from_str(json.dumps(definition)).encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(pa.array(texts, pa.string())) == [np.array(e.ids, dtype=f"<u{encoder.width}").tobytes() for e in whole]


def memory_to_encode(space: str, batches: int) -> float:
    """MB by which encoding batches of 4 MB of made-up text raises the most that this process has held."""
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        encoder = token_files.encoder(f.read())

    def most() -> float:
        with open("/proc/self/status") as f:
            return int(re.search(r"VmHWM:\s+(\d+)", f.read())[1]) / 1024

    text = space.join(f"word{i}" for i in range(1000))
    batch = pa.record_batch({"doc_id": range(500), "text": [text] * 500})
    before = most()
    for _, texts in token_files._gathered(batch for _ in range(batches)):
        encoder.encode(texts)
    return most() - before


@pytest.mark.parametrize("space, batches", [(" ", 8), ("  ", 1)])
def test_encoding_takes_little_memory(space, batches):
    # A new process, as one that has held more before shows no rise.
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        assert pool.apply(memory_to_encode, (space, batches)) < 100


def test_one_document_is_read_alone(spark, tmp_path):
    path = token_files.default_tokenizer()
    texts = ["one", "two words", "", "the third, long one " * 50]
    table = docs(spark, texts).union(docs(spark, ["same id"], first=1))
    token_files.write_token_files(table, str(tmp_path / "tokens"), path)
    whole = Tokenizer.from_file(path)

    def found(doc_id):
        return sorted(whole.decode(ids[:-1].tolist()) for ids in token_files.read_document(spark, str(tmp_path / "tokens"), doc_id))

    assert [found(i) for i in (0, 1, 2, 3, 9)] == [["one"], ["same id", "two words"], [""], [texts[3]], []]


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 9), s) for i, s in enumerate(["a"] * 900 + ["b"] * 90 + [None] * 300)]
    table = spark.createDataFrame([*rows, (None, None, "a"), (3, rows[3][1], "a")], "doc_id long, text string, source string")
    plan = mixing.plan_mix(table).toPandas()
    assert (plan.times <= mixing.MAX_PASSES).all()
    targets = plan.groupby("source", dropna=False).agg(own=("source_size", "first"), target=("target", "first"))
    total = targets.own.sum()
    # b can't take its third of the weights beyond three times its size.
    b = 3 * targets.own["b"]
    assert targets.target.tolist() == pytest.approx([(total - b) / 4, b, 3 * (total - b) / 4])
    taken = (plan["size"] * plan.times).groupby(plan.source, dropna=False).sum()
    assert taken.tolist() == pytest.approx(targets.target.tolist(), rel=0.03)
    assert mixing.mix_sources(table).columns == table.columns


def test_each_source_comes_within_half_a_document(spark):
    # Few long documents in most sources.
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(200, 2000), f"s{min(i % 40, 8)}") for i in range(400)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    plan["taken"] = plan["size"] * plan.times
    by_source = plan.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), largest=("size", "max"))
    assert (abs(by_source.taken - by_source.target) <= 0.5 * by_source.largest + 0.01 * by_source.target).all()


def test_main_text_of_broken_tags():
    def found(page):
        return main_text.main_text(page, main_text.PageModel({}, {}))

    assert found("<p title=it's>Some text. It's more <b>bold</b> end</p>") == "Some text. It's more bold end"
    assert found('<p><a href="x"">First link</a> and <i title="a > b">text</i></p>') == "First link and text"
    assert found("<p>1 < 2 and a<b title=x=\"y>z</b></p><!-- never closed") == "1 < 2 and az"
    begin = time.perf_counter()
    for broken in ("<a ", "<!", "</", "<script ", "<div>", "</ul>", '<a b="', "<"):
        found(broken * 200_000)
    found("<div>" * 100_000 + "</ul>" * 100_000)
    assert time.perf_counter() - begin < 30


def test_main_text_of_a_page():
    page = """<head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav>
      <article class=x><h1>Head &amp;amp; line</h1><p>Some <b>bold</b>er\n text<br>here &lt;p&gt;<script>no("<p>")</script>
      <p>Second one <div class="comments"><p>Nice!</div></article><aside>More links</aside><footer>End</footer></body>"""
    found = main_text.main_text(page, main_text.PageModel({}, {}))
    assert found == "Head &amp; line\nSome bolder text here <p>\nSecond one"
    assert main_text.main_text(None, main_text.PageModel({}, {})) == ""


def page_model(spark):
    """Learned from made-up pages whose menus and adverts all stand outside the article."""
    page = """<html><head><title>T {0}</title></head><body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News {0}</a></li></ul></nav>
      <div class="ad">Buy two and get one for free {0}</div><article><h1>Head {0}</h1><p>Some words of the <b>text</b> here.</p></article>
      <footer>All rights {0}</footer></body></html>"""
    return main_text.train(spark.createDataFrame([(page.format(i),) for i in range(200)], "html string"))


@pytest.mark.parametrize("article", ["article", 'div class="post"'])
def test_boxes_inside_an_article_leave_its_text_whole(spark, article):
    model, words = page_model(spark), " word" * 15
    for box in ('div class="ad"', "aside", 'section class="comments"'):
        boxed = f"<{box}><p>{words}</p></{box.split()[0]}>"
        page = f"""<body><nav><a>Home</a> <a>News</a></nav><{article}><p>{"First " * 20}</p>{boxed}<p>{"Second " * 20}</p>{boxed}
          <p>Last one.</p></{article.split()[0]}><footer>All rights</footer></body>"""
        assert main_text.main_text(page, model).split() == ["First"] * 20 + ["Second"] * 20 + ["Last", "one."]


@pytest.mark.parametrize("article", ["article", 'div class="post"'])
def test_lists_in_an_article_are_no_menus(spark, article):
    items = [f"item{i}" for i in range(80)]
    entries = "".join(f'<li><a href="/x">{x}</a></li>' for x in items)
    page = f"""<body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><{article}><p>First one.</p><ul>{entries}</ul>
      <p>Between.</p><ul>{entries}</ul></{article.split()[0]}><footer>All rights</footer></body>"""
    assert main_text.main_text(page, page_model(spark)).split() == ["First", "one.", *items, "Between.", *items]


def test_layout_names_hide_no_text():
    model = main_text.PageModel({}, {})
    for before, after in [
        ('<body class="one-sidebar"><div>', "</div></body>"),
        ('<body class="no-sidebar comments"><main id="widget">', "</main></body>"),
        ('<body><article class="post comments-open">', "</article></body>"),
        ('<body><div class="wrap no-sidebar"><div id="content-sidebar-wrap">', "</div></div></body>"),
        ('<body><div class="page has-sidebar search-results">', "</div></body>"),
        ('<body><div class="sidebar"><main>', "</main></div></body>"),
        ('<body><div class="elementor-widget"><div class="elementor-widget-container">', "</div></div></body>"),
    ]:
        assert main_text.main_text(f"{before}<p>Some text</p>{after}", model) == "Some text", before
    for name in ("ad", "x site-footer", "comments-area", "ad-slot-2", "related_posts", "left-sidebar", "share-buttons"):
        page = f'<article><p>Some text</p><div class="{name}">More</div></article>'
        assert main_text.main_text(page, model) == "Some text", name


def test_license_templates():
    match = lambda template, text: license_scan.accepted_length(license_scan.compile_template("x", template), text.split())
    assert match("a [b c] d", "a b c d") == 4 and match("a [b c] d", "a d e") == 2 and match("a [b c] d", "a b d") == 0
    assert match("a {2} d", "a x y d") == 4 and match("a {2} d", "a d") == 2 and match("a {2} d", "a x y z d") == 0


def test_licenses(spark):
    texts = ["Under the MIT License; under the mit license", "Copyright (c) 2020 A B. All rights reserved", None, "mit"]
    found = license_scan.find_licenses(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found] == [
        (2, 0, 4, "mit", "mit"), (0, None, None, "", "all-rights-reserved"), (0, None, None, "", ""), (0, None, None, "", "")
    ]


def test_personal_data(spark):
    # Made up for the test.
    texts = [
        "mail a.b@x.com_c@y.org, é 1.2.3.4.5.6.7.8 or 1.2.3.999", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        "call +1 (555) 010-9999 now", None, "", "@.@", "write to jo (at) mail (dot) com",
    ]
    found = personal_data.find_personal_data(docs(spark, texts), ["doc_id"]).collect()
    strict = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.strict] for r in found}
    assert strict == {
        0: ["a.b@x.com", "_c@y.org", "1.2.3.4", "5.6.7.8"], 1: ["4111 1111 1111 1111"], 2: ["+1 (555) 010-9999"],
        3: [], 4: [], 5: [], 6: [],
    }


def test_personal_data_in_a_long_table_of_numbers(spark):
    # Made-up addresses among other numbers.
    rng = random.Random(3)
    lines = [f"{rng.randrange(10**6)} é 10.0.{i % 256}.{i % 200} {rng.randrange(10**9)}" for i in range(5_000)]
    text = "\n".join(lines)
    begin = time.perf_counter()
    [row] = personal_data.find_personal_data(docs(spark, [text]), ["doc_id"]).collect()
    assert time.perf_counter() - begin < 60
    found = [(s.start, s.end) for s in row.spans if s.strict and s.kind == "ip"]
    assert found == [m.span() for m in re.finditer(r"10\.0\.[0-9]+\.[0-9]+", text)]


def test_labelers_that_agree_are_trusted():
    chance = personal_data.estimate({("y", "y", "y"): 50, ("n", "n", "n"): 50, ("y", "n", "-"): 5})
    assert chance["y", "y", "y"] > 0.9 > 0.1 > chance["n", "n", "n"]


def test_empty_tables(spark):
    none, benchmark = docs(spark, []), spark.createDataFrame([], "item_id long, text string")
    for result in (
        substring_dedup.remove_repeats(none), exact_dedup.mark_copies(none), near_duplicates.similar_documents(none),
        decontaminate.remove_contaminated(none, benchmark), language_id.keep_identified(none), mixing.mix_sources(none),
        token_files.tokenise(none), license_scan.find_licenses(none), personal_data.find_personal_data(none, ["doc_id"]),
    ):
        assert result.count() == 0


