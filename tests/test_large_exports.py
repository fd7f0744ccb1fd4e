"""Exports split among many tasks against reading them from front to back. All texts are made up."""

from __future__ import annotations

import random

import pytest

from bazaar.sources.exports import parse_delimited
from bazaar.sources.large_exports import read_large_exports


@pytest.fixture
def tiny_slices(spark):
    """Slices of some dozen bytes, so that short texts fill many."""
    names = {"spark.sql.files.maxPartitionBytes": "40b", "spark.sql.files.openCostInBytes": "1b"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def made_up_text(rng: random.Random) -> str:
    delimiter = rng.choice(",;\t")
    cells = ["a", "", "5\" pipe", '"x{d}y"', '"two\nlines"', '"say ""hi"""', '"long\n\n\ncell with {d} and\r\nmore lines, many more"', "é", " "]
    rows = [[rng.choice(cells).format(d=delimiter) for _ in range(3)] for _ in range(rng.randint(0, 25))]
    text = rng.choice(["", "\ufeff", "\n \n"]) + delimiter.join(["first", rng.choice(["second", '"2nd\nname"']), "third"]) + "\n"
    text += "".join(delimiter.join(row) + rng.choice(["\n", "\r\n", "\n\n"]) for row in rows)
    if rng.random() < 0.3:
        at = rng.randrange(len(text))
        text = text[:at] + "\n" + '"never closed' + text[at:].replace('"', "") + "\nplain,1\n"
    return text.removesuffix("\n") if rng.random() < 0.3 else text


def test_many_tasks_find_the_same_records(spark, tmp_path, tiny_slices):
    rng = random.Random(8)
    texts = {f"{i}.csv": made_up_text(rng) for i in range(40)}
    texts |= {"empty.csv": "", "blank.csv": " \n\n", "header.csv": "a,b\n", "open.csv": 'a,b\n1,2\n"x,1\ny,2\n' + "z,3\n" * 40}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = read_large_exports(spark, str(tmp_path))
    found = {}
    for r in rows.collect():
        found.setdefault(r.file.rsplit("/", 1)[1], []).append((r.record_no, r.header, r.cells))
    expected = {}
    for name, text in texts.items():
        parsed = parse_delimited(text)
        if parsed and parsed["records"]:
            expected[name] = [(i, parsed["header"], cells) for i, cells in enumerate(parsed["records"], 1)]
    assert found.keys() == expected.keys()
    for name in expected:
        assert sorted(found[name]) == expected[name], texts[name]


def test_one_file_is_read_by_many_tasks(spark, tmp_path, tiny_slices):
    (tmp_path / "big.csv").write_text("n,note\n" + "".join(f'{i},"a\nb"\n' for i in range(300)))
    rows = read_large_exports(spark, str(tmp_path / "big.csv"))
    assert [(r.record_no, r.cells) for r in rows.orderBy("record_no").collect()] == [(i + 1, [str(i), "a\nb"]) for i in range(300)]
    assert rows.rdd.getNumPartitions() > 20
