"""Write documents as token ids in compressed blocks, and read them back.

A folder of token files holds two Parquet tables. ``dictionary`` has one row: a
Zstandard dictionary trained on serialised id arrays, with its SHA-256.
``blocks`` holds runs of documents in ascending doc_id order. Each document is a
Zstandard frame of its own, compressed with the shared dictionary, which is what
makes short documents small; ``offsets`` says where each frame begins, so one
document can be read without the others. A block names the dictionary it needs.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaar.llm.store import map_batches
from bazaar.session import table_path, work_folder

END_ID = 0
BLOCK_BYTES = 4 << 20
# The dictionary is trained on so many texts at most, none longer than this.
DICTIONARY_TEXTS = 2_000
DICTIONARY_TEXT_CHARS = 10_000
DICTIONARY_BYTES = 64 << 10
# Text whose words are encoded together, each distinct one once; splitting it takes several times its size.
TOGETHER_BYTES = 4 << 20
# Text given to the tokenizer at once: what it returns takes some 30 bytes for each character.
ENCODED_CHARS = 1 << 18
LEVEL = 3

BLOCK_FIELDS = """shard int, first_token long, n_tokens long, dictionary string, width int,
doc_ids array<long>, lengths array<long>, offsets array<long>, frames binary"""

# A space before other white space or the end.
_SPACE_RUN = r" (?:[\s\v\x1c-\x1f\x85\pZ]|$)"
# Latin letters, digits, ASCII marks but the apostrophe, and single line ends between them.
_PLAIN_WORD = r"^[!-&(-~À-ÖØ-öø-ʯ]+(?:\n[!-&(-~À-ÖØ-öø-ʯ]+)*$"
# Plain words that are encoded as one text: longer texts take longer for each word.
_WORDS_TOGETHER = 64


def _byte_kinds() -> bytes:
    """The kind of each byte: a letter's, digit, mark, space, line end or one that plain words don't have."""
    kinds = bytearray(b"x" * 256)
    for byte in range(33, 127):
        kinds[byte] = ord("a" if chr(byte).isalpha() else "0" if chr(byte).isdigit() else ".")
    for byte in (*range(0x80, 0xC0), *range(0xC3, 0xCB)):
        kinds[byte] = ord("a")
    kinds[ord("'")], kinds[ord(" ")], kinds[ord("\n")] = b"x \n"
    return bytes(kinds)


def _byte_characters() -> str:
    """The characters that stand for the 256 bytes in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


_BYTES = _byte_characters()


def _merges_alone(definition: str) -> Tokenizer | None:
    """The tokenizer without its search for word bounds, for plain words.

    That search takes most of the time. It can be left out if no token reaches
    over a bound, which the vocabulary shows; else there is no such tokenizer.
    """
    parts = json.loads(definition)
    model = parts["model"]
    changed = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if model.get("type") != "BPE" or any(model.get(k) for k in changed) or not set(_BYTES) <= model["vocab"].keys():
        return None
    byte, kinds = {c: b for b, c in enumerate(_BYTES)}, _byte_kinds()
    for token in model["vocab"]:
        if all(c in byte for c in token):
            found = set(bytes(map(byte.get, token)).translate(kinds).removeprefix(b" "))
            if len(found) > 1 and ord("x") not in found:
                return None
    return Tokenizer.from_str(json.dumps(parts | {"pre_tokenizer": None, "added_tokens": []}))


class Encoder:
    """A tokenizer that encodes each distinct word once.

    Byte-level tokenizers never merge across a single space between two words,
    so texts are encoded word by word. Texts with longer runs of white space, or
    with a special token's own text, are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        before = self._tokenizer.pre_tokenizer
        self._by_word = (
            self._tokenizer.normalizer is None
            and type(before).__name__ == "ByteLevel"
            and not before.add_prefix_space
            and [w for w, _ in before.pre_tokenize_str("a b")] == ["a", "Ġb"]
        )
        self._merges = _merges_alone(definition) if self._by_word else None
        # Tokens that begin with a space; in words that follow one, those that begin a word.
        self._after_space = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._after_space[[i for token, i in self._tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        encode, kind, out = (tokenizer or self._tokenizer).encode_batch_fast, f"<u{self.width}", []
        part = np.cumsum([len(t) for t in texts], dtype=np.int64) // ENCODED_CHARS
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for a, b in zip(edges[:-1], edges[1:]):
            out += [np.array(e.ids, dtype=kind).tobytes() for e in encode(texts[a:b], add_special_tokens=False)]
        return out

    def _encode_words(self, words: pa.Array, plain: bool) -> pa.Array:
        """The ids of each word, as it stands after a space."""
        bounds = pa.array([*range(0, len(words), _WORDS_TOGETHER), len(words)], pa.int32())
        texts = [" " + text for text in pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ").to_pylist()]
        if plain:
            texts = [codecs.charmap_decode(text.encode(), "strict", _BYTES)[0] for text in texts]
        data = b"".join(self._encode(texts, self._merges if plain else None))
        starts = np.flatnonzero(self._after_space[np.frombuffer(data, dtype=f"<u{self.width}")])
        if len(starts) != len(words):
            raise ValueError(f"{len(words)} words were encoded as {len(starts)}")
        ends = np.append(starts * self.width, len(data))
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(data)])

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.split_pattern(texts, " ")
        bounds, words = words.offsets.to_numpy(), words.values
        # All words but a text's first follow a space.
        follows = np.ones(len(words), dtype=bool)
        follows[bounds[:-1]] = False
        found = words.filter(pa.array(follows)).dictionary_encode()
        plain = np.full(len(found.dictionary), self._merges is not None)
        plain &= pc.match_substring_regex(found.dictionary, _PLAIN_WORD).to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays([
            self._encode_words(found.dictionary.filter(pa.array(plain)), True),
            self._encode_words(found.dictionary.filter(pa.array(~plain)), False),
            pa.array(self._encode(words.filter(pa.array(~follows)).to_pylist()), pa.large_binary()),
        ])
        place = np.empty(len(plain), dtype=np.int64)
        place[np.append(np.flatnonzero(plain), np.flatnonzero(~plain))] = np.arange(len(plain))
        places = np.empty(len(words), dtype=np.int64)
        places[follows] = place[found.indices.to_numpy()]
        places[~follows] = np.arange(len(plain), len(ids))
        _, ends, data = ids.take(pa.array(places)).buffers()
        ends, data = np.frombuffer(ends, dtype=np.int64)[bounds].tolist(), memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as little-endian numbers of ``width`` bytes."""
        whole = np.full(len(texts), not self._by_word)
        for found in (pc.match_substring_regex(texts, _SPACE_RUN), *(pc.match_substring(texts, s) for s in self._special)):
            whole |= found.to_numpy(zero_copy_only=False)
        by_word = iter(self._encode_by_word(texts.filter(pa.array(~whole))))
        as_one = iter(self._encode(texts.filter(pa.array(whole)).to_pylist()))
        return [next(as_one if w else by_word) for w in whole.tolist()]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _train_dictionary(docs: DataFrame, definition: str) -> bytes:
    """A dictionary from a bounded sample of texts; empty if there are too few."""
    order = F.xxhash64("doc_id")
    # The ids are chosen first, so that no more texts than these move.
    last = docs.select(order.alias("order")).orderBy("order").limit(DICTIONARY_TEXTS).agg(F.max("order")).first()[0]
    sample = docs.where((order <= last) & F.length("text").between(1, DICTIONARY_TEXT_CHARS)).limit(DICTIONARY_TEXTS)
    ids = encoder(definition).encode(pa.array(sorted(r.text for r in sample.select("text").collect()), pa.string()))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], pa.Array]]:
    """The doc_ids and texts of batches, about ``TOGETHER_BYTES`` at once."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[list[int], pa.Array]:
        texts = pa.concat_arrays([batch.column("text") for batch in held])
        doc_ids = [i for batch in held for i in batch.column("doc_id").to_pylist()]
        held.clear()
        return doc_ids, texts.fill_null("")

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= TOGETHER_BYTES:
            yield joined()
            # Arrow keeps what it has freed, and every task that the process runs later would have that on top.
            pa.default_memory_pool().release_unused()
    if held:
        yield joined()


def _write_blocks(definition: str, dictionary: bytes, end_id: int):
    name = hashlib.sha256(dictionary).hexdigest()

    def run(batches):
        words = encoder(definition)
        compress = zstandard.ZstdCompressor(level=LEVEL, **_codec(dictionary)).compress
        end = end_id.to_bytes(words.width, "little")
        shard, written = TaskContext.get().partitionId(), 0
        doc_ids, lengths, frames, size = [], [], [], 0

        def block():
            nonlocal written
            offsets = np.cumsum([0] + [len(f) for f in frames[:-1]]).tolist()
            row = dict(zip(
                ("shard", "first_token", "n_tokens", "dictionary", "width", "doc_ids", "lengths", "offsets", "frames"),
                (shard, written, sum(lengths), name, words.width, doc_ids, lengths, offsets, b"".join(frames)),
            ))
            written += row["n_tokens"]
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for part, texts in _gathered(batches):
            for doc_id, ids in zip(part, words.encode(texts)):
                doc_ids.append(doc_id)
                lengths.append(len(ids) // words.width + 1)
                frames.append(compress(ids + end))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    doc_ids, lengths, frames, size = [], [], [], 0
        if doc_ids:
            yield block()

    return run


_BLOCK_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("dictionary", pa.string()), ("width", pa.int32())]
    + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "lengths", "offsets")]
    + [("frames", pa.binary())]
)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text, add ``end_id``, and write all in ascending doc_id order.

    ``tokenizer_file`` is a definition of the ``tokenizers`` library. A NULL
    text counts as empty and holds ``end_id`` alone. NULL ids come first, rows
    that share an id in the order of a hash of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dictionary = _train_dictionary(rows, definition)
    spark = docs.sparkSession
    spark.createDataFrame(
        [(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))], "name string, content binary"
    ).write.parquet(f"{folder}/dictionary")
    order = [F.col("doc_id"), F.xxhash64("text")]
    map_batches(
        rows.repartitionByRange(*order).sortWithinPartitions(*order),
        _write_blocks(definition, dictionary, end_id),
        BLOCK_FIELDS,
    ).write.parquet(f"{folder}/blocks")


def _read_blocks(dictionaries: dict[str, bytes]):
    def run(batches):
        readers = {name: zstandard.ZstdDecompressor(**_codec(d)) for name, d in dictionaries.items()}
        for batch in batches:
            for row in batch.to_pylist():
                frames, read = memoryview(row["frames"]), readers[row["dictionary"]].decompress
                edges = [*row["offsets"], len(frames)]
                ids = [
                    np.frombuffer(read(frames[a:b]), dtype=f"<u{row['width']}").astype("<u4").tobytes()
                    for a, b in zip(edges[:-1], edges[1:])
                ]
                starts = row["first_token"] + np.cumsum([0] + row["lengths"][:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ids), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(ids, pa.binary())],
                    names=["shard", "doc_id", "start", "n_tokens", "ids"],
                )

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (tokens before it),
    n_tokens and ids (little-endian unsigned 32-bit numbers)."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    dictionaries = {r.name: bytes(r.content) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    docs = map_batches(blocks, _read_blocks(dictionaries), "shard int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (of each, if several share the id), without its neighbours.

    The offsets cut its frame out of the block, and only that is decompressed.
    """
    blocks = spark.read.parquet(f"{folder}/blocks").where(F.array_contains("doc_ids", doc_id))
    places = blocks.select("dictionary", "width", "frames", F.arrays_zip("doc_ids", "offsets", F.expr(
        "transform(offsets, (o, i) -> coalesce(get(offsets, i + 1), length(frames)))").alias("ends")).alias("places"))
    place = F.explode(F.filter("places", lambda p: p["doc_ids"] == doc_id)).alias("p")
    frames = places.select("dictionary", "width", "frames", place).select(
        "dictionary", "width", F.substring("frames", (F.col("p.offsets") + 1).cast("int"), (F.col("p.ends") - F.col("p.offsets")).cast("int")).alias("frame")
    )
    dictionaries = {r.name: bytes(r.content) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    return [
        np.frombuffer(zstandard.ZstdDecompressor(**_codec(dictionaries[r.dictionary])).decompress(bytes(r.frame)), dtype=f"<u{r.width}")
        for r in frames.collect()
    ]


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenise(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write token files to the shared work folder; what they hold of each document."""
    spark = docs.sparkSession
    folder = work_folder(spark, "token-files")
    write_token_files(docs, folder, tokenizer_file or default_tokenizer())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the ``documents`` table."""
    return tokenise(spark.read.parquet(table_path(folder, "documents")))
