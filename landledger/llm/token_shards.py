"""Token ids of a corpus in shard files that stay searchable while compressed.

Documents are dealt by ranges of doc_id, encoded with a byte-level BPE
tokenizer and packed into shards in ascending order. Each shard is one
Parquet file with one row: the documents, where their ids end, and the
bit-planes of a wavelet matrix over all ids with their counts of ones. Spark
commits the files, so a lost task leaves no half-written shard and any store
that Spark reaches works. Tokens are counted and found in the planes, without
decoding the ids.
"""

from __future__ import annotations

import codecs
import functools
import gc
import json
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from landledger.llm.wavelet import WaveletMatrix

# A shard closes once it holds this many ids.
SHARD_TOKENS = 1 << 21
# Words whose ids a task remembers before it starts over.
KNOWN_WORDS = 1_000_000
SHARD = "part int, number int, doc_ids array<long>, ends array<long>, n_tokens long, planes array<binary>, ones array<binary>"

# How byte-level BPE cuts a text before it merges anything.
PRETOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Its alphabet: printable bytes stand for themselves, the others for characters from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
OTHERS = [b for b in range(0x100) if b not in PRINTABLE]
ALPHABET = "".join(chr(b) if b in PRINTABLE else chr(0x100 + OTHERS.index(b)) for b in range(0x100))
# A word of plain letters and one of these behind it are two parts.
MARKS = ".,;:!?"


class KnownWords(dict):
    """Remembers what ``find`` returns for each word that is looked up."""

    def __init__(self, find: Callable[[str], bytes | None]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes | None:
        ids = self[word] = self.find(word)
        return ids


class TextEncoder:
    """Encodes texts as a byte-level BPE tokenizer would, remembering the ids of each word.

    Texts are cut at spaces, which always begin a new token unless white space
    follows; texts with such spaces are cut as a whole. Texts that spell a
    special token go to the tokenizer unchanged.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        cut = json.loads(definition)
        rule = cut["pre_tokenizer"] or {}
        if cut["normalizer"] or (rule.get("type"), rule.get("add_prefix_space"), rule.get("use_regex", True)) != (
                "ByteLevel", False, True):
            raise ValueError("only byte-level BPE without normalisation or prefix space is supported")
        self.bits = max(self.tokenizer.get_vocab_size() - 1, 1).bit_length()
        self.kind = np.uint16 if self.bits <= 16 else np.uint32
        self.code = np.dtype(self.kind).char
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model  # each access to it there makes a new object
        self.known = KnownWords(self._word)
        self.parts: dict[str, bytes] = {}

    def _merged(self, part: str) -> bytes:
        """The ids of a text that is not cut any further."""
        letters = codecs.charmap_decode(part.encode("utf-8"), "strict", ALPHABET)[0]
        return array(self.code, [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _part(self, part: str) -> bytes:
        """The same, remembered."""
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) > KNOWN_WORDS:
                self.parts.clear()
            ids = self.parts[part] = self._merged(part)
        return ids

    def _ids(self, text: str) -> bytes:
        """The ids of a text, part by part."""
        return b"".join(map(self._part, PRETOKENS.findall(text)))

    def _word(self, word: str) -> bytes | None:
        """The ids of a word behind a space; None if that space does not begin a token of its own."""
        if not word or word[0].isspace():
            return None
        # most words need no pattern
        if word.isalpha():
            return self._merged(" " + word)
        if word[-1] in MARKS and word[:-1].isalpha():
            return self.known[word[:-1]] + self._part(word[-1])
        return self._ids(" " + word)

    def __call__(self, text: str) -> bytes:
        """The ids of ``text``, in 2 or 4 bytes each."""
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        first, *words = text.split(" ")
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        try:
            return self._ids(first) + b"".join(map(self.known.__getitem__, words))
        except TypeError:  # a None among them
            return self._ids(text)


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, kept between tasks."""
    return TextEncoder(definition)


def _pack(encoder: TextEncoder, number: int, doc_ids: list, held: list[bytes]) -> pd.DataFrame:
    ids = np.frombuffer(b"".join(held), encoder.kind)
    ends = np.cumsum([len(b) // ids.itemsize for b in held])
    matrix = WaveletMatrix.build(ids, encoder.bits)
    return pd.DataFrame({"part": [TaskContext.get().partitionId()], "number": [number], "doc_ids": [doc_ids],
                         "ends": [ends], "n_tokens": [len(ids)], "planes": [[p.tobytes() for p in matrix.planes]],
                         "ones": [[c.tobytes() for c in matrix.counts]]})


def _encode_all(encoder: TextEncoder, texts: pd.Series) -> list[bytes]:
    """The ids of each text. No cycles arise here, and looking for some would go through all known words again and again."""
    gc.disable()
    try:
        return [encoder(text or "") for text in texts]
    finally:
        gc.enable()


def write_shards(docs: DataFrame, definition: str, end_id: int, path: str,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the shards to a new folder ``path``.

    ``definition`` is the tokenizer's JSON. Each document ends with
    ``end_id``; null texts count as empty. Order is by doc_id (null first),
    then by text where an id repeats. Other columns are ignored.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(definition)
        end = np.array([end_id], encoder.kind).tobytes()
        number, size, doc_ids, held = 0, 0, [], []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), _encode_all(encoder, batch["text"]), strict=True):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                held.append(ids + end)
                size += len(held[-1])
                if size >= shard_tokens * len(end):
                    yield _pack(encoder, number, doc_ids, held)
                    number, size, doc_ids, held = number + 1, 0, [], []
        if held:
            yield _pack(encoder, number, doc_ids, held)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encode, SHARD)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_shard(row) -> WaveletMatrix:
    """The searchable ids of one shard row."""
    return WaveletMatrix(row["planes"], int(row["n_tokens"]), row["ones"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.to_dict("records"):
            ids, ends = WaveletMatrix(row["planes"], int(row["n_tokens"])).ids(), np.asarray(row["ends"])
            starts = np.append(0, ends[:-1])
            yield pd.DataFrame({
                "part": row["part"], "number": row["number"],
                "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row["doc_ids"]], "Int64"),
                "first": starts, "n_tokens": ends - starts,
                "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends, strict=True)]})


def shard_contents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, read back from the shards in ``path``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # one small row per shard
    before = shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    found = shards.drop("ones").mapInPandas(_digests, "part int, number int, doc_id long, first long, n_tokens long, ids_crc32 long")
    return found.join(before, ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """(token, n): how often each of ``tokens`` occurs in the shards in ``path``; zero where it does not."""
    wanted = sorted(set(tokens))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                shard = read_shard(row)
                yield pd.DataFrame({"token": wanted, "n": [shard.count(t) for t in wanted]})

    asked = spark.createDataFrame([(t,) for t in wanted], "token long")
    found = spark.read.schema(SHARD).parquet(path).select("n_tokens", "planes", "ones").mapInPandas(count, "token long, n long")
    return asked.join(found.groupBy("token").agg(F.sum("n").alias("n")), "token", "left").select(
        "token", F.coalesce("n", F.lit(0)).alias("n"))


def documents_with_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, n, first) for each document in the shards in ``path`` that holds ``token``.

    ``n`` counts its occurrences and ``first`` is the place of the first one
    within the document. Documents without the token cost nothing.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                shard, ends, seen, found = read_shard(row), np.asarray(row["ends"]), 0, []
                while (place := shard.find(token, seen)) >= 0:
                    k = int(np.searchsorted(ends, place, "right"))
                    n = shard.count(token, place, int(ends[k]))
                    found.append((row["doc_ids"][k], n, place - (int(ends[k - 1]) if k else 0)))
                    seen += n
                ids = pd.array([None if pd.isna(i) else int(i) for i, _, _ in found], "Int64")
                yield pd.DataFrame({"doc_id": ids, "n": [n for _, n, _ in found], "first": [at for _, _, at in found]})

    return spark.read.schema(SHARD).parquet(path).mapInPandas(search, "doc_id long, n long, first long")
