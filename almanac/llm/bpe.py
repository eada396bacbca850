"""Byte-pair encoding and decoding of whole texts, equal to encoding each text at once.

Texts of ordinary length are encoded word by word: the tokenizer drops white space, so the
ids of a text are those of its words in order. Arrow cuts a batch of texts into words and puts the ids
together again, and each distinct word is encoded once.

Longer texts are cut into pieces that are encoded in parallel, wherever the cuts fall, and
then concatenated as a tree. At each join a window around the cut is encoded again, and
grows until it has a token in common with the left side and one with the right side. Tokens
outside those two are as they would be in the whole: byte-pair tokens that may stand side by
side in one text may do so in any.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tables import read, written

LONG_CHARS = 1 << 16
PIECE_CHARS = 1 << 14
CACHED_WORDS = 300_000
ENCODED_AT_ONCE = 4096
BATCH_BYTES = 4 << 20

_PLAIN_SPACE = re.compile("[ \t\n\r]+")


def _packed(ids: list[int]) -> bytes:
    """Ids as 32-bit little-endian integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class WordEncoder:
    """Encodes and decodes texts with a ``tokenizers`` file that drops white space and joins
    decoded tokens with a space. Keeps about ``CACHED_WORDS`` words and their ids: when half as
    many are new, those that have not been met since the last such time are forgotten."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None or self.ids("a b") != self.ids("a") + self.ids("\n b "):
            raise ValueError(f"{path} keeps white space or has a decoder of its own")
        self.forget()

    def forget(self) -> None:
        """Drop all words and give memory back: Python processes outlive their tasks, and later ones need it."""
        self._ids: dict[str, bytes] = {}
        self._text: dict[str, str] = {}
        self._earlier = self._ids, self._text
        pa.default_memory_pool().release_unused()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def tokens(self, text: str) -> np.ndarray:
        """Rows of (id, start, end), places in code points."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.column_stack([found.ids, np.array(found.offsets, dtype=np.int64).reshape(-1, 2)]).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def encode_all(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids (binary: little-endian, 32 bits each) and decoded text of each text."""
        words = pc.ascii_split_whitespace(texts)
        if pc.any(pc.match_substring_regex(texts, "[\x0b\x0c]")).as_py():  # also white space, but symbols to a tokenizer
            words = pa.array([_PLAIN_SPACE.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        each = words.flatten().dictionary_encode()
        at = each.indices.to_numpy(zero_copy_only=False)
        known = self._known(each.dictionary.to_pylist())

        ids = pa.array(known[0], pa.binary()).take(pa.array(at))
        places = np.frombuffer(ids.buffers()[1], dtype=np.int32)[ids.offset : ids.offset + len(ids) + 1]
        ids = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(places[ends])), ids.buffers()[2]])

        # A word without a token (a lone control character, say) leaves no gap.
        shown = np.array([bool(t) for t in known[1]], dtype=bool)[at]
        ends = np.concatenate([[0], np.cumsum(shown)])[ends].astype(np.int32)
        decoded = pa.array(known[1], pa.string()).take(pa.array(at[shown]))
        return ids, pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), decoded), " ")

    def _known(self, words: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids and decoded text of distinct words."""
        if len(self._ids) > CACHED_WORDS // 2:
            self._earlier = self._ids, self._text
            self._ids, self._text = {}, {}
        absent = set(words).difference(self._ids)
        earlier_ids, earlier_text = self._earlier
        new = [w for w in absent if w not in earlier_ids]
        for word in absent.difference(new):
            self._ids[word], self._text[word] = earlier_ids[word], earlier_text[word]
        for at in range(0, len(new), ENCODED_AT_ONCE):  # what the tokenizer returns takes far more memory than the ids
            some = new[at : at + ENCODED_AT_ONCE]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self._ids.update(zip(some, (_packed(i) for i in found), strict=True))
            self._text.update(zip(some, self.tokenizer.decode_batch(found, skip_special_tokens=False), strict=True))
        return [self._ids[w] for w in words], [self._text[w] for w in words]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the tokens that both have, in order. Tokens of one
    character that takes several have the same place, and are left out."""

    def single(x: np.ndarray) -> np.ndarray:
        same = x[1:, 1] == x[:-1, 1]
        return np.flatnonzero(~(np.append(same, False) | np.insert(same, 0, False))[: len(x)])

    i, j = single(a), single(b)
    where = {tuple(row): k for k, row in zip(j.tolist(), b[j].tolist(), strict=True)}
    pairs = [(k, where[tuple(row)]) for k, row in zip(i.tolist(), a[i].tolist(), strict=True) if tuple(row) in where]
    found = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def concatenate(enc: WordEncoder, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
    """Tokens of ``left`` and ``right`` as one text, from the tokens of each."""
    (a_text, a), (b_text, b) = left, right
    cut, size = len(a_text), 32
    b = b + np.array([0, cut, cut])
    while True:
        low, high = max(0, cut - size), min(len(b_text), size)
        window = enc.tokens(a_text[low:] + b_text[:high]) + np.array([0, low, low])
        near = a[np.searchsorted(a[:, 1], low) :]
        i, wi = _shared(near, window)
        wj, j = _shared(window, b[: np.searchsorted(b[:, 1], cut + high)])
        begins = (0, 0) if low == 0 else (len(a) - len(near) + i[-1], wi[-1]) if len(i) else None
        ends = (len(window), len(b)) if high == len(b_text) else (wj[0], j[0]) if len(j) else None
        if begins and ends and begins[1] <= ends[0]:
            return a_text + b_text, np.concatenate([a[: begins[0]], window[begins[1] : ends[0]], b[ends[1] :]])
        size *= 2


def encode_long(enc: WordEncoder, pieces: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """Ids of the text that the pieces (text and tokens each) make up, joined as a tree."""
    while len(pieces) > 1:
        joined = [concatenate(enc, *pair) for pair in zip(pieces[::2], pieces[1::2], strict=False)]
        pieces = joined + pieces[len(joined) * 2 :]
    return pieces[0][1][:, 0]


def _encode_short(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        for whole in batches:
            texts = whole.column(1).fill_null("")
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(texts):
                size = max(1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_BYTES, side="right")) - at)
                columns = [whole.column(0).slice(at, size), *enc.encode_all(texts.slice(at, size))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])
                at += size
        enc.forget()

    return encode


def _encode_pieces(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        for batch in batches:
            tokens = [enc.tokens(t).tobytes() for t in batch.column("piece").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.binary())], names=[*batch.schema.names, "tokens"])

    return encode


def _join_pieces(path: str):
    def join(table: pa.Table) -> pa.Table:
        enc = encoder(path)
        table = table.sort_by("n")
        tokens = [np.frombuffer(t, dtype=np.int64).reshape(-1, 3) for t in table.column("tokens").to_pylist()]
        ids = encode_long(enc, list(zip(table.column("piece").to_pylist(), tokens, strict=True)))
        return pa.table(
            {
                "doc_id": table.column("doc_id").slice(0, 1),
                "ids": pa.array([ids.astype("<u4").tobytes()], pa.binary()),
                "decoded": pa.array([enc.decode(ids)], pa.string()),
            }
        )

    return join


def encode_documents(docs: DataFrame, tokenizer: str, *, long_chars: int = LONG_CHARS, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(doc_id, ids, decoded), one row for each row of ``docs`` (doc_id and text; other columns
    are not read).

    ``ids`` holds 32-bit little-endian token ids, without added special tokens; ``decoded`` is
    their text. Null and empty texts have no ids and decode to an empty text. Rows that repeat,
    and null doc_ids, stay. ``tokenizer`` is the path of a ``tokenizers`` file that every
    executor can read. Texts of more than ``long_chars`` code points are encoded in pieces.
    """
    schema = "doc_id long, ids binary, decoded string"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > long_chars, F.lit(False))
    short = docs.where(~is_long).mapInArrow(_encode_short(tokenizer), schema)

    n = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece_chars))).alias("n")
    rows = docs.where(is_long).withColumn("row", F.monotonically_increasing_id())
    pieces = rows.select("doc_id", "row", "text", n)
    pieces = pieces.select("doc_id", "row", "n", F.substring("text", (F.col("n") * piece_chars + 1).cast("int"), F.lit(piece_chars)).alias("piece"))
    pieces = written(pieces, "pieces").repartition("row", "n")
    pieces = pieces.mapInArrow(_encode_pieces(tokenizer), "doc_id long, row long, n long, piece string, tokens binary")
    return short.unionByName(pieces.groupBy("row").applyInArrow(_join_pieces(tokenizer), schema))


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-level tokenizer in ``folder``, TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with SHA-256 digests of its ids and decoded text."""
    encoded = encode_documents(read(spark, tables_dir, "documents"), word_tokenizer())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
