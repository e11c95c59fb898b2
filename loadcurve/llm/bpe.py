"""Byte-level BPE encoding and decoding of whole texts.

The tiktoken library encodes with a local rank file.  Long texts are cut first
where a word ends and white space begins: no match of the split pattern spans
such a place and none looks behind it, so the pieces give the same tokens as the
whole while the encoder's memory stays bounded.  Very long runs of white space are a
single match, which the library's pattern search cannot take; they are merged directly.
Decoding joins the tokens' raw bytes and never passes through text, so it is exact for
any id sequence.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from loadcurve.llm.tables import read_table
from loadcurve.llm.words import slices

# The pattern that the rank files were made with.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 100_000

# A letter, digit or mark followed by an ASCII blank.
_SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])(?=[ \n])")
# White space that the split pattern would match only with a very deep search.
LONG_BLANK = 50_000
_LONG_BLANK = regex.compile(r"\p{White_Space}{%d,}" % LONG_BLANK)
DECODED_IDS = 1 << 16


def rank_file(folder: str | None = None) -> bytes:
    """Contents of the rank file in ``folder`` (by default the one TOKENIZER_DIR names).

    The driver reads the file and sends its contents with the tasks (under a
    megabyte), so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


class Codec:
    """An encoder for one rank file."""

    def __init__(self, ranks: bytes) -> None:
        lines = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        size = max(table.values()) + 1
        self.token_bytes = [b""] * size
        for token, rank in table.items():
            self.token_bytes[rank] = token
        self.token_lengths = np.array([len(t) for t in self.token_bytes], dtype=np.int64)

    def encode(self, text: str | None, piece_chars: int = PIECE_CHARS) -> np.ndarray:
        """Token ids of ``text``; none for null."""
        parts, at = [np.zeros(0, dtype=np.uint32)], 0
        text = text or ""
        for blank in _LONG_BLANK.finditer(text) if len(text) >= LONG_BLANK else ():
            # The last blank before a word is matched with the word or on its own.
            end = blank.end() - (blank.end() < len(text))
            parts += self._encode_pieces(text[at:blank.start()], piece_chars)
            parts.append(np.array(self._encoding._encode_single_piece(text[blank.start():end]), dtype=np.uint32))
            at = end
        parts += self._encode_pieces(text[at:], piece_chars)
        return np.concatenate(parts)

    def _encode_pieces(self, text: str, size: int) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(p, disallowed_special=()) for p in pieces(text, size) if p]

    def decode_parts(self, ids: np.ndarray) -> Iterator[bytes]:
        """The bytes that the ids stand for, in parts of bounded size."""
        table = self.token_bytes
        for a in range(0, len(ids), DECODED_IDS):
            yield b"".join([table[i] for i in ids[a:a + DECODED_IDS].tolist()])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self.decode_parts(ids))

    def round_trip(self, text: str | None, ids: np.ndarray) -> tuple[bool, str]:
        """Whether the ids decode to the text's own bytes, and the SHA-256 of the decoded bytes."""
        own, at, same, digest = (text or "").encode(), 0, True, hashlib.sha256()
        for part in self.decode_parts(ids):
            digest.update(part)
            same = same and own.startswith(part, at)
            at += len(part)
        return same and at == len(own), digest.hexdigest()


@functools.lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    """One encoder per worker process and rank file."""
    return Codec(ranks)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` at safe places, the first at or after every ``size`` characters."""
    at = 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode_documents(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``exact`` to every row; a null text has an empty array.

    ``exact`` tells whether the ids decode to the text's own bytes.  Any columns of these
    names are replaced.  Rows are independent, so the work needs
    no shuffle and a lost task is simply run again.
    """
    ranks, added = rank_file(folder), ("token_ids", "exact")
    kept = [f for f in docs.schema.fields if f.name.lower() not in added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = codec(ranks)
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            ids = [run.encode(t) for t in texts]
            exact = [run.round_trip(t, i)[0] for t, i in zip(texts, ids)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = pa.array(np.concatenate(ids).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.ListArray.from_arrays(pa.array(ends), flat),
                 pa.array(exact, pa.bool_())], [*(f.name for f in kept), *added])

    schema = StructType([*kept]).add("token_ids", ArrayType(IntegerType())).add("exact", BooleanType())
    return docs.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Columns: ``doc_id``; ``n_tokens``; ``ids_sha256`` over the ids as little-endian
    unsigned 32-bit integers; ``decoded_sha256`` over the decoded bytes; and
    ``exact``, whether these are the text's own bytes.  A null text is empty.
    """
    ranks = rank_file(folder)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = codec(ranks)
        for batch in slices(batches):
            n, ids_sha, text_sha, exact = [], [], [], []
            for text in batch.column("text").to_pylist():
                ids = run.encode(text)
                same, decoded = run.round_trip(text, ids)
                n.append(len(ids))
                ids_sha.append(hashlib.sha256(ids.astype("<u4")).hexdigest())
                text_sha.append(decoded)
                exact.append(same)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string()), pa.array(exact, pa.bool_())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "exact"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean")


def corpus_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole corpus, as a check of what a training run would read."""
    return token_digests(read_table(spark, folder, "documents"))
