"""Byte-level BPE token ids of texts, and the bytes that ids stand for.

Texts are encoded by the tiktoken library with a local file of ranks. Its pattern matcher overflows on very long runs of
white space, so long texts are first cut where a match always ends, which leaves the ids as they are.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from breachlens.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
# Merges never cross the matches of this pattern, which belongs to the vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_TEXT = 100_000
_LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_TEXT},}}")
_WORD_END = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")


def read_ranks(path: str | None = None) -> bytes:
    """Content of a file of ranks: a file, or the folder that holds it; by default the folder named by TOKENIZER_DIR."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, RANKS) if os.path.isdir(path) else path, "rb") as file:
        return file.read()


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.coder = self._coder(PATTERN)

    def _coder(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        """The coder of runs of white space."""
        return self._coder(r"\s+")

    @cached_property
    def tokens(self) -> list[bytes]:
        """Bytes of every id."""
        return sorted(self.ranks, key=self.ranks.__getitem__)

    def encode(self, text: str) -> list[int]:
        """Ids of one text; strings of special tokens are plain text."""
        if len(text) <= LONG_TEXT:
            return self.coder.encode_ordinary(text)
        return [i for part, only_space in safe_parts(text) for i in (self.spaces if only_space else self.coder).encode_ordinary(part)]

    def decode(self, ids: list[int]) -> bytes:
        return self.coder.decode_bytes(ids)


@lru_cache(maxsize=2)
def byte_pairs(ranks: bytes) -> BytePairs:
    """The coder for the content of a file of ranks, built once in each process."""
    return BytePairs(ranks)


def safe_parts(text: str) -> Iterator[tuple[str, bool]]:
    """A text in parts that can be encoded one by one, and whether a part is one long run of white space.

    A match always ends between a character that is not white space and one that is. In a run of white space, one ends
    before the last character if more text follows.
    """
    done = 0
    for run in [*_LONG_SPACE.finditer(text), None]:
        stop = run.start() if run else len(text)
        while stop - done > LONG_TEXT and (end := _WORD_END.search(text, done + LONG_TEXT, stop)):
            yield text[done:end.start()], False
            done = end.start()
        if done < stop:
            yield text[done:stop], False
        if run:
            done = run.end() - (run.end() < len(text))
            yield text[stop:done], True


def encode(docs: DataFrame, text: str = "text", to: str = "ids", ranks: str | None = None) -> DataFrame:
    """Add the token ids of every text in an array column; a column of that name is replaced.

    Null texts have null ids, empty ones an empty array.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        coder, found, ends = byte_pairs(shared.value), array("i"), [0]
        for text in texts:
            found.extend(coder.encode(text.as_py() or ""))
            ends.append(len(found))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, np.int32)), mask=texts.is_null())
    # Declared nondeterministic so that a later use of the column does not encode a second time.
    return docs.withColumn(to, ids.asNondeterministic()(docs[text]))


def decode(docs: DataFrame, ids: str = "ids", to: str = "bytes", ranks: str | None = None) -> DataFrame:
    """Add the bytes of an array of token ids; a column of that name is replaced.

    Ids cut out of a text may stand for bytes that are no valid text, so the column is binary. Null arrays give null. An
    id that the vocabulary lacks is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    @F.arrow_udf(BinaryType())
    def joined(column: pa.Array) -> pa.Array:
        coder = byte_pairs(shared.value)
        return pa.array([coder.decode(row.as_py()) if row.is_valid else None for row in column], pa.binary())
    return docs.withColumn(to, joined(docs[ids]))


def little_endian(ids: Column) -> Column:
    """Ids as unsigned 32-bit numbers one after another, the compact form in which token files are stored."""
    @F.arrow_udf(BinaryType())
    def packed(column: pa.Array) -> pa.Array:
        return pa.array([row.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() if row.is_valid else None for row in column], pa.binary())
    return packed(ids)


def byte_pairs_of_documents(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the bytes that they decode to."""
    docs = read_table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = decode(encode(docs, ranks=ranks), ranks=ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(little_endian(F.col("ids")), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))
