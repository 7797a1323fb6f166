"""Sampled SentencePiece segmentations that decode to the very same text.

Each word is cut into pieces at random, in proportion to the probability of the whole segmentation: the forward
algorithm sums over all cuts up to each place, and a segmentation is drawn backward from the word's end. The
draws depend on the row's key and the place in its text alone, so a rerun gives the same pieces, however rows
are spread over tasks.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from breachlens.llm.pieces import (SPACE_MARK, Lattice, Vocabulary, distinct_words, load_vocabulary,
                                   rank_probabilities, text_blocks, text_codes)
from breachlens.sources.tables import read_table

BLOCK_CHARACTERS = 1_000_000
ESCAPED_MARK = 0x110000


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 by mixing the bits of 64-bit seeds."""
    x = seeds + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


def sample_pieces(vocabulary: Vocabulary, p: np.ndarray, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and the number of pieces of each text.

    A word starts where spaces start, and takes the spaces before it along. Characters that are no piece become their UTF-8 bytes, as does the mark that stands for a
    space, where a text has it itself.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = text_codes("".join(texts)).copy()
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    space, marks = codes == 0x20, codes == SPACE_MARK
    codes[space], codes[marks] = SPACE_MARK, ESCAPED_MARK
    begins = np.cumsum(sizes) - sizes
    first = space & ~np.append(False, space[:-1])
    first[begins[sizes > 0]] = True
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(codes))
    seeds, text_of = keys.astype(np.int64).view(np.uint64) * np.uint64(0xA24BAED4963EE407), np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    chosen = np.full(len(codes), -1, np.int32)
    for words in distinct_words(codes, starts, lengths):
        lattice = Lattice(vocabulary, words.codes)
        sums, by_piece = lattice.forward(p), np.append(p, 0.0)
        end_at = np.full(len(words.starts), words.length)
        for end in range(words.length, 0, -1):
            here = np.flatnonzero(end_at == end)
            if not len(here):
                continue
            arcs = lattice.arcs(end)
            shares = np.cumsum(lattice.last_pieces(end, sums, by_piece), axis=0)
            word, at = words.which[here], words.starts[here]
            text = text_of[at]
            draw = _uniform(seeds[text] + (at + end - begins[text]).astype(np.uint64)) * shares[-1][word]
            arc = np.minimum((draw >= shares[:, word]).sum(axis=0), len(arcs) - 1)
            begin = np.array([start for start, _ in arcs])[arc]
            chosen[at + begin] = np.array([piece for _, piece in arcs])[arc, word]
            end_at[here] = begin
    return _with_bytes(vocabulary, codes, chosen, text_of, len(texts))


def _with_bytes(vocabulary: Vocabulary, codes: np.ndarray, chosen: np.ndarray, text_of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The chosen pieces in order, with unknown characters as bytes."""
    places = np.flatnonzero(chosen >= 0)
    ids = chosen[places]
    unknown = np.flatnonzero(ids == len(vocabulary.pieces))
    if not len(unknown):
        return ids, np.bincount(text_of[places], minlength=n)
    kinds, which = np.unique(codes[places[unknown]], return_inverse=True)
    encoded = [chr(SPACE_MARK if c == ESCAPED_MARK else c).encode("utf-8", "surrogatepass") for c in kinds]
    count = np.ones(len(ids), np.int64)
    count[unknown] = np.array([len(e) for e in encoded])[which]
    begin = np.cumsum(count) - count
    spread = np.repeat(ids, count)
    table = np.array([[*e, 0, 0, 0][:4] for e in encoded])
    for i in range(4):
        some = count[unknown] > i
        spread[begin[unknown[some]] + i] = vocabulary.byte_ids[table[which[some], i]]
    return spread, np.bincount(text_of[places], count, n).astype(np.int64)


def piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """UTF-8 bytes that each id stands for."""
    found = [p.replace(chr(SPACE_MARK), " ").encode() for p in vocabulary.pieces]
    for b, i in enumerate(vocabulary.byte_ids):
        found[i] = bytes([b])
    return found


def encode(docs: DataFrame, key: Column, text: str = "text", to: str = "pieces", vocabulary: str | None = None) -> DataFrame:
    """Add the sampled piece ids of every text in an array column; a column of that name is replaced.

    Null texts have null pieces, empty ones an empty array. Rows with equal key and text get equal pieces.
    """
    pieces = load_vocabulary(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, rank_probabilities(pieces)))

    @F.arrow_udf(ArrayType(IntegerType()))
    def sample(texts: pa.Array, keys: pa.Array) -> pa.Array:
        vocabulary, p = shared.value
        all_texts, seeds = [t or "" for t in texts.to_pylist()], keys.to_numpy(zero_copy_only=False)
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for first, last in text_blocks(all_texts, BLOCK_CHARACTERS):
            found = sample_pieces(vocabulary, p, all_texts[first:last], seeds[first:last])
            ids.append(found[0])
            counts.append(found[1])
        offsets = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()),
                                        mask=texts.is_null())
    # Declared nondeterministic so that a later use of the column does not run the sampling a second time.
    return docs.withColumn(to, sample.asNondeterministic()(docs[text], F.xxhash64(key)))


def decode(docs: DataFrame, pieces: str = "pieces", to: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add the text of an array of piece ids; a column of that name is replaced. Null pieces give null."""
    shared = docs.sparkSession.sparkContext.broadcast(piece_bytes(load_vocabulary(vocabulary)))

    @F.arrow_udf(StringType())
    def join(column: pa.Array) -> pa.Array:
        parts = pa.array(shared.value, pa.binary()).take(column.flatten())
        ends = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        places = np.frombuffer(parts.buffers()[1], np.int32)[ends] if len(parts) else np.zeros(len(ends), np.int32)
        whole = pa.Array.from_buffers(pa.string(), len(column), [None, pa.py_buffer(places), parts.buffers()[2]])
        return pa.compute.if_else(column.is_valid(), whole, None)
    return docs.withColumn(to, join(docs[pieces]))


def encoded_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Sampled pieces of every document, their number, and whether they decode to the document's text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    coded = decode(encode(docs, docs["doc_id"], vocabulary=vocabulary), to="decoded", vocabulary=vocabulary)
    return coded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))
