"""Match the tokens of two tokenizers over the same texts.

Both tokenizers encode the whole text. Where tokens of both end at the same byte and both go on with a token that begins
with a space, the text is cut into windows, mostly of one word. Each window is aligned by its token ids alone, so the
alignment of a window seen before is looked up. Within a window, tokens that end at the same byte close a group.

Two tokens that end together cover the same bytes, so one is the end of the other. That bounds the number of different
pairs by the bytes of both vocabularies, however large the corpus is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from breachlens.llm.byte_pairs import byte_pairs, read_ranks
from breachlens.llm.common import stored
from breachlens.llm.pieces import text_blocks
from breachlens.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
BLOCK_CHARACTERS = 500_000
WINDOWS_KEPT = 1 << 17
LONGEST_KEPT = 100
GROUPS = "left array<int>, right array<int>, left_ends array<int>, right_ends array<int>, groups string"


class Aligner:
    """Aligns texts under byte pairs (left) and pieces (right)."""

    def __init__(self, ranks: bytes, model: bytes):
        self.left = byte_pairs(ranks)
        self.right = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.right_bytes = []
        for i in range(self.right.get_piece_size()):
            piece = self.right.id_to_piece(i)
            self.right_bytes.append(bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode())
        tokens = self.left.tokens, self.right_bytes
        self.lengths = [np.array([len(t) for t in side]) for side in tokens]
        self.marked = [np.array([t.startswith(b" ") for t in side]) for side in tokens]
        self.digits = np.array([b"%d" % i for i in range(max(map(len, tokens)))])[:, None].view(np.uint8)
        self.known: dict[bytes, tuple] = {}

    def windows(self, ids: list[np.ndarray], starts: list[np.ndarray], spans: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """For each window, the numbers of left and right tokens of its groups as packed 32-bit numbers."""
        after = [np.cumsum(span) for span in spans]
        tokens = [np.repeat(start - stop + span, span) + np.arange(stop[-1]) for start, span, stop in zip(starts, spans, after)]
        _, *last = np.intersect1d(*(np.cumsum(lengths[i[own]]) for lengths, i, own in zip(self.lengths, ids, tokens)),
                                  assume_unique=True, return_indices=True)
        sizes = [np.diff(at, prepend=-1).astype(np.int32).tobytes() for at in last]
        stops = (4 * np.searchsorted(last[0], after[0])).tolist()
        return [(sizes[0][i:j], sizes[1][i:j]) for i, j in zip([0, *stops], stops)]

    def group_sizes(self, ids: list[np.ndarray], cuts: list[np.ndarray]) -> list[np.ndarray]:
        """Numbers of left and right tokens of all groups, given the token places that windows start at and the end.

        A window with a single token on one side is one group. The others are looked up by their ids, and those not seen
        before are aligned.
        """
        spans = [np.diff(cut) for cut in cuts]
        mixed = np.flatnonzero((spans[0] > 1) & (spans[1] > 1))
        left, right = (i.tobytes() for i in ids)
        keys = [left[i:j] + b"|" + right[k:m] for i, j, k, m in zip(*((4 * cut[mixed + late]).tolist() for cut in cuts for late in (0, 1)))]
        found = list(map(self.known.get, keys))
        if new := {keys[n]: n for n, entry in enumerate(found) if entry is None}:
            some = mixed[list(new.values())]
            new = dict(zip(new, self.windows(ids, [cut[some] for cut in cuts], [span[some] for span in spans])))
            found = [entry or new[key] for key, entry in zip(keys, found)]
            if len(self.known) > WINDOWS_KEPT:
                self.known.clear()
            self.known.update((key, entry) for key, entry in new.items() if len(key) <= LONGEST_KEPT)
        own = list(zip(*found)) or [(), ()]
        groups = np.ones(len(spans[0]), np.int64)
        groups[mixed] = np.fromiter(map(len, own[0]), np.int64) // 4
        looked_up, sizes = np.repeat(np.isin(np.arange(len(groups)), mixed, assume_unique=True), groups), []
        for span, some in zip(spans, own):
            size = np.repeat(span, groups)
            size[looked_up] = np.frombuffer(b"".join(some), np.int32)
            sizes.append(size.astype(np.int32))
        return sizes

    def written(self, ids: list[np.ndarray], sizes: list[np.ndarray], stops: list[np.ndarray]) -> pa.StringArray:
        """The groups of each text as ``1,2|3;4|5,6``. ``stops`` are the ends of the texts in the tokens of both sides."""
        ends = [np.cumsum(s) for s in sizes]
        group = [np.repeat(np.arange(len(s)), s) for s in sizes]
        # The left tokens of a group follow the right ones of all groups before, and its right ones follow its left ones.
        places = np.arange(len(ids[0])) + (ends[1] - sizes[1])[group[0]], np.arange(len(ids[1])) + ends[0][group[1]]
        shown = np.zeros((len(ids[0]) + len(ids[1]), self.digits.shape[1] + 1), np.uint8)
        for place, own in zip(places, ids):
            shown[place, :-1] = self.digits[own]
        shown[:, -1] = ord(",")
        shown[places[0][ends[0] - 1], -1], shown[places[1][ends[1] - 1], -1] = ord("|"), ord(";")
        stop = stops[0] + stops[1]
        shown[stop[1:][np.diff(stop) > 0] - 1, -1] = 0
        offsets = np.append(0, np.cumsum((shown > 0).sum(axis=1)))[stop].astype(np.int32)
        return pa.StringArray.from_buffers(len(stop) - 1, pa.py_buffer(offsets), pa.py_buffer(shown[shown > 0]))

    def align(self, texts: list[str]) -> pa.StructArray:
        """Token ids and groups of each text. A text has none if its pieces don't stand for it and a space before it.

        All texts are one row of tokens here: each begins with a space, and so with a new window.
        """
        sides = [], []
        for text, right in zip(texts, self.right.encode(texts, num_threads=1)):
            whole = " " + text
            same = bool(text) and b"".join(map(self.right_bytes.__getitem__, right)) == whole.encode()
            sides[0].append(self.left.encode(whole) if same else [])
            sides[1].append(right if same else [])
        ids = [np.fromiter(chain.from_iterable(side), np.int32) for side in sides]
        stops = [np.cumsum([0, *map(len, side)]) for side in sides]
        starts = [np.cumsum(lengths[i]) - lengths[i] for lengths, i in zip(self.lengths, ids)]
        at_space = [np.flatnonzero(marked[i]) for marked, i in zip(self.marked, ids)]
        _, *shared = np.intersect1d(*(start[at] for start, at in zip(starts, at_space)), assume_unique=True, return_indices=True)
        cuts = [np.append(at[some], len(i)) for at, some, i in zip(at_space, shared, ids)]
        sizes = self.group_sizes(ids, cuts)
        groups = np.searchsorted(np.cumsum(sizes[0]), stops[0], side="right")
        ends = [(np.cumsum(size) - np.repeat(stop[:-1], np.diff(groups))).astype(np.int32) for size, stop in zip(sizes, stops)]
        lists = [pa.ListArray.from_arrays(pa.array(stop.astype(np.int32)), pa.array(values))
                 for stop, values in zip([*stops, groups, groups], [*ids, *ends])]
        return pa.StructArray.from_arrays([*lists, self.written(ids, sizes, stops)], ["left", "right", "left_ends", "right_ends", "groups"])


@lru_cache(maxsize=2)
def aligner(ranks: bytes, model: bytes) -> Aligner:
    """The aligner for two vocabularies, built once in each process."""
    return Aligner(ranks, model)


def align(docs: DataFrame, text: str = "text", to: str = "aligned", vocabularies: str | None = None) -> DataFrame:
    """Add a struct with the token ids of both tokenizers and their groups; a column of that name is replaced.

    ``left`` are byte pairs of the text after a space, ``right`` are pieces. ``left_ends`` and ``right_ends`` say after how
    many tokens each group ends, ``groups`` shows them as ``1,2|3;4|5,6``. Null and empty texts have no tokens, and neither have
    texts that the pieces change. ``vocabularies`` is the folder with both vocabularies.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECES), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((read_ranks(folder), file.read()))

    kept = docs.drop(to)
    names = [*kept.columns, to]

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            for first, last in text_blocks(texts, BLOCK_CHARACTERS):
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:-1], tool.align(texts[first:last])], names)
    schema = StructType([*kept.schema.fields, StructField(to, StructType.fromDDL(GROUPS))])
    return docs.select(*[docs[c] for c in kept.columns], docs[text].alias("text to align")).mapInArrow(groups, schema)


def linked(side: str, aligned: str = "aligned") -> Column:
    """The last token of every group on the ``left`` or ``right`` side. The tokens in one place of both arrays end together."""
    tokens = F.col(f"{aligned}.{side}")
    return F.transform(f"{aligned}.{side}_ends", lambda end: F.get(tokens, end - 1))


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of tokens ends together: left_id, right_id, links. ``links`` has arrays left and right."""
    pairs = links.select(F.explode(F.arrays_zip("left", "right")).alias("pair"))
    return pairs.groupBy(F.col("pair.left").alias("left_id"), F.col("pair.right").alias("right_id")).agg(F.count("*").alias("links"))


def rate_links(links: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """For each row, how many of its links are the most frequent of their right token, and the sum of all their counts.

    ``links`` has arrays left and right and a unique key, and ``counts`` the link counts of a corpus with these rows. Counts
    are bounded by the vocabularies, and so are broadcast. Rows without links are left out.
    """
    best = F.col("links") == F.max("links").over(Window.partitionBy("right_id"))
    rated = F.broadcast(counts.withColumn("best", best.cast("int")))
    pairs = links.select(key, F.explode(F.arrays_zip("left", "right")).alias("pair"))
    return (pairs.join(rated, (F.col("pair.left") == rated["left_id"]) & (F.col("pair.right") == rated["right_id"]))
            .groupBy(key).agg(F.sum("best").alias("n_best"), F.sum("links").alias("count_sum")))


def aligned_documents(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its links are in the whole corpus."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    digest = F.when(F.col("aligned.groups") == "", "").otherwise(F.sha2("aligned.groups", 256))
    size = lambda column: F.size(column).cast("long")
    links = stored(align(docs, vocabularies=vocabularies).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), size("aligned.left").alias("n_a"), size("aligned.right").alias("n_b"), size("aligned.left_ends").alias("n_groups"),
        linked("left").alias("left"), linked("right").alias("right"), digest.alias("groups_sha256")), "aligned")
    number = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    rated = rate_links(links, link_counts(links), "row")
    return links.drop("left", "right").join(rated, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), number("n_best"), number("count_sum"), "groups_sha256")
