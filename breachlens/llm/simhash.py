"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if it is set in more than half the hashes of a document's word shingles.
Documents whose fingerprints differ in few bits are linked, and linked documents form groups.

Links are found in BK-trees, whose children hang under the integer Hamming distance to their parent, so
that a search follows only the edges within the radius. One tree over all fingerprints would grow with the
corpus, so the trees are sharded: the 64 bits are cut into blocks, and two fingerprints within the radius
agree in all blocks but as many as the radius has bits. Every choice of blocks that may agree makes a shard of
the fingerprints equal in them, and each shard's tree is built and searched in the task that holds the shard.
No link is lost. A tree returns the links that connect its groups, at most one per fingerprint, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.common import stored
from breachlens.llm.components import component_roots
from breachlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SPARE_BLOCKS = 4
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text as a signed number; 0 for a null text or one without a word.

    Words are split at ASCII white space with A-Z in lower case. A text of fewer words than a shingle is
    one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each)))) if len(words) >= words_each else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_each: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words_each) for t in texts], dtype="int64")
    return of_texts(text)


class BKTree:
    """Fingerprints by Hamming distance, and the groups that their links within the radius make."""

    def __init__(self, first: int, radius: int):
        self.first, self.radius = first, radius
        self.children: dict[int, dict[int, int]] = {first: {}}
        self.parent = {first: first}

    def group(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def add(self, x: int) -> list[int]:
        """Insert x, and return one fingerprint within the radius from each group that x joins."""
        if x in self.children:
            return []
        self.parent[x] = x
        joined, radius, todo = [], self.radius, [self.first]
        while todo:
            node = todo.pop()
            distance = (x ^ node).bit_count()
            if distance <= radius and self.group(node) != self.group(x):
                self.parent[self.group(node)] = self.group(x)
                joined.append(node)
            below = self.children[node]
            if len(below) <= 2 * radius:
                todo += [child for d, child in below.items() if abs(d - distance) <= radius]
            else:
                todo += [below[d] for d in range(distance - radius, distance + radius + 1) if d in below]
        node = self.first
        while True:
            below = self.children[node]
            nearer = below.setdefault((x ^ node).bit_count(), x)
            if nearer == x:
                break
            node = nearer
        self.children[x] = {}
        return joined


def _search(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within the shards of one partition, whose rows are sorted by shard."""
    last, tree = None, None
    for batch in batches:
        if last is not None:
            batch = pd.concat([last, batch])
        choice, shard, print_ = (batch[c].to_numpy() for c in ("choice", "shard", "print"))
        print_ = print_.astype(np.int64).view(np.uint64)  # Python counts the bits of a negative number's opposite
        same = (choice[1:] == choice[:-1]) & (shard[1:] == shard[:-1])
        links = []
        for i in np.flatnonzero(same):
            if i and not same[i - 1] or tree is None:
                tree = BKTree(int(print_[i]), radius)
            links += [(int(print_[i + 1]), other) for other in tree.add(int(print_[i + 1]))]
        if len(same) and not same[-1]:
            tree = None
        last = batch.iloc[-1:]
        if links:
            yield pd.DataFrame(np.array(links, dtype=np.uint64).view(np.int64), columns=["a", "b"])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` differing bits: a, b.

    ``prints`` has one column of distinct signed 64-bit fingerprints.
    """
    blocks = max_bits + SPARE_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(blocks), SPARE_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col(prints.columns[0])
    return (prints.select(value.alias("print"), F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "shard"))
            .repartition("choice", "shard").sortWithinPartitions("choice", "shard")
            .mapInPandas(lambda batches: _search(batches, max_bits), "a long, b long"))


def groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of every fingerprint: fingerprint, group.

    ``prints`` has distinct fingerprints; the group is the smallest fingerprint reachable over links.
    """
    prints = prints.toDF("fingerprint")
    roots = component_roots(fingerprint_links(prints, max_bits)).withColumnRenamed("vertex", "fingerprint")
    return prints.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("group"))


def keep_one_each(docs: DataFrame, text: str = "text", key: str = "doc_id", words_each: int = SHINGLE_WORDS,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest key (null keys last).

    All columns of ``docs`` are kept, whatever their names. Of repeated rows one stays. Documents without
    words have equal fingerprints, so one of them stays.
    """
    held = stored(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[key].alias("key"),
                              fingerprint(docs[text], words_each).alias("fingerprint"), F.monotonically_increasing_id().alias("place")), "near-duplicates")
    firsts = held.groupBy("fingerprint").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "place")).alias("first"))
    chosen = (firsts.join(groups(firsts.select("fingerprint"), max_bits), "fingerprint")
              .groupBy("group").agg(F.min("first").alias("first")).select("first.place"))
    return held.join(chosen, "place", "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and the smallest doc_id among its near duplicates, itself included."""
    docs = read_table(spark, tables, "documents")
    held = stored(docs.select("doc_id", fingerprint(docs["text"]).alias("fingerprint")), "fingerprints")
    firsts = held.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = firsts.join(groups(firsts.select("fingerprint")), "fingerprint")
    named = grouped.join(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "group")
    return held.join(named.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
