"""Licence statements in texts, found over a positional index of rare words.

A template is a licence phrase or sentence. Document frequencies over the whole corpus tell which of its words
are rarest; those are its anchors. Where a text has an anchor, the template would start at the anchor's place less
its place in the template. The template stands there if enough of its words do, and all words of its key phrase.
Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.common import lower_ascii
from breachlens.sources.tables import read_table

# All but ASCII punctuation, spaces and capitals. Java finds this class many times faster than its complement negated.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
ANCHORS = 2
LEAST_SHARE = 0.7


@dataclass(frozen=True)
class Template:
    """Label, words of the licence statement, and the phrase in it that must stand in full."""

    label: str
    text: str
    key: str
    base: bool = False


# Names of licences and opening sentences of their published grants, in lower case without punctuation.
TEMPLATES = (
    Template("gpl", "gnu general public license", "gnu general public license", base=True),
    Template("apache", "apache license", "apache license", base=True),
    Template("cc-by", "cc by", "cc by", base=True),
    Template("mit", "mit license", "mit license", base=True),
    Template("agpl", "gnu affero general public license", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    # The name alone is enough, as in headings.
    Template("gpl-3.0", "gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2.0", "gnu general public license version 2", "gnu general public license version 2"),
    Template("apache-2.0", "apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("epl", "eclipse public license", "eclipse public license"),
    Template("bsl", "boost software license", "boost software license"),
    *(Template(label, name, name) for label, name in (
        ("bsd", "bsd 3 clause license"), ("bsd", "bsd 2 clause license"), ("gpl-3.0", "gplv3"), ("gpl-2.0", "gplv2"), ("lgpl", "lgplv3"),
        ("agpl", "agplv3"))),
    # What stands after the identifier mark in the heads of source files.
    *(Template(label, f"spdx license identifier {name}", f"spdx license identifier {name}") for label, name in (
        ("mit", "mit"), ("apache-2.0", "apache 2 0"), ("gpl-3.0", "gpl 3 0"), ("gpl-2.0", "gpl 2 0"), ("lgpl", "lgpl"), ("agpl", "agpl"),
        ("bsd", "bsd"), ("mpl", "mpl 2 0"), ("epl", "epl"), ("isc", "isc"), ("bsl", "bsl 1 0"), ("unlicense", "unlicense"))),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
             "permission is hereby granted free of charge"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             "with or without fee is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that",
             "redistribution and use in source and binary forms"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def words(text: Column) -> Column:
    """Runs of letters and digits, with A-Z in lower case; no words for null."""
    return F.regexp_extract_all(F.coalesce(lower_ascii(text), F.lit("")), F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, text: str = "text", templates=TEMPLATES) -> dict[str, int]:
    """Number of texts that hold each template word. The result is bounded by the words of the templates."""
    wanted = sorted({w for t in templates for w in t.text.split()})
    found = docs.select(F.explode(F.array_intersect(words(docs[text]), F.lit(wanted))).alias("word"))
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}


def _index(templates, frequencies: dict[str, int]) -> tuple[Column, list[str]]:
    """A posting for each anchor of each template, and all anchors.

    A posting has the anchor, its place, the template's words, and the places of the key phrase.
    """
    postings, anchors = [], set()
    for number, t in enumerate(templates):
        own, key = t.text.split(), t.key.split()
        begin = next(i for i in range(len(own)) if own[i:i + len(key)] == key)
        rarest = sorted(range(begin, begin + len(key)), key=lambda i: (frequencies.get(own[i], 0), i))
        for place in rarest[:1 if t.base else ANCHORS]:
            anchors.add(own[place])
            postings.append(F.struct(F.lit(number).alias("template"), F.lit(t.label).alias("label"), F.lit(t.base).alias("base"),
                                     F.lit(own[place]).alias("anchor"), F.lit(place).alias("place"), F.lit(own).alias("words"),
                                     F.lit(begin).alias("key_begin"), F.lit(begin + len(key)).alias("key_end")))
    return F.array(*postings), sorted(anchors)


def scan(docs: DataFrame, text: str = "text", templates=TEMPLATES, frequencies: dict[str, int] | None = None) -> DataFrame:
    """Licence places in every text: row (all columns of ``docs``), n_words, places.

    A place has template, label, base, start (in words, from 0) and share, the part of the template's words that
    stand there. ``frequencies`` default to those of ``docs``. Null and empty texts have no places.
    """
    frequencies = document_frequencies(docs, text, templates) if frequencies is None else frequencies
    postings, anchors = _index(templates, frequencies)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), words(docs[text]).alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(anchors), F.struct(w.alias("word"), i.alias("at")))),
                    lambda h: h.isNotNull())
    rows = rows.select("row", "words", F.when(F.arrays_overlap("words", F.lit(anchors)), hits).alias("hits"))

    def place(hit: Column, posting: Column) -> Column:
        start = hit["at"] - posting["place"]
        stands = F.transform(posting["words"], lambda w, i: F.coalesce(F.get("words", start + i) == w, F.lit(False)))
        key = F.slice(stands, posting["key_begin"] + 1, posting["key_end"] - posting["key_begin"])
        return F.struct(posting["template"].alias("template"), posting["label"].alias("label"), posting["base"].alias("base"),
                        start.cast("long").alias("start"), F.forall(key, lambda x: x).alias("whole_key"),
                        (F.size(F.filter(stands, lambda x: x)) / F.size(stands)).alias("share"))

    found = F.flatten(F.transform("hits", lambda h: F.transform(
        F.filter(postings, lambda p: p["anchor"] == h["word"]), lambda p: place(h, p))))
    good = F.filter(F.array_distinct(found), lambda x: x["whole_key"] & (x["share"] >= LEAST_SHARE))
    return rows.select("row", F.size("words").cast("long").alias("n_words"),
                       F.coalesce(good, F.filter(found, lambda x: F.lit(False)), F.array().cast(_place_type())).alias("places"))


def _place_type() -> str:
    return "array<struct<template:int,label:string,base:boolean,start:bigint,whole_key:boolean,share:double>>"


def licences_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of every document, with the number and the range of the places of the plain licence names."""
    found = scan(read_table(spark, tables, "documents").select("doc_id", "text"))
    base = F.filter("places", lambda x: x["base"])
    starts = F.transform(base, lambda x: x["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return found.select("row.doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda x: x["share"])), F.lit(0.0)).alias("score"))
