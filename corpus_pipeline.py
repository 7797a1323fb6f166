"""Turn raw documents into a training set: language, near duplicates, personal data, mixture and pieces.

``run`` applies the stages in order. Each stage reads what the one before wrote, so a failed run can go on from there.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.common import stored, word_count
from breachlens.llm.language_id import UNDETERMINED, held_out, identify, train
from breachlens.llm.mixing import mix
from breachlens.llm.pseudonyms import pseudonymise
from breachlens.llm.sampled_pieces import encode
from breachlens.llm.simhash import keep_one_each
from breachlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a language, which becomes their label; those without a letter go."""
    found = identify(docs, train(docs.where(~held_out(docs["doc_id"]))))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*[
        F.col("lang_pred").alias("lang") if c == "lang" else F.col("row")[c].alias(c)
        for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose fingerprints link."""
    return keep_one_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str, key: str | None = None) -> DataFrame:
    """The documents with personal data replaced by pseudonyms, and their length measured again.

    Without a secret key, one is drawn and forgotten: equal values are then linked within this run alone.
    """
    return pseudonymise(docs, key or secrets.token_hex()).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents repeated or left out so that every source comes near its target."""
    return mix(docs, word_count(docs["text"]))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with the pieces of their texts. Repeats of a document are cut in the same way."""
    return encode(docs, docs["doc_id"])


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixture", mix_sources),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """All stages over the table of documents. ``key`` is the secret of the pseudonyms, for links across runs."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        keyed = {"key": key} if stage is replace_personal_data else {}
        docs = stored(stage(spark, docs, tables, **keyed), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
