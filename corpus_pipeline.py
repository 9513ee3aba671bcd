"""From raw documents to packed training windows, one stage after another.

Every stage reads what the stage before it kept, and its result is stored, so a
failed run starts again at the last finished stage. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from costweave.llm.tokenizing import tokenizer_file
from costweave.session import stash
from costweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    model = toxicity.train(docs, read_table(spark, base, "labels"))
    return docs.where(~toxicity.is_toxic(F.col("text"), model))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, those of small sources up to twice, so that large sources weigh less."""
    return mixing.mix(docs, max_repetition=2.0).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of the documents in windows of 1024."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0))


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies), ("mixing", mix_sources),
          ("packing", pack_windows)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table of the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
