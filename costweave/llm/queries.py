"""Jobs over the document tables of a folder; each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.llm import (exact_dedup, hidden_markov, main_text, mixing, near_dedup, packing, site_lines, token_files, toxicity,
                           whitening)
from costweave.llm.common import fold
from costweave.llm.tokenizing import tokenizer_file
from costweave.session import scratch_path
from costweave.sources.tables import read_table


def duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all documents: which row each text keeps, and the size of its group."""
    return exact_dedup.duplicate_groups(read_table(spark, base, "documents"))


def packed_windows(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into windows of 1024 ids: the place of every piece, and a checksum of its ids."""
    pieces = packing.token_pieces(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    light = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(light)


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents into token files and read them back: place, length and checksum of each one's ids."""
    path = scratch_path(spark, "token_files")
    token_files.write_tokens(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), 2, path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles, and the document each group keeps."""
    return near_dedup.near_duplicate_groups(read_table(spark, base, "documents"), width=2, percent=80)


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log-probabilities of all documents under a hidden Markov model trained on six sevenths of them."""
    documents = read_table(spark, base, "documents")
    return hidden_markov.score_texts(documents, fold(F.col("doc_id"), 7) == 2)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents, from the labels of four fifths of them."""
    documents = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scores = toxicity.score(documents, toxicity.train(documents, labels))
    return scores.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def site_line_report(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of all pages without the lines that a large share of their site repeats."""
    pages = read_table(spark, base, "pages")
    text = pages.select("page_id", "url", site_lines.visible_lines(F.col("html")).alias("text"))
    return site_lines.drop_site_lines(text)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """A training stream over all documents in which small sources are read up to twice."""
    return mixing.mix(read_table(spark, base, "documents"), max_repetition=2.0).select("doc_id", "source", "pass_no", "position")


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings along their 32 widest components, one row for each of them."""
    blocks = whitening.grid_blocks(read_table(spark, base, "embeddings"), scale=64)
    model = whitening.fit(blocks, components=32)
    shares = F.array(*[F.lit(float(share)) for share in model.explained]) if model else F.array().cast("array<double>")
    rows = whitening.whiten(blocks, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                       "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                       F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page and its length."""
    texts = main_text.extract_main_text(read_table(spark, base, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
