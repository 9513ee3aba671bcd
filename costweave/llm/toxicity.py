"""Toxicity scores from a factorization machine over hashed terms.

The model adds a weight for every term of a text and a learned interaction for
every pair of terms, so that an insult next to the mention of a group can count
for more than either alone. Terms are hashes of words; a text has a term or
not, whatever its length.
"""

from __future__ import annotations

import pickle
import string
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.common import map_arrow

# Lower-cases A-Z and turns ASCII punctuation into spaces.
CLEAN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                        string.ascii_lowercase.encode() + b" " * len(string.punctuation))

# Labelled rows used to fit the model, at most, half of them toxic if there are so many.
SAMPLE_ROWS = 12_000


def terms(text: bytes | None) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct words of a text."""
    return np.unique(np.fromiter(map(crc32, set((text or b"").translate(CLEAN).split())), np.uint32))


@dataclass
class FactorizationMachine:
    """``terms`` (sorted hashes) with a weight and ``rank`` factors each, and a bias."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def margins(self, index: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of documents whose known terms are ``index[starts[k]:starts[k + 1]]``, and their factor sums."""
        held = self.factors[index]
        sums = segment_sums(held, starts)
        pairs = (sums**2 - segment_sums(held**2, starts)).sum(axis=1) / 2
        return self.bias + segment_sums(self.weights[index][:, None], starts)[:, 0] + pairs, sums

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for term arrays."""
        index, starts = self.known(documents)
        return 1 / (1 + np.exp(-np.clip(self.margins(index, starts)[0], -50, 50)))

    def known(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the documents' terms in the model, one after another, and where each document starts."""
        flat = np.concatenate([*documents, np.zeros(0, np.uint32)])
        owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        at = np.minimum(np.searchsorted(self.terms, flat), max(0, len(self.terms) - 1))
        hit = self.terms[at] == flat if len(self.terms) else np.zeros(len(flat), bool)
        return at[hit], np.searchsorted(owner[hit], np.arange(len(documents) + 1))


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between consecutive ``starts``; zero for an empty segment."""
    out = np.zeros((len(starts) - 1, values.shape[1]), values.dtype)
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, starts[full], axis=0)
    return out


def fit(documents: list[np.ndarray], labels: np.ndarray, rank: int = 4, min_documents: int = 4, max_terms: int = 1 << 16,
        steps: int = 150, rate: float = 0.05, sparsity: float = 1e-3, seed: int = 5) -> FactorizationMachine:
    """Fit by full-batch Adam on the log loss, both classes weighing the same.

    After each step weights, and each term's factors as a group, are pulled to
    zero by ``sparsity``, so the many terms that tell nothing have no say in
    long texts. Terms of fewer than ``min_documents`` documents are left out.
    """
    found, seen = np.unique(np.concatenate([*documents, np.zeros(0, np.uint32)]), return_counts=True)
    common = np.argsort(-seen, kind="stable")[:max_terms]
    kept = np.sort(found[common[seen[common] >= min_documents]])
    draw = np.random.default_rng(seed)
    model = FactorizationMachine(kept, np.zeros(len(kept)), draw.normal(0, 0.1, (len(kept), rank)), 0.0)
    toxic = labels == 1
    if not len(kept) or toxic.all() or not toxic.any():
        model.factors[:] = 0
        model.bias = float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 1)))
        return model
    importance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    index, starts = model.known(documents)
    owner = np.repeat(np.arange(len(documents)), np.diff(starts))
    order = np.argsort(index, kind="stable")
    by_term = np.searchsorted(index[order], np.arange(len(kept) + 1))
    owner_by_term = owner[order]
    params = np.column_stack([model.weights, model.factors]).astype(np.float32)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        model.weights, model.factors = params[:, 0], params[:, 1:]
        margin, sums = model.margins(index, starts)
        error = importance * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic)
        totals = segment_sums((error[:, None] * np.column_stack([np.ones(len(error)), sums])).astype(np.float32)[owner_by_term], by_term)
        slope = totals
        slope[:, 1:] -= model.factors * totals[:, :1]
        model.bias -= rate * error.sum() * 4
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        speed = rate / (np.sqrt(second / (1 - 0.999**step)) + 1e-5)
        params = params - speed * first / (1 - 0.9**step)
        pull = speed.mean(axis=1) * sparsity
        params[:, 0] = np.sign(params[:, 0]) * np.maximum(0, np.abs(params[:, 0]) - speed[:, 0] * sparsity)
        length = np.sqrt((params[:, 1:]**2).sum(axis=1)) + 1e-12
        params[:, 1:] *= np.maximum(0, 1 - pull / length)[:, None]
    used = np.abs(params).sum(axis=1) > 0
    return FactorizationMachine(kept[used], params[used, 0], params[used, 1:], model.bias)


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit the model on the documents of at most ``sample_rows`` rows of ``labels`` (``id_col``, ``label_col`` 0 or 1).

    The labelled ids are drawn by their hash, other labels and NULL left out.
    The sample is bounded, so it is broadcast to the documents and the fit runs
    in one task; only the model comes back. Without labels no text counts as toxic.
    """
    def drawn(label: int, size: int) -> DataFrame:
        own = labels.where(F.col(label_col) == label).select(F.col(id_col).alias("_id"), F.lit(label).alias("label"))
        return own.orderBy(F.xxhash64("_id"), "_id").limit(size)

    chosen = drawn(1, sample_rows // 2).unionByName(drawn(0, sample_rows - sample_rows // 2))
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen), "_id").select("text", "label").limit(sample_rows)

    def run(batches):
        documents, labels = [], []
        for batch in batches:
            documents += [terms(text.as_py()) for text in batch.column(0)]
            labels += batch.column(1).to_pylist()
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit(documents, np.array(labels)))], pa.binary())})
    fitted = sample.coalesce(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted.model) if fitted else fit([], np.zeros(0))


def score(documents: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) of its whole text; NULL is empty text."""
    def rows(batch):
        yield {"doc_id": batch.column(0), "score": model.scores([terms(text.as_py()) for text in batch.column(1)])}
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return map_arrow(source, rows, "doc_id long, score double")


def is_toxic(text: Column, model: FactorizationMachine, threshold: float = 0.5) -> Column:
    """Whether a text's score reaches ``threshold``; false for NULL."""
    @F.arrow_udf("boolean")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores([terms(t.as_py()) for t in texts.cast(pa.binary())]) >= threshold)
    return judge(F.coalesce(text, F.lit("")))
