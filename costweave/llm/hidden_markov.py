"""A hidden Markov language model: Baum-Welch training and exact sequence likelihoods.

Words are emitted by latent states, and every word has emission counts of its
own, however rare it is. Texts are handled in chunks that know their own
vocabulary. In each training round chunks count, counts are added up in parts
of the vocabulary, and each chunk gets the sums of its own words back, so what
a task holds does not grow with the corpus. Counts travel as packed arrays.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.common import Rewritten, hashed, map_arrow, words

STATES = 12
# Words handled at once.
GROUP = 1 << 19
# Words of all chunks' vocabularies that are added up in one task, about.
PART_WORDS = 1 << 19
# Stands for the end of a text; no word hashes to it but by a chance of 2**-64.
END = np.uint64(0x5EED0FE4D)


@dataclass
class Model:
    """Probabilities of the first state, of state changes, and of symbols by state (one row per symbol)."""

    first: np.ndarray
    change: np.ndarray
    emit: np.ndarray


@dataclass
class Ladder:
    """Sequences laid out step by step, longest first, so that one operation advances all that are still running."""

    order: np.ndarray
    running: np.ndarray
    begins: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> Ladder:
        order = np.argsort(-lengths, kind="stable")
        ranked = lengths[order]
        steps = int(ranked[0]) if len(ranked) else 0
        running = np.searchsorted(-ranked, -np.arange(steps), "left")
        begins = np.cumsum(running) - running
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        step = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return cls(order, running, begins, begins[step] + np.repeat(rank, lengths))

    def spread(self, flat: np.ndarray) -> np.ndarray:
        """Reorder values given sequence after sequence into steps."""
        out = np.empty_like(flat)
        out[self.places] = flat
        return out


def log_likelihoods(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log-probability of each symbol sequence by the scaled forward recursion; 0 for an empty one."""
    ladder = Ladder.of(lengths)
    symbols = ladder.spread(symbols)
    logs, adding = np.empty(len(symbols)), np.ones_like(model.change)
    state = None
    for begin, n in zip(ladder.begins.tolist(), ladder.running.tolist(), strict=True):
        state = (model.first if state is None else state[:n] @ model.change) * model.emit.take(symbols[begin:begin + n], axis=0)
        scale = state @ adding
        state /= scale
        logs[begin:begin + n] = scale[:, 0]
    np.log(logs, out=logs)
    return np.bincount(np.repeat(np.arange(len(lengths)), lengths), logs[ladder.places], len(lengths))


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Baum-Welch counts of first states and state changes; then, step by step, the symbols and their states' shares.

    A product with a matrix of ones gives every state the sum over all states: numpy adds up and spreads such short
    rows several times slower.
    """
    ladder = Ladder.of(lengths)
    symbols = ladder.spread(symbols)
    emit = model.emit.take(symbols, axis=0)
    ahead, adding = np.empty_like(emit), np.ones_like(model.change)
    spans = [slice(b, b + n) for b, n in zip(ladder.begins.tolist(), ladder.running.tolist(), strict=True)]
    before = None
    for span in spans:
        state, emitted = ahead[span], emit[span]
        if before is None:
            state[:] = model.first
        else:
            np.matmul(before[:len(state)], model.change, out=state)
        state *= emitted
        scale = state @ adding
        state /= scale
        emitted /= scale
        before = state
    changes = np.zeros_like(model.change, np.float64)
    after = None
    for step in range(len(spans) - 1, 0, -1):
        back = emit[spans[step]]
        if after is not None:
            back[:len(after)] *= after
        before = ahead[spans[step - 1]][:len(back)]
        changes += before.T @ back
        after = back @ model.change.T
        # From here on ``ahead`` holds the states' posterior probabilities.
        before *= after
    return ahead[spans[0]].sum(axis=0), changes * model.change, symbols, ahead


def add_shares(total: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> None:
    """Add each symbol's ``shares`` to its row of ``total``, a few thousand symbols at once."""
    flat, states = total.reshape(-1), np.arange(total.shape[1])
    for at in range(0, len(symbols), 1 << 13):
        places = symbols[at:at + (1 << 13), None].astype(np.int64) * len(states) + states
        np.add.at(flat, places.ravel(), shares[at:at + (1 << 13)].astype(total.dtype).ravel())


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, an end mark after each text, and the texts' lengths with it."""
    tokens = [words(text.as_py()) for text in texts]
    lengths = np.array([len(t) + 1 for t in tokens], np.int64)
    flat = np.full(int(lengths.sum()), END, np.uint64)
    at = 0
    for own in tokens:
        flat[at:at + len(own)] = hashed(own)
        at += len(own) + 1
    return flat, lengths


def encode(texts: DataFrame) -> DataFrame:
    """Texts as ``symbols``: 32-bit positions in the vocabulary of their ``chunk``, commonest word first.

    Symbols are stored byte plane by byte plane, the highest last: those planes are nearly all zeros and compress
    to nothing. The first text of a chunk also has its ``vocabulary`` (word hashes) and their ``counts`` in the
    texts that are not held out.
    """
    def rows(batch):
        if not batch.num_rows:
            return
        flat, lengths = token_hashes(batch.column(3))
        vocabulary, symbols, seen = np.unique(flat, return_inverse=True, return_counts=True)
        order = np.argsort(-seen, kind="stable")
        rank = np.empty(len(order), "<u4")
        rank[order] = np.arange(len(order))
        symbols, vocabulary = rank[symbols], vocabulary[order]
        trained = np.repeat(~batch.column(2).to_numpy(zero_copy_only=False).astype(bool), lengths)
        counts = np.bincount(symbols[trained], minlength=len(vocabulary)).astype("<u4")
        ends, rest = np.cumsum(lengths), [None] * (batch.num_rows - 1)
        planes = [symbols[e - n:e].view(np.uint8).reshape(-1, 4).T.tobytes() for e, n in zip(ends, lengths, strict=True)]
        yield {"chunk": pa.array([batch.column(0)[0].as_py()] * batch.num_rows, pa.int64()),
               "doc_id": batch.column(1), "held_out": batch.column(2), "symbols": pa.array(planes, pa.binary()),
               "vocabulary": pa.array([vocabulary.tobytes(), *rest], pa.binary()),
               "counts": pa.array([counts.tobytes(), *rest], pa.binary())}
    return map_arrow(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text"), rows,
                     "chunk long, doc_id long, held_out boolean, symbols binary, vocabulary binary, counts binary")


def longest_first(texts: pa.Table) -> pa.Table:
    """Order texts by length, so that texts handled together end at about the same step."""
    return texts.take(np.argsort(-pc.binary_length(texts.column("symbols")).to_numpy(), kind="stable"))


def groups(column: pa.Array):
    """Symbol sequences in groups of about ``GROUP`` words: flat symbols and lengths. No text is cut."""
    held, size = [], 0
    for value in column:
        planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(4, -1)
        held.append(np.ascontiguousarray(planes.T).view("<u4")[:, 0])
        size += planes.shape[1]
        if size > GROUP:
            yield np.concatenate(held), np.array([len(p) for p in held], np.int64)
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.array([len(p) for p in held], np.int64)


def pack_shares(shares: np.ndarray) -> np.ndarray:
    """Shares between 0 and 1 as bytes, finest near 0."""
    return np.rint(255 * np.sqrt(shares)).astype(np.uint8)


def unpack_shares(packed: np.ndarray) -> np.ndarray:
    """The shares of ``pack_shares``; every row adds up to 1, or to 0 if it was all zeros."""
    shares = np.square(packed.astype(np.float32))
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), 1)


def drawn_shares(words: np.ndarray, states: int, seed: int) -> np.ndarray:
    """Uneven shares of the states to start from (gamma-distributed parts), from each word's hash alone."""
    mixed = words[:, None] ^ np.random.default_rng(seed).integers(1 << 63, size=2 * states, dtype=np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(factor)
    parts = -np.log(((mixed >> np.uint64(40)) + 1) / (1 << 24)) + 1e-9
    parts = parts[:, :states] + parts[:, states:]
    return parts / parts.sum(axis=1, keepdims=True)


@dataclass
class Trained:
    """What all words share: first states, state changes, words emitted by each state, and the corpus size.

    Every word is in one of ``parts`` parts by its hash. ``emitted`` is a stored
    table with one row per chunk and part: for the chunk's words of that part,
    in the order of its vocabulary, their corpus counts and the ``shares`` of
    those that each state is expected to have emitted.
    """

    first: np.ndarray
    change: np.ndarray
    mass: np.ndarray
    tokens: int
    words: int
    parts: int
    emitted: DataFrame | None

    def without_table(self) -> Trained:
        return replace(self, emitted=None)

    def of_chunk(self, vocabulary: np.ndarray, known: pa.Table, smoothing: float) -> tuple[Model, np.ndarray]:
        """The model of a chunk's vocabulary, and the words' corpus counts; ``known`` has the chunk's rows of ``emitted``.

        Each word counts once more than it was seen, spread over the states as
        all words are, and is smoothed towards its corpus share.
        """
        known = known.sort_by("part")
        order = np.argsort(vocabulary % np.uint64(self.parts), kind="stable")
        n, emit = np.empty(len(order), np.int64), np.empty((len(order), len(self.mass)))
        n[order] = joined(known.column("n"), "<i8")
        emit[order] = unpack_shares(joined(known.column("shares"), np.uint8).reshape(len(order), -1))
        share = self.mass / self.mass.sum()
        emit *= n[:, None]
        emit += share + smoothing * ((n + 1) / (self.tokens + self.words + 1))[:, None]
        emit /= self.mass + share * (self.words + 1) + smoothing
        return Model(self.first.astype(np.float32), self.change.astype(np.float32), emit.astype(np.float32)), n


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The numbers held by the binary values of a column, one value after another; NULLs have none."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(v.as_buffer(), kind) for v in column if v.is_valid)])


def by_part(chunk: int, vocabulary: np.ndarray, counts: np.ndarray, shares: np.ndarray, events: np.ndarray, parts: int) -> dict:
    """What a chunk has counted: one row for each part that has some of its words; one of them has the ``events``."""
    part = vocabulary % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    own = np.split(order, starts[1:])
    # Events go to different parts for different chunks, so that no part gets those of all.
    totals = [None] * len(own)
    totals[(chunk + (chunk >> 33)) % len(own)] = events
    packed = pack_shares(shares)
    return {"part": pa.array(found.astype(np.int64)), "chunk": pa.array([chunk] * len(own), pa.int64()),
            "words": pa.array([vocabulary[i].tobytes() for i in own], pa.binary()),
            "counts": pa.array([counts[i].tobytes() for i in own], pa.binary()),
            "shares": pa.array([packed[i].tobytes() for i in own], pa.binary()), "totals": pa.array(totals, pa.list_(pa.float64()))}


COUNTED = "part long, chunk long, words binary, counts binary, shares binary, totals array<double>"


def add_up(counted: DataFrame, states: int) -> DataFrame:
    """Add up the chunks' counts word by word, and answer each chunk with the sums of its own words.

    One more row for each part has ``totals``: its distinct words and tokens, the words emitted by each state, and
    the events of some chunks.
    """
    def rows(table: pa.Table) -> pa.Table:
        words, counts = joined(table.column("words"), np.uint64), joined(table.column("counts"), "<u4").astype(np.float64)
        shares = unpack_shares(joined(table.column("shares"), np.uint8).reshape(len(words), states)) * counts[:, None]
        distinct, at = np.unique(words, return_inverse=True)
        n = np.bincount(at, counts)
        sums = np.column_stack([np.bincount(at, shares[:, k]) for k in range(states)])
        packed = pack_shares(sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9))
        mass = n @ unpack_shares(packed)
        events = np.array([t.as_py() for t in table.column("totals") if t.is_valid]).reshape(-1, states * (states + 1)).sum(axis=0)
        ends = np.cumsum([len(v.as_buffer()) // 8 for v in table.column("words")])
        own = np.split(at, ends[:-1])
        return pa.table({"chunk": pa.array([*table.column("chunk").to_pylist(), None], pa.int64()),
                         "part": pa.array([table.column("part")[0].as_py()] * (len(own) + 1), pa.int64()),
                         "n": pa.array([*(n[i].astype("<i8").tobytes() for i in own), None], pa.binary()),
                         "shares": pa.array([*(packed[i].tobytes() for i in own), None], pa.binary()),
                         "totals": pa.array([*[None] * len(own), np.concatenate([[np.count_nonzero(n), n.sum()], mass, events])],
                                            pa.list_(pa.float64()))})
    return counted.groupBy("part").applyInArrow(rows, "chunk long, part long, n binary, shares binary, totals array<double>")


def by_chunk(encoded: DataFrame, emitted: DataFrame, rows, schema: str) -> DataFrame:
    """Apply ``rows`` to the texts of each chunk and the chunk's rows of ``emitted``.

    Chunks are small beside the work they make, so their tasks are numbered here instead of by size.
    """
    known = emitted.where("chunk is not null").drop("totals")
    chunks = encoded.where("vocabulary is not null").count()
    encoded = encoded.repartition(max(2 * encoded.sparkSession.sparkContext.defaultParallelism, chunks // 16), "chunk")
    return encoded.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(rows, schema)


def baum_welch(encoded: DataFrame, states: int = STATES, rounds: int = 6, seed: int = 3, smoothing: float = 50.0) -> Trained:
    """Train on the rows of ``encoded`` that are not held out: tasks count expected events and Spark adds them up.

    Only first states, state changes and totals come to the driver. A round's table is deleted after the next round.
    """
    owners = encoded.where("vocabulary is not null").select("chunk", "vocabulary", "counts")
    size = owners.agg(F.coalesce(F.sum(F.length("vocabulary")), F.lit(0))).first()[0] // 8
    parts = 1 + size // PART_WORDS
    trained = encoded.select("chunk", "held_out", F.when(~F.col("held_out"), F.col("symbols")).alias("symbols"), "vocabulary", "counts")

    def start(batch):
        for chunk, vocabulary, counts in zip(*batch.columns, strict=True):
            vocabulary = np.frombuffer(vocabulary.as_buffer(), np.uint64)
            yield by_part(chunk.as_py(), vocabulary, np.frombuffer(counts.as_buffer(), "<u4"), drawn_shares(vocabulary, states, seed),
                          np.zeros(states * (states + 1)), parts)

    def counting(model: Trained):
        def rows(texts: pa.Table, known: pa.Table) -> pa.Table:
            vocabulary, counts = joined(texts.column("vocabulary"), np.uint64), joined(texts.column("counts"), "<u4")
            own, _ = model.of_chunk(vocabulary, known, smoothing)
            total, first, changes = np.zeros((len(vocabulary), states)), np.zeros(states), np.zeros((states, states))
            for flat, lengths in groups(longest_first(texts.filter(pc.invert(texts.column("held_out")))).column("symbols")):
                begun, changed, symbols, emitting = expected_counts(own, flat, lengths)
                add_shares(total, symbols, emitting)
                first += begun
                changes += changed
            total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            return pa.table(by_part(texts.column("chunk")[0].as_py(), vocabulary, counts, total,
                                    np.concatenate([first, changes.ravel()]), parts))
        return rows

    change = np.full((states, states), 0.5 / states) + np.eye(states) * 0.5
    model = Trained(np.full(states, 1 / states), change, np.full(states, 1e-9), 0, 0, parts, None)
    table = Rewritten(encoded.sparkSession, "emitted_words")
    for step in range(rounds + 1):
        counted = (by_chunk(trained, model.emitted,
                            counting(model.without_table()), COUNTED) if step else map_arrow(owners, start, COUNTED))
        emitted = table.store(add_up(counted, states))
        totals = np.zeros(2 + states * (states + 2))
        for at, value in emitted.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect():
            totals[at] = value
        model = replace(model, words=int(totals[0]), tokens=int(totals[1]), mass=totals[2:2 + states] + 1e-9, emitted=emitted)
        if step:
            first, change = totals[2 + states:2 + 2 * states] + 1, totals[2 + 2 * states:].reshape(states, states) + 1
            model = replace(model, first=first / first.sum(), change=change / change.sum(axis=1, keepdims=True))
    return model


def score_texts(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES,
                rounds: int = 6, smoothing: float = 50.0) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    A text's tokens are its words (runs of characters other than ASCII white
    space, A-Z lower-cased) and one end; a NULL or empty text is one end.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by counts
    alone, one added to each) and ``score`` (the model's log10 probability).
    Repeated rows and ids are scored each; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             F.col(text_col).cast("binary").alias("text"))
    encoded = Rewritten(documents.sparkSession, "encoded_texts").store(encode(texts))
    trained = baum_welch(encoded, states, rounds, smoothing=smoothing)
    light = trained.without_table()

    def rows(texts, known):
        model, n = light.of_chunk(joined(texts.column("vocabulary"), np.uint64), known, smoothing)
        logs = np.log10((n + 1) / (light.tokens + light.words + 1))
        texts = longest_first(texts)
        scores, bases, seen, sizes = [], [], [], []
        for flat, lengths in groups(texts.column("symbols")):
            starts = np.cumsum(lengths) - lengths
            scores.append(log_likelihoods(model, flat, lengths) / np.log(10))
            bases.append(np.add.reduceat(logs[flat], starts))
            seen.append(np.add.reduceat((n[flat] > 0).astype(np.int64), starts))
            sizes.append(lengths)
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": np.concatenate(sizes),
                         "n_known": np.concatenate(seen), "train_tokens": np.full(len(texts), light.tokens, np.int64),
                         "base_score": np.concatenate(bases), "score": np.concatenate(scores)})

    return by_chunk(encoded.select("chunk", "doc_id", "held_out", "symbols", "vocabulary"), trained.emitted, rows,
                    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
