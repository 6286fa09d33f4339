"""A hidden Markov language model, trained and applied over the whole corpus.

A text is a sequence of words and one end token.  Hidden states choose a
symbol, a class of words by hash, and the symbol's words follow their counts in
the corpus.  So the trained tables have a fixed size, while every word keeps
its own probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.bytetext import slices, word_hashes
from segmint.llm.storage import materialise

STATES, SYMBOLS = 8, 4096
SPAN, SPANS_AT_ONCE = 128, 2048
BLOCK_BYTES = 16 << 20
END = np.uint64(0)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after each text, and where each text begins."""
    words, starts = word_hashes(texts)
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts))


def _symbols(tokens: np.ndarray) -> np.ndarray:
    return np.where(tokens == END, 0, 1 + tokens % np.uint64(SYMBOLS - 1)).astype(np.uint16)


class Model:
    """Start, transition and emission probabilities of the states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def first(cls, symbol_counts: np.ndarray) -> "Model":
        """Lasting states that differ at random, always in the same way, around the corpus's symbol shares."""
        rng = np.random.default_rng(7)
        emit = (symbol_counts[:, None] + 1.0) * np.exp(rng.normal(0, 0.5, (SYMBOLS, STATES)))
        move = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> "Model":
        start, move, emit = start + 0.1, move + 0.1, emit + 0.01
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def messages(self, spans: "Spans") -> tuple[np.ndarray, np.ndarray]:
        """What the rest of its text tells each span: the states expected before it, and how well states after it explain what follows.

        A span acts on both as a matrix.  All matrices are found side by side
        and then applied along each text, so the cuts between spans change nothing.
        """
        enter, leave = np.tile(self.start, (len(spans.sizes), 1)), np.ones((len(spans.sizes), STATES))
        cut = np.flatnonzero(~(spans.first & spans.last))
        through, slot = np.empty((len(cut), STATES, STATES)), np.zeros(len(spans.sizes), np.int64)
        slot[cut] = np.arange(len(cut))
        for i in range(0, len(cut), SPANS_AT_ONCE):
            own = cut[i: i + SPANS_AT_ONCE]
            now = np.tile(np.eye(STATES), (len(own), 1, 1))
            for t in range(SPAN):
                seen = np.where((t < spans.sizes[own])[:, None], self.emit[spans.symbols[own, t]], 1.0)
                now = ((now * seen[:, None]).reshape(-1, STATES) @ self.move).reshape(now.shape)
                if t % 16 == 15:
                    now /= now.max(axis=(1, 2), keepdims=True)
            through[i: i + SPANS_AT_ONCE] = now
        order = cut[np.argsort(spans.number[cut], kind="stable")]
        steps = np.split(order, np.flatnonzero(np.diff(spans.number[order])) + 1) if len(order) else []
        for at in steps[1:]:
            enter[at] = np.einsum("ni,nij->nj", enter[at - 1], through[slot[at - 1]])
            enter[at] /= enter[at].sum(axis=1, keepdims=True)
        for at in steps[:0:-1]:
            leave[at - 1] = np.einsum("nij,nj->ni", through[slot[at]], leave[at])
            leave[at - 1] /= leave[at - 1].sum(axis=1, keepdims=True)
        return enter, leave

    def expected_counts(self, spans: "Spans", enter: np.ndarray, leave: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over ``spans``, given their ``messages``."""
        n, steps = spans.symbols.shape
        inside = np.arange(steps)[:, None] < spans.sizes
        seen = np.where(inside[..., None], self.emit[spans.symbols.T], 1.0)
        ahead, scale = np.empty((steps, n, STATES)), np.empty((steps, n, 1))
        now = enter
        for t in range(steps):
            now = (now @ self.move if t else now) * seen[t]
            scale[t] = now.sum(axis=1, keepdims=True)
            now = ahead[t] = now / scale[t]
        back = leave @ self.move.T
        total = (now * back).sum(axis=1, keepdims=True)
        back = back / total
        posterior, moves = np.empty_like(ahead), now[~spans.last].T @ (leave / total)[~spans.last]
        for t in range(steps - 1, -1, -1):
            posterior[t] = ahead[t] * back
            if t:
                after = seen[t] * back / scale[t]
                moves += (ahead[t - 1] * inside[t][:, None]).T @ after
                back = after @ self.move.T
        flat, used = spans.symbols.T[inside], posterior[inside]
        emitted = np.stack([np.bincount(flat, weights=used[:, k], minlength=SYMBOLS) for k in range(STATES)], axis=1)
        return posterior[0][spans.first].sum(axis=0), moves * self.move, emitted

    def log10_likelihood(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Exact log10 probability of every sequence by the scaled forward recursion, all sequences side by side."""
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        begin, total = starts[:-1][order], np.zeros(len(order))
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        now = np.broadcast_to(self.start, (len(order), STATES))
        for t, n in enumerate(active):
            now = (now[:n] @ self.move if t else now[:n]) * self.emit[symbols[begin[:n] + t]]
            scale = now.sum(axis=1)
            now = now / scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(order))
        out[order] = total
        return out


class Spans:
    """Texts cut into spans of at most ``SPAN`` symbols, as the rows of a padded table."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, number: np.ndarray, last: np.ndarray):
        self.symbols, self.sizes, self.number, self.first, self.last = symbols, sizes, number, number == 0, last

    @classmethod
    def cut(cls, symbols: np.ndarray, starts: np.ndarray) -> "Spans":
        pieces = -(-np.diff(starts) // SPAN)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(starts[:-1], pieces) + number * SPAN
        size = np.minimum(SPAN, np.repeat(starts[1:], pieces) - begin)
        return cls(symbols[np.minimum(begin[:, None] + np.arange(SPAN), len(symbols) - 1)], size, number, number + 1 == np.repeat(pieces, pieces))

    def __getitem__(self, rows: slice) -> "Spans":
        return Spans(self.symbols[rows], self.sizes[rows], self.number[rows], self.last[rows])


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Expected counts over whole texts, as one table: a row of starts, then moves, then emissions."""
    spans, table = Spans.cut(symbols, starts), np.zeros((1 + STATES + SYMBOLS, STATES))
    enter, leave = model.messages(spans)
    for i in range(0, len(spans.sizes), SPANS_AT_ONCE):
        rows = slice(i, i + SPANS_AT_ONCE)
        start, move, emit = model.expected_counts(spans[rows], enter[rows], leave[rows])
        table += np.concatenate([start[None], move, emit])
    return table


def train(texts: DataFrame, symbol_counts: np.ndarray, rounds: int, text: str = "text") -> Model:
    """Baum-Welch over every text of ``texts``: each round adds up the expected counts of all partitions."""
    def encode(batches):
        for batch in batches:
            for a, b in slices(batch.column(0), 1 << 20):
                tokens, starts = _tokens(batch.column(0)[a:b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_symbols(tokens).tobytes()], pa.binary()), pa.array([starts.astype(np.int64).tobytes()], pa.binary())],
                    names=["symbols", "starts"])

    encoded = materialise(texts.select(text).mapInArrow(encode, "symbols binary, starts binary"), "symbols")
    spark, model = texts.sparkSession, Model.first(symbol_counts)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches):
            table = np.zeros((1 + STATES + SYMBOLS, STATES))
            for batch in batches:
                for symbols, starts in zip(*batch.columns):
                    table += expected_counts(shared.value, np.frombuffer(symbols.as_py(), np.uint16), np.frombuffer(starts.as_py(), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), *(pa.array(c) for c in table.T.copy())],
                                             names=["row", *(f"s{k}" for k in range(STATES))])

        states = [f"s{k}" for k in range(STATES)]
        sums = (encoded.mapInArrow(expect, "row long, " + ", ".join(f"{s} double" for s in states))
                .groupBy("row").agg(*(F.sum(s).alias(s) for s in states)).orderBy("row").toPandas())
        if not len(sums):
            break
        table = sums[states].to_numpy()
        model = Model.from_counts(table[0], table[1: 1 + STATES], table[1 + STATES:])
    return model


def score_texts(docs: DataFrame, held_out: str, rounds: int = 5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Train on the rows where ``held_out`` is false and score every whole text.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed
    word counts) and ``score`` (under the hidden Markov model).  A null or
    empty text is the end token alone; repeated rows count each time; an empty
    table gives an empty result.

    Documents are dealt into blocks of equal size, and each block receives
    the corpus counts of its own words, so no task holds the whole vocabulary.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(int(size // BLOCK_BYTES) + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(held_out).alias("held_out"),
                        F.pmod(F.xxhash64(key, text), F.lit(blocks)).cast("int").alias("block"))

    def count(key_, table):
        tokens, starts = _tokens(table["text"].combine_chunks())
        learned = ~table["held_out"].to_numpy().astype(bool)
        every, which = np.unique(tokens, return_inverse=True)
        n = np.bincount(which, weights=np.repeat(learned, np.diff(starts)), minlength=len(every)).astype(np.int64)
        return pa.table({"block": pa.array(np.full(len(every), key_[0].as_py()), pa.int32()),
                         "word": pa.array(every.view(np.int64)), "n": pa.array(n, pa.int64())})

    local = materialise(dealt.groupBy("block").applyInArrow(count, "block int, word long, n long"), "block-words")
    counts = local.groupBy("word").agg(F.sum("n").alias("n"))
    known = counts.where("n > 0")
    # The hash is unsigned; its remainder is taken from the upper and lower halves.
    low, high, base = F.col("word").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("word", 32), SYMBOLS - 1
    symbol = F.when(F.col("word") == 0, 0).otherwise(1 + (high * ((1 << 32) % base) + low) % base)
    totals = known.groupBy(symbol.alias("symbol")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).toPandas()
    tokens, distinct = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    tokens[totals["symbol"]], distinct[totals["symbol"]] = totals["n"], totals["distinct"]
    model = train(docs.where(~F.col(held_out)), tokens, rounds, text)
    shared = spark.sparkContext.broadcast((model, tokens, distinct))

    def score(_, table, vocabulary):
        model_, tokens_, distinct_ = shared.value
        total, vocabulary = tokens_.sum(), vocabulary.sort_by("hash")
        words = vocabulary["hash"].to_numpy()
        n = vocabulary["n"].to_numpy()
        texts, out = table["text"].combine_chunks(), []
        for a, b in slices(texts, 4 << 20):
            found, starts = _tokens(texts[a:b])
            c, symbols = n[np.searchsorted(words, found.view(np.int64))], _symbols(found)
            plain = np.log10((c + 0.1) / (total + 0.1 * (distinct_.sum() + 1)))
            inside = np.where(symbols == 0, 0.0, np.log10((c + 0.1) / (tokens_[symbols] + 0.1 * (distinct_[symbols] + 1))))
            sums = [np.add.reduceat(x, starts[:-1]) for x in ((c > 0).astype(np.int64), plain, inside)]
            out.append((np.diff(starts), sums[0], sums[1], sums[2] + model_.log10_likelihood(symbols, starts)))
        n_tokens, n_known, plain, full = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0),) * 4
        return pa.table({key: table["id"], "held_out": table["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()),
                         "n_known": pa.array(n_known.astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(n_tokens), int(total)), pa.int64()),
                         "base_score": pa.array(plain, pa.float64()), "score": pa.array(full, pa.float64())})

    own_words = local.select("block", "word").join(counts, "word").select("block", F.col("word").alias("hash"), "n")
    kind = docs.schema[key].dataType.simpleString()
    return dealt.groupBy("block").cogroup(own_words.groupBy("block")).applyInArrow(
        score, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
