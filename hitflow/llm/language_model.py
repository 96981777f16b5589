"""Score texts with a log-bilinear language model.

Words are lower-cased and followed by one end token for each text. The model
predicts every word from the two tokens before it. The most frequent words are
classes of their own; all others are sorted by their endings and cut into
classes of about equally many words. Both kinds grow with the square root of
the vocabulary. The context tokens' vectors are added up, and a class's score
is their dot product with the class's vector plus a bias. Inside a class of
several words, each has the share of its add-one count, and words never seen
in training share one more count.

Training. In each of several rounds all tasks start from the same parameters
and follow the gradient of noise-contrastive estimation over the training
texts of that round; the average of their parameters, weighted by tokens,
starts the next round. Each training text is learned in exactly one round.

Scoring. Batched matrix products give the scores of all classes for each
distinct context, and their softmax gives exactly normalised probabilities.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.language import held_out_fold
from hitflow.llm.stores import stored
from hitflow.llm.words import find_words, text_slices

#: Frequent words whose counts every task keeps; the counts of others are joined.
_NEAR_WORDS = 1 << 18

#: Rounds of training, each over its own share of the texts.
ROUNDS = 3

_WIDTH = 16
_NOISE = 64
_BATCH = 2048
_STEP = 0.025
_END = 0
_HELD = 1 << 21

#: Parameters sent in one row, and class scores held at a time.
_BLOCK = 1 << 12
_SCORES = 1 << 22


class _Tokens(NamedTuple):
    """Tokens of several texts: word hashes with an end token after each text, endings, text numbers."""

    word: np.ndarray
    ending: np.ndarray
    text: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> _Tokens:
    words = find_words(data, offsets, lower=True)
    hashes = words.hashes()
    hashes[hashes == _END] = 1
    # The last four bytes, last one first, so that words with equal endings are neighbours in order.
    ending = np.zeros(len(hashes), np.int64)
    for back in range(1, 5):
        at = words.end - back
        ending = ending << 8 | np.where(at >= words.start, words.data[np.maximum(at, 0)], 0)
    at = words.first[1:]
    text = np.repeat(np.arange(len(at)), np.diff(words.first))
    return _Tokens(np.insert(hashes, at, _END), np.insert(ending, at, 0), np.insert(text, at, np.arange(len(at))))


def token_counts(docs: DataFrame) -> DataFrame:
    """``word, ending, n``: how often each token occurs in ``docs.text``, words given by their 64-bit hash."""
    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        words, endings, n = (np.concatenate(column) for column in zip(*parts))
        word, first, which = np.unique(words, return_index=True, return_inverse=True)
        return word, endings[first], np.bincount(which, n).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                tokens = _tokens(data, offsets)
                word, first, n = np.unique(tokens.word, return_index=True, return_counts=True)
                parts.append((word, tokens.ending[first], n))
                held += len(word)
                if held > _HELD:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held > _HELD // 2:
                        yield from batched(parts.pop())
                        held = 0
        if parts:
            yield from batched(merged(parts))

    def batched(counts: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
        word, ending, n = counts
        for at in range(0, len(word), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.record_batch([pa.array(word[part].view(np.int64)), pa.array(ending[part]), pa.array(n[part])],
                                  ["word", "ending", "n"])

    found = docs.select("text").mapInArrow(run, "word long, ending long, n long")
    return found.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Frequent words, sorted by hash, with counts and ranks; classes of all words; totals over all training tokens.

    The ``own`` most frequent words are classes of their own. The others'
    classes follow, cut at the endings ``edges``. As context, the ``near``
    most frequent words have vectors of their own, and as many groups of
    endings stand for the others.
    """

    word: np.ndarray
    n: np.ndarray
    rank: np.ndarray
    own: int
    near: int
    edges: np.ndarray
    tokens: int
    types: int
    class_tokens: np.ndarray
    class_types: np.ndarray

    def places(self, word: np.ndarray) -> np.ndarray:
        """Each word's place in the arrays, -1 if it isn't among the frequent ones."""
        if not len(self.word):
            return np.full(len(word), -1)
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return np.where(self.word[at] == word, at, -1)

    def classes(self, places: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and its number as context."""
        rank = np.where(places >= 0, self.rank[places], len(self.rank)) if len(self.rank) else np.zeros(len(places), int)
        shared = np.flatnonzero((rank >= self.near) | (places < 0))
        part = np.searchsorted(self.edges, ending[shared], "right")
        group, context = rank.copy(), rank
        several = (rank[shared] >= self.own) | (places[shared] < 0)
        group[shared[several]] = self.own + part[several]
        context[shared] = self.near + part * self.near // (len(self.edges) + 1)
        return group, context

    @property
    def mass(self) -> np.ndarray:
        """Add-one mass of each class of several words: its tokens, its types, and one for all words never seen."""
        return self.class_tokens[self.own:] + self.class_types + 1


def frequent_words(counts: DataFrame) -> Vocabulary:
    """The most frequent words of ``counts(word, ending, n)``, and the classes of all of them."""
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(_NEAR_WORDS).toArrow()
    word, ending, n = top["word"].to_numpy().view(np.uint64), top["ending"].to_numpy(), top["n"].to_numpy()
    own = min(len(word), math.isqrt(types) + 1)
    near = min(own, math.ceil(8 * types ** 0.25)) or 1
    parts = math.isqrt(types) + 1
    cuts = counts.agg(F.percentile_approx("ending", [i / parts for i in range(1, parts)] or [0.5], 20 * parts)).first()[0]
    edges = np.unique(np.array(cuts or [], np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(edges) + 1), np.int64)
        for batch in batches:
            part = np.searchsorted(edges, batch.column(0).to_numpy(), "right")
            total += np.stack((np.bincount(part, batch.column(1).to_numpy(), len(edges) + 1),
                               np.bincount(part, minlength=len(edges) + 1))).astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(len(edges) + 1)), *map(pa.array, total)], ["part", "n", "types"])

    shared = np.zeros((2, len(edges) + 1), np.int64)
    for r in counts.select("ending", "n").mapInArrow(run, "part long, n long, types long").groupBy("part").agg(
            F.sum("n").alias("n"), F.sum("types").alias("types")).collect():
        shared[:, r["part"]] = r["n"], r["types"]
    # Words with a class of their own leave the class of their ending.
    part = np.searchsorted(edges, ending[:own], "right")
    np.subtract.at(shared[0], part, n[:own])
    np.subtract.at(shared[1], part, 1)
    order = np.argsort(word)
    return Vocabulary(word[order], n[order], order, own, near, edges, tokens, types,
                      np.concatenate((n[:own], shared[0])), shared[1])


def _contexts(text: np.ndarray, number: np.ndarray, start: int) -> np.ndarray:
    """Context numbers of the two tokens before each token; ``start`` stands before a text."""
    one = np.concatenate(([start], number[:-1]))
    two = np.concatenate(([start, start], number[:-2]))[:len(number)]
    first = np.flatnonzero(np.diff(text, prepend=-1))
    one[first] = two[first] = start
    second = first + 1
    two[second[second < len(two)]] = start
    return np.stack((one, two))


def _add_rows(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, change: np.ndarray) -> None:
    """Move ``table[rows]``, rows repeating, along ``change`` in Adagrad steps; ``squares`` has the past."""
    order = np.argsort(rows.astype(np.min_scalar_type(len(table))), kind="stable")  # short integers sort by radix
    edge = np.flatnonzero(np.diff(rows[order], prepend=-1))
    row, total = rows[order][edge], np.add.reduceat(change[order], edge, axis=0)
    squares[row] += total * total
    table[row] += _STEP * total / np.sqrt(squares[row] + 1e-6)


class Model:
    """Vectors of context tokens (by distance) and of classes, and class biases."""

    def __init__(self, words: Vocabulary):
        rng = np.random.Generator(np.random.PCG64(7))
        class_tokens = words.class_tokens
        self.start = 2 * words.near
        self.before = rng.normal(0, 0.1, (2, self.start + 1, _WIDTH)).astype(np.float32)
        # The bias is one more column, which all contexts see with the factor one.
        self.target = rng.normal(0, 0.1, (len(class_tokens), _WIDTH + 1)).astype(np.float32)
        self.share = (class_tokens + 0.5) / (class_tokens + 0.5).sum()
        self.target[:, -1] = np.log(self.share)
        self._sums = np.cumsum(self.share)
        self._norms: np.ndarray | None = None
        self._past = [np.ones_like(x) for x in (*self.before, self.target)]

    def parameters(self) -> np.ndarray:
        return np.concatenate((self.before.ravel(), self.target.ravel()))

    def set_parameters(self, flat: np.ndarray) -> None:
        cut = self.before.size
        self.before = flat[:cut].astype(np.float32).reshape(self.before.shape)
        self.target = flat[cut:].astype(np.float32).reshape(self.target.shape)

    def _hidden(self, contexts: np.ndarray) -> np.ndarray:
        out = np.ones((contexts.shape[1], _WIDTH + 1), np.float32)
        out[:, :-1] = self.before[0][contexts[0]] + self.before[1][contexts[1]]
        return out

    def learn(self, contexts: np.ndarray, group: np.ndarray, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation on a batch that shares its noise."""
        noise = np.searchsorted(self._sums, rng.random(_NOISE)).clip(0, len(self.share) - 1)
        expected = np.log(_NOISE * self.share).astype(np.float32)
        hidden, own, other = self._hidden(contexts), self.target[group], self.target[noise]
        right = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, own) - expected[group]))
        wrong = -1 / (1 + np.exp(expected[noise] - hidden @ other.T))
        change = (right[:, None] * own + wrong @ other)[:, :-1]
        for distance in (0, 1):
            _add_rows(self.before[distance], self._past[distance], contexts[distance], change)
        _add_rows(self.target, self._past[2], np.concatenate((group, noise)),
                  np.concatenate((right[:, None] * hidden, wrong.T @ hidden)))

    def log10(self, contexts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Normalised log-probability of each token's class.

        What normalises a context's scores is worked out when the context is first met, and kept.
        """
        size = self.before.shape[1]
        if self._norms is None:
            self._norms = np.full(size * size, np.nan, np.float32)
        key = contexts[0] * size + contexts[1]
        new = np.unique(key[np.isnan(self._norms[key])])
        rows = max(1, _SCORES // len(self.target))
        for at in range(0, len(new), rows):
            part = new[at:at + rows]
            score = self._hidden(np.stack((part // size, part % size))) @ self.target.T
            highest = score.max(axis=1)
            self._norms[part] = highest + np.log(np.exp(score - highest[:, None]).sum(axis=1))
        own = np.einsum("ij,ij->i", self._hidden(contexts), self.target[group])
        return (own.astype(np.float64) - self._norms[key]) / np.log(10)


def _average(found: DataFrame) -> np.ndarray | None:
    """Mean of the parameters in ``found(block, tokens, value)``, weighted by tokens; None without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        weights: dict[int, int] = {}
        for batch in batches:
            for block, tokens, value in zip(*(column.to_pylist() for column in batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(value, np.float32).astype(np.float64) * tokens
                weights[block] = weights.get(block, 0) + tokens
        mean = [(sums[block] / weights[block]).astype(np.float32).tobytes() for block in sums]
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(mean, pa.binary())], ["block", "value"])

    blocks = found.repartition("block").mapInArrow(run, "block int, value binary").collect()
    return np.frombuffer(b"".join(r["value"] for r in sorted(blocks)), np.float32) if blocks else None


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Model:
    """Fit the model to all of ``docs.text``, each text in one of ``rounds`` rounds."""
    model = Model(vocabulary)
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model.parameters()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, begin = shared.value
            model, seen = Model(words), 0
            model.set_parameters(begin)
            rng = np.random.Generator(np.random.PCG64([turn, TaskContext.get().partitionId()]))
            for batch in batches:
                for _, _, data, offsets in text_slices(batch.column(0)):
                    tokens = _tokens(data, offsets)
                    group, number = words.classes(words.places(tokens.word), tokens.ending)
                    contexts, order = _contexts(tokens.text, number, model.start), rng.permutation(len(group))
                    for at in range(0, len(order), _BATCH):
                        part = order[at:at + _BATCH]
                        model.learn(contexts[:, part], group[part], rng)
                        seen += len(part)
            if seen:
                flat = model.parameters()
                blocks = [flat[at:at + _BLOCK].tobytes() for at in range(0, len(flat), _BLOCK)]
                yield pa.record_batch([pa.array(range(len(blocks)), pa.int32()), pa.array([seen] * len(blocks)),
                                       pa.array(blocks, pa.binary())], ["block", "tokens", "value"])

        texts = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        mean = _average(texts.mapInArrow(run, "block int, tokens long, value binary"))
        if mean is not None:
            model.set_parameters(mean)
    return model


def score_texts(docs: DataFrame, vocabulary: Vocabulary, counts: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs(doc_id, text)``.

    ``base_score`` is the log10 probability of the text under add-one counts of
    single tokens, ``score`` that under the model. A null or empty text is one
    end token. Repeated rows each get a result; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        mass = words.mass
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(1)):
                tokens, rows = _tokens(data, offsets), stop - start
                place = words.places(tokens.word)
                near, (group, number) = place >= 0, words.classes(place, tokens.ending)
                count = np.log10(words.n[place[near]] + 1.0)
                own = group[near] >= words.own
                log = model.log10(_contexts(tokens.text, number, model.start), group)
                several = group >= words.own
                log[several] -= np.log10(mass[group[several] - words.own])
                inside = np.zeros(len(log))
                inside[np.flatnonzero(near)[own]] = count[own]
                far = np.flatnonzero(~near)
                cut = np.searchsorted(tokens.text[far], np.arange(rows + 1)).astype(np.int32)
                yield pa.record_batch([
                    batch.column(0).slice(start, rows), pa.array(np.arange(row, row + rows)),
                    pa.array(np.bincount(tokens.text, minlength=rows)),
                    pa.array(np.bincount(tokens.text[near], minlength=rows)),
                    pa.array(np.bincount(tokens.text[near], count, rows), pa.float64()),
                    pa.array(np.bincount(tokens.text, log + inside, rows), pa.float64()),
                    pa.ListArray.from_arrays(cut, pa.array(tokens.word[far].view(np.int64)))],
                    ["doc_id", "row", "n_tokens", "near", "near_log", "score", "far"])
                row += rows

    partly = stored(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, row long, n_tokens long, near long, near_log double, score double, far array<long>"), "lm")
    found = partly.select("row", F.explode("far").alias("word")).join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.count("*").alias("far_known"), F.sum(F.log10(F.col("n") + 1)).alias("far_log"))
    # A word never seen has the count zero and adds log10(1), so the inner join loses nothing.
    known, extra = F.coalesce("far_known", F.lit(0)), F.coalesce("far_log", F.lit(0.0))
    norm = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    return partly.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("near") + known).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias(
            "train_tokens"), (F.col("near_log") + extra - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + extra).alias("score"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language model scores of all documents; a seventh of them is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = held_out_fold(7, 2)
    training = docs.where(~held_out)
    counts = stored(token_counts(training), "lm-counts")
    vocabulary = frequent_words(counts)
    scored = score_texts(docs, vocabulary, counts, train(training, vocabulary))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
