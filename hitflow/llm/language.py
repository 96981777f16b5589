"""Language identification with character models.

Every language has an interpolated Kneser-Ney model over letters and single
spaces, case ignored, kept as sorted arrays of hashed character sequences. A
text is given the language whose model has the lowest cross-entropy, in bits
for each character. It is rejected if that entropy is nearer to what texts of
other languages get from the model than to what the language's own texts get;
the limits come from sample texts kept out of the models.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitflow.llm.words import RangeHash, mix, text_slices

ORDER = 4
UNKNOWN = "und"

#: Texts with fewer characters vary too much to set the limit of long texts.
_STEADY = 40
#: A short text may differ from its language's mean by this many times what the sample shows for its length.
_SHORT_SLACK = 3.0
_AT_ONCE = 1 << 19
_SPACE = 0x20


def _letter_table() -> np.ndarray:
    """Lower-case letter of every code point, 0 for all that aren't letters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


_LETTERS = _letter_table()


class _Characters(NamedTuple):
    """Letters and single spaces of several texts; ``text`` numbers the text of each, -1 for padding."""

    codes: np.ndarray
    text: np.ndarray


def _characters(data: np.ndarray, offsets: np.ndarray) -> _Characters:
    codes = _LETTERS[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")]
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    # Spaces before each text stand for its start, so that no sequence spans two texts.
    codes = np.insert(codes, np.repeat(before[:-1], ORDER), 0)
    text = np.insert(text, np.repeat(before[:-1], ORDER), -1)
    real = codes > 0
    after_letter = np.concatenate(([False], real[:-1] & (text[:-1] >= 0))) & (text >= 0)
    keep = real | after_letter | (text < 0)
    codes = codes[keep]
    codes[codes == 0] = _SPACE
    return _Characters(codes, text[keep])


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class CharacterModel:
    """Interpolated Kneser-Ney model of one language."""

    def __init__(self, chars: _Characters):
        hashes = RangeHash(mix(chars.codes + np.uint64(1)))
        at = np.flatnonzero(chars.text >= 0)
        # All sequences of full length count as often as they occur, shorter ones by how many characters precede them.
        layers, count = [], None
        for n in range(ORDER, 0, -1):
            key, first, count_n = np.unique(hashes(at - n + 1, at + 1), return_index=True, return_counts=True)
            at = at[first]
            layers.append((n, at, key, count_n))
        self.floor = -np.log2(len(np.unique(chars.codes)) + 1)
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[np.ndarray, np.ndarray]] = []
        for n, at, key, count in reversed(layers):
            once, twice = np.count_nonzero(count == 1), np.count_nonzero(count == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, which, types = np.unique(hashes(at - n + 1, at), return_inverse=True, return_counts=True)
            total = np.bincount(which, count)
            back = discount * types / total
            lower = np.exp2(self._log2(hashes, at, n - 1))
            self.grams.append((key, np.log2((count - discount) / total[which] + back[which] * lower)))
            self.contexts.append((context, np.log2(back)))

    def _log2(self, hashes: RangeHash, at: np.ndarray, n: int) -> np.ndarray:
        """Log-probability of the characters at ``at`` given the ``n - 1`` before each."""
        if n == 0:
            return np.full(len(at), self.floor)
        out = _lookup(*self.grams[n - 1], hashes(at - n + 1, at + 1), np.nan)
        rest = np.flatnonzero(np.isnan(out))
        if len(rest):
            left = _lookup(*self.contexts[n - 1], hashes(at[rest] - n + 1, at[rest]), 0.0)
            out[rest] = left + self._log2(hashes, at[rest], n - 1)
        return out

    def log2(self, hashes: RangeHash, at: np.ndarray) -> np.ndarray:
        return self._log2(hashes, at, ORDER)


def _entropies(models: list[CharacterModel], column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy of each text under each model, and each text's number of characters."""
    bits, size = np.zeros((len(column), len(models))), np.zeros(len(column), np.int64)
    for row, stop, data, offsets in text_slices(column, _AT_ONCE):
        chars = _characters(data, offsets)
        for start in range(ORDER, len(chars.codes), _AT_ONCE):
            part = slice(start - ORDER, start + _AT_ONCE)
            text = chars.text[part].copy()
            text[:ORDER] = -1
            hashes, at = RangeHash(mix(chars.codes[part] + np.uint64(1))), np.flatnonzero(text >= 0)
            _, first, which = np.unique(hashes(at - ORDER + 1, at + 1), return_index=True, return_inverse=True)
            size[row:stop] += np.bincount(text[at], minlength=stop - row)
            for i, model in enumerate(models):
                bits[row:stop, i] -= np.bincount(text[at], model.log2(hashes, at[first])[which], stop - row)
    return bits / np.maximum(size, 1)[:, None], size


class LanguageModels(NamedTuple):
    """Models and rejection limits of the languages, in the order of ``names``."""

    names: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def identify(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and acceptance of each text."""
        if not self.names:
            return [UNKNOWN] * len(column), np.zeros(len(column)), np.zeros(len(column), bool)
        entropy, size = _entropies(self.models, column)
        best, some = entropy.argmin(axis=1), size > 0
        lowest = entropy[np.arange(len(best)), best]
        score = np.where(some, 1 / np.exp2(lowest[:, None] - entropy).sum(axis=1), 0.0)
        # The fewer characters a text has, the further its mean entropy can lie from that of its language.
        short = self.means[best] + _SHORT_SLACK * self.spreads[best] / np.sqrt(np.maximum(size, 1))
        accepted = some & (lowest <= np.maximum(self.limits[best], short))
        return [self.names[b] if s else UNKNOWN for b, s in zip(best, some)], score, accepted


def _lowest(ranks: DataFrame, most: int, *keys: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_order"))
    return ranks.withColumn("_rank", rank).where(F.col("_rank") <= most)


def sample_texts(docs: DataFrame, texts_per_language: int = 400, longest_text: int = 20_000,
                 languages: int = 200) -> DataFrame:
    """``lang, text``: a fixed random sample with at most ``texts_per_language`` rows of each language.

    If there are more than ``languages`` values of ``lang``, those with the most texts are taken.
    Of texts with more than ``longest_text`` characters a random passage of that
    length is taken, so the sample's size is bounded. Rows with the same id and
    text count as one, and nulls in either column are left out.
    """
    order = F.xxhash64(F.col("doc_id"), F.col("text"))
    spare = F.greatest(F.length("text") - longest_text, F.lit(0))
    passage = F.substring("text", (F.pmod(F.xxhash64(order), spare + 1) + 1).cast("int"), F.lit(longest_text))
    usable = docs.where("lang is not null").where(F.length("text") > 0)
    marked = usable.select("lang", passage.alias("text"), order.alias("_order"))
    # Ranking within buckets first leaves few rows for a frequent language's last ranking.
    ranks = marked.select("lang", "_order", F.pmod("_order", F.lit(16)).alias("_bucket"))
    lowest = _lowest(_lowest(ranks, texts_per_language, "lang", "_bucket"), texts_per_language, "lang")
    last = lowest.groupBy("lang").agg(F.max("_order").alias("_last"), F.count("*").alias("_texts")).orderBy(
        F.desc("_texts"), "lang").limit(languages).drop("_texts")
    # A row for each language goes to the texts, so that they aren't shuffled by language.
    chosen = marked.join(F.broadcast(last), "lang").where("_order <= _last")
    return chosen.groupBy("lang", "_order").agg(F.any_value("text").alias("text")).select("lang", "text", "_order")


def train(sample: DataFrame) -> LanguageModels:
    """Fit a model for each language of ``sample(lang, text)``, which :func:`sample_texts` bounds.

    A fifth of each language's texts sets its rejection limit. An empty sample
    gives no languages, and every text is then unknown.
    """
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda row: (row["_order"], row["text"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    names, models, kept = sorted(texts), [], []
    for name in names:
        parts = pa.array(texts[name][len(texts[name]) // 5:], pa.string())
        _, _, data, offsets = next(text_slices(parts, 1 << 40))
        chars = _characters(data, offsets)
        if not (chars.codes != _SPACE).any():
            continue
        models.append(CharacterModel(chars))
        kept.append(name)
    limits = np.full(len(kept), np.inf)
    checks = [_entropies(models, pa.array(texts[name][:len(texts[name]) // 5], pa.string())) for name in kept]
    long = [entropy[size >= _STEADY] for entropy, size in checks]
    means, spreads = np.zeros(len(kept)), np.zeros(len(kept))
    for i in range(len(kept)):
        others = np.concatenate([e[:, i] for j, e in enumerate(long) if j != i] or [np.empty(0)])
        if len(long[i]) and len(others):
            limits[i] = max(long[i][:, i].max(), (long[i][:, i].max() + np.median(others)) / 2)
        own, size = checks[i][0][:, i], checks[i][1]
        if (size > 0).any():
            means[i] = np.average(own[size > 0], weights=size[size > 0])
            spreads[i] = np.quantile((np.abs(own - means[i]) * np.sqrt(size))[size > 0], 0.9)  # texts with junk aside
    return LanguageModels(kept, models, limits, means, spreads)


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``docs``.

    ``score`` is the best language's share of the likelihood for each
    character, between 0 and 1. Null texts and texts without letters are
    ``und`` with score 0 and rejected. All rows and other columns are kept;
    columns with the names of the results are replaced.
    """
    added = ["lang_pred", "score", "accepted"]
    rest = [c for c in docs.columns if c.lower() not in added]
    text = len(rest)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.identify(batch.column(text))
            yield pa.record_batch([*batch.columns[:text], *map(pa.array, found)], [*rest, *added])

    fields = {f.name: f for f in docs.schema.fields}
    schema = type(docs.schema)([fields[c] for c in rest])
    schema = schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    chosen = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text_col}`").alias("_text"))
    return chosen.mapInArrow(run, schema)


def accepted_texts(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is in one of the languages, all columns as they are."""
    shared, text = docs.sparkSession.sparkContext.broadcast(models), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.identify(batch.column(text))[2]))

    return docs.mapInArrow(run, docs.schema)


def held_out_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the given fold by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out_fold(3, 1))
    models = train(sample_texts(docs.where("not held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).drop("text")
