"""Byte-level BPE encoding and decoding of whole texts.

A text is cut at added tokens and then into pieces (words with their leading
space, numbers, punctuation, white space). The bytes of a piece form a doubly
linked list of symbols. Every adjacent pair that the vocabulary can merge
waits in a priority queue, lowest merge rank first and leftmost on ties; an
entry whose symbols have changed since is stale and is skipped. Decoding joins
the vocabulary's byte strings.

Token ids are packed as little-endian unsigned 32-bit integers, the form in
which training jobs map token files into memory.
"""

import json
import os
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Each Python worker remembers the latest pieces it encoded, this many to twice as many.
_REMEMBERED = 120_000
_LONGEST_REMEMBERED = 64

#: Rows and bytes sent back to Spark at once.
_ROWS, _BYTES = 1024, 4 << 20


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in vocabulary files: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = _byte_letters()
        ids = model["model"]["vocab"]
        self.added = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.strings = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, i in ids.items():
            self.strings[i] = bytes(letters[c] for c in token) if token not in self.added else token.encode()
        for token, i in self.added.items():
            self.strings[i] = token.encode()
        self.sizes = np.array([len(s) for s in self.strings])
        self._single = [ids[c] for c in sorted(letters, key=letters.get)]
        self._spec = spec
        self._cut = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) \
            if self.added else None
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    @cached_property
    def _merges(self) -> tuple[list[tuple[int, int, int]], dict[tuple[int, int], int]]:
        """Each merge's two tokens and result, by rank, and the queue entry of each pair at place 0.

        A queue entry is one integer: the merge rank, then the place in the
        piece. Workers that only decode never load this.
        """
        model = json.loads(self._spec)["model"]
        ids = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        merged = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        return merged, {(a, b): rank << 32 for rank, (a, b, _) in enumerate(merged)}

    def _merge(self, piece: bytes) -> bytes:
        """Token ids of one piece, packed."""
        merged, entries = self._merges
        entry = entries.get
        symbol = [self._single[b] for b in piece]
        n = len(symbol)
        queue = [found + i for i, pair in enumerate(zip(symbol, symbol[1:])) if (found := entry(pair)) is not None]
        if not queue:
            return _packed(symbol)
        heapify(queue)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        symbol.append(-1)
        while queue:
            first = heappop(queue)
            i = first & 0xFFFFFFFF
            a, b, made = merged[first >> 32]
            j = right[i]
            if symbol[i] != a or symbol[j] != b:
                continue  # one of the two has been merged since
            symbol[i], symbol[j] = made, -1
            after = right[i] = right[j]
            if after < n:
                left[after] = i
                if (found := entry((made, symbol[after]))) is not None:
                    heappush(queue, found + i)
            before = left[i]
            if before >= 0 and (found := entry((symbol[before], made))) is not None:
                heappush(queue, found + before)
        return _packed([s for s in symbol if s >= 0])

    def _encode_plain(self, text: str) -> list[bytes]:
        pieces = _PIECES.findall(text)
        out = list(map(self._known.get, pieces))
        for i, ids in enumerate(out):
            if ids is None:
                out[i] = self._recall(pieces[i])
        return out

    def _recall(self, piece: str) -> bytes:
        """Encode a piece that wasn't met lately, or take it from the older half of the memory."""
        ids = self._known.get(piece) or self._older.get(piece) or self._merge(piece.encode())
        if len(piece) <= _LONGEST_REMEMBERED:
            if len(self._known) >= _REMEMBERED:
                self._known, self._older = {}, self._known
            self._known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; added tokens in it are matched first, from the left."""
        if not self._cut or not self._cut.search(text):
            return b"".join(self._encode_plain(text))
        out, at = [], 0
        for found in self._cut.finditer(text):
            out += self._encode_plain(text[at:found.start()])
            out.append(_packed([self.added[found[0]]]))
            at = found.end()
        return b"".join([*out, *self._encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _packed(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


@cache
def vocabulary(name: str) -> Vocabulary:
    """The vocabulary in a file sent to the executors, read once in each worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Vocabulary(f.read())


def _map_column(df: DataFrame, source: str, targets: dict[str, str],
                convert: Callable[[object], tuple]) -> DataFrame:
    """Replace or add the ``targets`` (name to type) by ``convert`` of ``source``, a few rows at a time.

    All other columns stay.
    """
    replaces = {c: c.lower() in {t.lower() for t in targets} for c in df.columns}  # as Spark compares names
    rest = [c for c in df.columns if not replaces[c]]
    fields = {f.name: f for f in df.schema.fields}
    read = rest.index(source) if source in rest else len(rest)
    replaced = [F.col(f"`{source}`").alias("_source")] if source not in rest else []
    sent = df.select(*[F.col(f"`{c}`") for c in rest], *replaced)
    schema = type(df.schema)([fields[c] for c in rest])
    for name, kind in targets.items():
        schema.add(name, kind)
    arrow = [pa.type_for_alias(kind) for kind in targets.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, at, size, out = batch.column(read), 0, 0, []
            for i in range(len(values)):
                out.append(made := convert(values[i].as_py()))
                size += sum(map(len, made))
                if len(out) == _ROWS or size > _BYTES or i + 1 == len(values):
                    kept = [c.slice(at, len(out)) for c in batch.columns[:len(rest)]]
                    added = [pa.array(column, kind) for column, kind in zip(zip(*out), arrow)]
                    yield pa.record_batch([*kept, *added], [*rest, *targets])
                    at, size, out = i + 1, 0, []

    return sent.mapInArrow(run, schema)


def shared_vocabulary(df: DataFrame, tokenizer_file: str) -> str:
    """Send the vocabulary file to every executor; returns the name to find it by."""
    df.sparkSession.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rstrip("/").rpartition("/")[2]


def encode_texts(df: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``: each whole text's token ids, packed as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a byte-level BPE vocabulary in JSON. A null or empty
    text has no ids (an empty binary). All rows and other columns are kept; a
    column already called ``ids_col`` is replaced.
    """
    name = shared_vocabulary(df, tokenizer_file)
    return _map_column(df, text_col, {ids_col: "binary"}, lambda text: (vocabulary(name).encode(text or ""),))


def decode_ids(df: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the text that the packed ids stand for; null ids give an empty text."""
    name = shared_vocabulary(df, tokenizer_file)
    return _map_column(df, ids_col, {text_col: "string"}, lambda ids: (vocabulary(name).decode(ids or b""),))


def encode_and_decode(df: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids",
                      decoded_col: str = "decoded") -> DataFrame:
    """Add what :func:`encode_texts` and then :func:`decode_ids` add, in one pass over the texts.

    Both steps share a worker and its vocabulary. ``decoded_col`` may be
    ``text_col``, so that only the decoded texts are sent back.
    """
    name = shared_vocabulary(df, tokenizer_file)

    def both(text: str | None) -> tuple[bytes, str]:
        ids = vocabulary(name).encode(text or "")
        return ids, vocabulary(name).decode(ids)

    return _map_column(df, text_col, {ids_col: "binary", decoded_col: "string"}, both)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents: token counts, and digests of the packed ids and of the decoded text.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the
    environment variable TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, tokenizer_file, decoded_col="text").select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
