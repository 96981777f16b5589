"""Remove passages that an earlier document already has.

A window is a run of ``window`` consecutive words. Every word is removed that
lies in a window whose words also occur, in the same order, in a document with
a smaller id. The result is exact.

1. Each window is filed under the smallest hash among its eight-word
   sequences, its anchor. Equal windows have equal anchors, and neighbouring
   windows mostly share theirs, so a document is covered by few contexts: runs
   of windows with one anchor.
2. Equal contexts are grouped. All but those of the smallest id are repeats.
3. What is left are different contexts with one anchor, which may share some
   windows. They are sharded by anchor. Each shard's contexts are kept in an
   FM-index, and streaming them through it gives their matches of ``window``
   words or more with earlier documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.fm_index import FmIndex, earlier_matches
from hitflow.llm.stores import stored
from hitflow.llm.words import RangeHash, find_words, text_slices

WINDOW = 50
_GRAM = 8

#: Words indexed at once in a shard.
_INDEX_WORDS = 400_000

#: Size of the bit table that tells which contexts to send to the shards, as a power of two.
_TABLE_BITS = 25


def _contexts(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, text, start and number of windows of each context."""
    gram = min(_GRAM, window)
    if len(hashes) < window:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    ranges = RangeHash(hashes)
    at = np.arange(len(hashes) - gram + 1)
    lowest, width, span = ranges(at, at + gram), window - gram + 1, 1
    while 2 * span <= width:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    rest = width - span
    lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.flatnonzero(text[:len(lowest)] == text[window - 1:window - 1 + len(lowest)])
    anchor, text = lowest[start], text[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    run = np.flatnonzero(new)[np.cumsum(new) - 1] if len(start) else np.empty(0, np.int64)
    new |= (np.arange(len(start)) - run) % width == 0  # repetitive texts have long runs
    edge = np.flatnonzero(new)
    windows = np.diff(np.append(edge, len(start)))
    begin = start[edge]
    return anchor[edge], ranges(begin, begin + windows + window - 1), text[edge], begin, windows


def _document_contexts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                anchor, context, text, start, windows = _contexts(words.hashes(), words.first, window)
                yield pa.record_batch([pa.array(x) for x in (
                    anchor.view(np.int64), context.view(np.int64), ids[row + text],
                    (start - words.first[text]).astype(np.int32), windows.astype(np.int32))],
                    ["anchor", "context", "doc_id", "start", "windows"])

    return run


def _chosen_contexts(window: int, table):
    """Contexts whose bit is set, with the hashes of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                hashes = words.hashes()
                anchor, context, text, start, windows = _contexts(hashes, words.first, window)
                doc = ids[row + text]
                bit = (context.view(np.int64) ^ doc) & ((1 << _TABLE_BITS) - 1)
                chosen = np.flatnonzero(table.value[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1))
                content = [hashes[s:s + n].tobytes() for s, n in zip(start[chosen], windows[chosen] + window - 1)]
                yield pa.record_batch([
                    pa.array(anchor[chosen].view(np.int64)), pa.array(context[chosen].view(np.int64)),
                    pa.array(doc[chosen]), pa.array(content, pa.binary())], ["anchor", "context", "doc_id", "words"])

    return run


def _shared_windows(window: int):
    """Search each shard's contexts, which come sorted by anchor and document, in FM-indexes."""
    def search(rows: pa.Table, earlier: list[FmIndex]) -> Iterator[pa.RecordBatch]:
        owners = rows["doc_id"].to_numpy()
        sequences = [np.frombuffer(words, np.uint64) for words in rows["words"].to_pylist()]
        index = FmIndex(sequences, owners)
        for known in (*earlier, index):
            which, first, last = earlier_matches(known, sequences, owners, window)
            yield pa.record_batch([rows["context"].combine_chunks().take(pa.array(which)), pa.array(owners[which]),
                                   pa.array(first.astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                                  ["context", "doc_id", "first", "windows"])
        earlier.append(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, earlier = [], 0, []
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                held.append(part)
                words += part.column(3).nbytes // 8
                if words < _INDEX_WORDS:
                    continue
                rows = pa.Table.from_batches(held)
                anchor = rows["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield from search(rows.slice(0, cut), earlier)
                    earlier = []
                    held = rows.slice(cut).combine_chunks().to_batches()
                else:  # many variants of one passage: keep what is indexed and go on
                    yield from search(rows, earlier)
                    held = []
                words = sum(x.column(3).nbytes // 8 for x in held)
        if held:
            yield from search(pa.Table.from_batches(held), earlier)

    return run


def _bit_table(contexts: DataFrame) -> np.ndarray:
    """Bits of ``context, doc_id`` pairs, gathered into a table of fixed size."""
    bit = F.col("context").bitwiseXOR(F.col("doc_id")).bitwiseAND(F.lit((1 << _TABLE_BITS) - 1))
    cell = contexts.select(F.shiftright(bit, 6).alias("cell"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int")).alias("bit"))
    found = cell.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (_TABLE_BITS - 6), np.uint64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, spans``: for documents with repeats, the word ranges (start, end) that earlier ones have.

    Ranges may overlap and have no order. Texts with a null id neither repeat
    nor are repeated. Rows with the same id are one document.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    contexts = stored(docs.mapInArrow(
        _document_contexts(window), "anchor long, context long, doc_id long, start int, windows int"), "passages")
    groups = stored(contexts.groupBy("context").agg(
        F.max("anchor").alias("anchor"), F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"),
        F.max("windows").alias("windows")), "passages")
    shared = groups.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(groups.join(shared, "anchor")))
    dealt = docs.mapInArrow(_chosen_contexts(window, table), "anchor long, context long, doc_id long, words binary")
    partial = dealt.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        _shared_windows(window), "context long, doc_id long, first int, windows int")
    known = partial.select("context", F.col("doc_id").alias("owner"), "first", F.col("windows").alias("n"),
                           F.lit(False).alias("later")).unionByName(
        groups.where("last > doc_id").select("context", F.col("doc_id").alias("owner"), F.lit(0).alias("first"),
                                             F.col("windows").alias("n"), F.lit(True).alias("later")))
    spans = contexts.join(known, "context").where("if(later, doc_id > owner, doc_id = owner)").select(
        "doc_id", F.struct((F.col("start") + F.col("first")).alias("start"),
                           (F.col("start") + F.col("first") + F.col("n") + window - 1).alias("end")).alias("span"))
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(2)
        for row, stop, data, offsets in text_slices(batch.column(1)):
            words, own = find_words(data, offsets), spans.slice(row, stop - row)
            count = np.diff(words.first)
            change = np.zeros(len(words.start) + 1, np.int64)
            if len(flat := own.flatten()):
                shift = np.repeat(words.first[:-1], own.value_lengths().fill_null(0).to_numpy())
                np.add.at(change, shift + flat.field("start").to_numpy(), 1)
                np.add.at(change, shift + flat.field("end").to_numpy(), -1)
            keep = np.cumsum(change)[:-1] == 0
            text, _, cut = words.joined(keep)
            kept = pa.LargeStringArray.from_buffers(stop - row, pa.py_buffer(cut), pa.py_buffer(text))
            total = np.concatenate(([0], np.cumsum(keep)))
            yield pa.record_batch([
                batch.column(0).slice(row, stop - row), kept.cast(pa.string()), pa.array(count),
                pa.array(count - np.diff(total[words.first]))], ["doc_id", "kept", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, kept, n_words, n_removed`` for each row of ``docs(doc_id, text)``.

    ``kept`` has the words left, with one space between them. Null, empty and
    blank texts have no words; further columns are ignored.
    """
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        repeated_passages(docs, window), "doc_id", "left")
    return marked.mapInArrow(_without_spans, "doc_id long, kept string, n_words long, n_removed long")


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have: word counts and a digest of the text left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
