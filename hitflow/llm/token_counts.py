"""Count the tokens of each section of a document.

Sections can't be encoded one by one: where a text is cut changes its tokens,
and the counts would not add up to the document's. So each document is encoded
once, its tokens are mapped back to the characters they cover, and these spans
are joined with the sections' spans. A token that crosses a boundary counts
for the section that holds its first character; the counts of all sections and
of what lies outside them always add up to the document's tokens.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.bpe import shared_vocabulary, vocabulary
from hitflow.llm.words import text_slices


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of every line of the texts with its line feed, and each text's number of lines."""
    after = np.flatnonzero(data == ord("\n")) + 1
    starts, ends = np.sort(np.concatenate([offsets[:-1], after])), np.sort(np.concatenate([offsets[1:], after]))
    return starts, ends, np.diff(np.searchsorted(after, offsets, "right")) + 1


def _attribute(starts: np.ndarray, section_starts: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section that holds each place, -1 for none. Sections are in order and don't overlap."""
    if not len(section_starts):
        return np.full(len(starts), -1)
    at = np.searchsorted(section_starts, starts, "right") - 1
    return np.where((at >= 0) & (starts < section_ends[at]), at, -1)


def count_section_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, section_tokens, outside_tokens`` for each row of ``docs(doc_id, text, sections)``.

    ``sections`` is an array of ``start, end`` in code points, in order and
    without overlap; ``section_tokens`` has a count for each. Without that
    column, every line is a section, its line feed included. Null texts and
    null sections count as empty. Further columns are ignored.
    """
    name = shared_vocabulary(docs, tokenizer_file)
    given = ["sections"] if "sections" in docs.columns else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(name)
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch.column(1)):
                raw, rows = data.tobytes(), stop - row
                ids = [np.frombuffer(words.encode(raw[a:b].decode()), "<u4") for a, b in zip(offsets, offsets[1:])]
                total = np.array([len(x) for x in ids], np.int64)
                size = words.sizes[np.concatenate(ids)]
                char = np.cumsum((data & 0xC0) != 0x80) - 1
                # Tokens cover the bytes of all texts in a row, so their sizes add up to their places.
                starts = char[np.cumsum(size) - size]
                before = np.concatenate(([0], char + 1))  # characters before each byte
                if given:
                    sections = batch.column(2).slice(row, rows)
                    spans, per_text = sections.flatten(), sections.value_lengths().fill_null(0).to_numpy()
                    base, text_end = (np.repeat(before[at], per_text) for at in (offsets[:-1], offsets[1:]))
                    begin = spans.field("start").to_numpy(zero_copy_only=False) + base
                    end = np.minimum(spans.field("end").to_numpy(zero_copy_only=False) + base, text_end)
                else:
                    begin, end, per_text = _lines(data, offsets)
                    begin, end = before[begin], before[end]
                found = _attribute(starts, begin, end)
                counts = np.bincount(found[found >= 0], minlength=len(begin))
                cut = np.concatenate(([0], np.cumsum(per_text)))
                inside = np.diff(np.concatenate(([0], np.cumsum(counts)))[cut])
                yield pa.record_batch([
                    batch.column(0).slice(row, rows), pa.array(total),
                    pa.ListArray.from_arrays(cut.astype(np.int32), pa.array(counts.astype(np.int64))),
                    pa.array(total - inside)], ["doc_id", "n_tokens", "section_tokens", "outside_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *given).mapInArrow(
        run, "doc_id long, n_tokens long, section_tokens array<long>, outside_tokens long")


def paragraph_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every paragraph of all documents; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_section_tokens(docs, tokenizer_file)
