"""Near-duplicate texts by SimHash, linked through Golay-code keys.

Every text gets a 64-bit fingerprint of its word shingles. Two texts are
linked if their fingerprints differ in at most four bits, and groups are the
connected components of these links.

Finding the links. A fingerprint is cut into segments of 21, 21 and 22 bits.
Four differing bits fall on the segments so that some two of them hold at
most two. The binary Golay code covers all 23-bit strings with balls of
radius three around its 4,096 codewords, so two strings that differ in at
most two bits have a neighbour in common and that neighbour's codeword too.
A segment's keys are the codewords of the string and of its one-bit
neighbours (six at most), and a fingerprint's keys are those of each pair of
segments. Fingerprints that share a key are compared exactly.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm.components import connected_components
from hitflow.llm.stores import stored
from hitflow.llm.words import find_words, text_slices

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_HASHES_AT_ONCE = 1 << 15

#: The Golay code's generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials divided by the generator."""
    left = values.copy()
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (_GENERATOR << (bit - 11))
    return left


def _error_patterns() -> np.ndarray:
    """For each syndrome, the only pattern of at most three wrong bits that causes it."""
    wrong = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.int64)
    table = np.zeros(2048, np.int64)
    table[_syndromes(wrong)] = wrong
    return table


_ERRORS = _error_patterns()
_BYTE_SYNDROMES = [_syndromes(np.arange(256 if at < 16 else 128, dtype=np.int64) << at) for at in (0, 8, 16)]


def nearest_codeword(values: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the Golay codeword nearest to each 23-bit value."""
    syndrome = (_BYTE_SYNDROMES[0][values & 255] ^ _BYTE_SYNDROMES[1][values >> 8 & 255]
                ^ _BYTE_SYNDROMES[2][values >> 16])
    return (values ^ _ERRORS[syndrome]) >> 11


def _segment_keys(fingerprints: np.ndarray, at: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Codewords around one segment: a row of sorted codewords each, and which of them are new in their row."""
    value = (fingerprints >> np.uint64(at)).astype(np.int64) & ((1 << bits) - 1)
    around = np.concatenate(([0], 1 << np.arange(bits)))
    codes = np.sort(nearest_codeword(value[:, None] ^ around), axis=1)
    new = np.ones(codes.shape, bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    return codes, new


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints: the row of each key's fingerprint, and the key."""
    segments = []
    for at, bits in _SEGMENTS:
        codes, new = _segment_keys(fingerprints, at, bits)
        most = int(new.sum(axis=1).max(initial=1))
        order = np.argsort(~new, axis=1, kind="stable")[:, :most]
        segments.append((np.take_along_axis(codes, order, 1), np.take_along_axis(new, order, 1)))
    rows, keys = [], []
    for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        (a, a_new), (b, b_new) = segments[i], segments[j]
        both = a_new[:, :, None] & b_new[:, None, :]
        key = (pair << 24) | (a[:, :, None] << 12) | b[:, None, :]
        rows.append(np.nonzero(both)[0])
        keys.append(key[both])
    return np.concatenate(rows), np.concatenate(keys)


def text_fingerprints(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text; see :func:`fingerprints`."""
    out = np.zeros(len(column), np.uint64)
    for row, stop, data, offsets in text_slices(column):
        words = find_words(data, offsets, lower=True)
        joined, start, _ = words.joined()
        n = np.diff(words.first)
        shingles = np.where(n > 0, np.maximum(n - shingle_words + 1, 1), 0)
        text = np.repeat(np.arange(stop - row), shingles)
        first = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[:-1][text]
        last = np.minimum(first + shingle_words, words.first[1:][text]) - 1
        begin, end = start[first], start[last] + (words.end - words.start)[last]
        raw, ones = joined.tobytes(), np.zeros((stop - row, 64), np.int64)
        for at in range(0, len(text), _HASHES_AT_ONCE):
            part = slice(at, at + _HASHES_AT_ONCE)
            hashes = np.array([xxhash.xxh64_intdigest(raw[a:b], _SEED)
                               for a, b in zip(begin[part].tolist(), end[part].tolist())], "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            edge = np.flatnonzero(np.diff(text[part], prepend=-1))
            ones[text[part][edge]] += np.add.reduceat(bits, edge, axis=0, dtype=np.int64)
        above = (2 * ones > shingles[:, None]).astype(np.uint8)
        out[row:stop] = np.packbits(above, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every text.

    A-Z are lower-cased, words split at white space, and shingles of
    ``shingle_words`` words hashed with XXH64, repeats included; a bit is set
    if it is set in over half of the hashes. A text with fewer words is one
    shingle. Null, empty and blank texts have the fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_fingerprints(batch.column(1), shingle_words)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, fingerprint long")


def _spread_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy()
        for at in range(0, len(values), 4096):
            part = values[at:at + 4096]
            row, key = fingerprint_keys(part.view(np.uint64))
            yield pa.record_batch([pa.array(key.astype(np.int32)), pa.array(part[row])], ["key", "fingerprint"])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as the links ``a, b``: one from each node to its smallest relative."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def _links_in_buckets(max_distance: int):
    """Compare the fingerprints of each key; batches come sorted by key."""
    def compare(key: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        bits, at = value.view(np.uint64), np.arange(len(key))
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        held, step = 0, 1
        while len(at):
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_distance]
            pairs.append((value[near], value[near + step]))
            held, step = held + len(near), step + 1
            if held > 1 << 20:
                pairs = [_forest(*map(np.concatenate, zip(*pairs)))]
                held = len(pairs[0][0])
        if held:
            a, b = _forest(*map(np.concatenate, zip(*pairs)))
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, value = np.empty(0, np.int32), np.empty(0, np.int64)
        for batch in batches:
            key = np.concatenate((key, batch.column(0).to_numpy()))
            value = np.concatenate((value, batch.column(1).to_numpy()))
            if len(key) > 1 << 18 and key[0] != key[-1]:
                whole = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
                yield from compare(key[:whole], value[:whole])
                key, value = key[whole:], value[whole:]
        yield from compare(key, value)

    return run


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` whose components are those of all pairs within ``max_distance`` bits.

    ``distinct`` has one row for each value of ``fingerprint``. Each key's
    comparisons are reported as a spanning forest, so a dense group yields a
    row for each member and not for each pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances up to {MAX_DISTANCE}")
    keys = distinct.select("fingerprint").mapInArrow(_spread_keys, "key int, fingerprint long")
    dealt = keys.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(_links_in_buckets(max_distance), "a long, b long")


def _placed(marked: DataFrame, max_distance: int) -> DataFrame:
    """``fingerprint, low, root``: each fingerprint's smallest id, and the smallest fingerprint of its group."""
    lowest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    roots = connected_components(fingerprint_links(lowest, max_distance))
    return stored(lowest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                  .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")), "simhash")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id reachable over links, itself included.

    Texts with equal fingerprints are one node, so a group of copies costs no
    pairs. Rows with a repeated id count as one document of that id; a null id
    is kept, and its component is null if no other id is in it. An empty table
    gives an empty result; further columns are ignored.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    placed = _placed(marked, max_distance)
    groups = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    named = placed.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _with_fingerprint(docs: DataFrame, text_col: str, shingle_words: int) -> DataFrame:
    """All columns of ``docs`` and ``_fingerprint``."""
    at, names = docs.columns.index(text_col), [*docs.columns, "_fingerprint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_fingerprints(batch.column(at), shingle_words)
            yield pa.record_batch([*batch.columns, pa.array(found.view(np.int64))], names)

    return docs.mapInArrow(run, type(docs.schema)(list(docs.schema.fields)).add("_fingerprint", "long"))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near duplicates, all columns kept: the row with the smallest id.

    Every row is a document of its own here. Of rows with the same id, only
    near duplicates are dropped, and a row without an id stays if its group
    has no row with one.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    first = F.min(F.struct(F.col("low").isNull().alias("none"), "low", "fingerprint"))
    kept = (_placed(marked, max_distance).groupBy("root").agg(first.alias("first"))
            .select(F.col("first.low").alias("_kept"), F.col("first.fingerprint").alias("_print")))
    # Ids that don't tell rows apart. Mostly there are none; the written table's size lets the planner see that.
    vague = stored(marked.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "simhash")
    clear = kept.join(vague, F.col("_kept") == F.col("doc_id"), "left_anti").where("_kept is not null")
    alone = docs.join(clear, docs[id_col] == clear["_kept"], "left_semi")

    unclear = _with_fingerprint(docs.join(vague.withColumnRenamed("doc_id", "_vague"),
                                          docs[id_col].eqNullSafe(F.col("_vague")), "left_semi"), text_col, shingle_words)
    chosen = unclear.join(kept, unclear[id_col].eqNullSafe(kept["_kept"]) & (unclear["_fingerprint"] == kept["_print"]),
                          "left_semi").dropDuplicates([id_col, "_fingerprint"])
    return alone.unionByName(chosen.drop("_fingerprint"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
