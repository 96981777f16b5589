"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is a host and the start of a path, such as ``example.org/shop/``. It
fits that host and its subdomains. All rules lie in one file: their 64-bit
digests in ascending order, and their full strings. Every executor gets the
file, and its workers map it into memory, so they share one copy. Lookups are
vectorised binary searches; the full string tells a rule from a text that only
has the same digest.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.plans.workspace import run_dir

#: Rules applied where a job names none: the longest rule that fits a URL decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: URLs whose lookups are made in one go.
_AT_ONCE = 4096


class DigestArray:
    """Texts found by a binary search over their sorted digests."""

    def __init__(self, digests: np.ndarray, ends: np.ndarray, data: np.ndarray, digest=xxhash.xxh64_intdigest):
        self._digests, self._ends, self._data, self._digest = digests, ends, data, digest

    @classmethod
    def of(cls, texts: Iterable[str], digest=xxhash.xxh64_intdigest) -> "DigestArray":
        ordered = sorted((digest(text), text) for text in {text.encode() for text in texts})
        return cls(np.array([d for d, _ in ordered], np.uint64), np.cumsum([len(text) for _, text in ordered], dtype=np.int64),
                   np.frombuffer(b"".join(text for _, text in ordered), np.uint8), digest)

    @classmethod
    def mapped(cls, path: str) -> "DigestArray":
        """The array in a file written by :meth:`write`, mapped into memory."""
        n = int(np.fromfile(path, np.int64, 1)[0])
        whole = np.memmap(path, np.uint8, "r")
        return cls(whole[8:8 + 8 * n].view(np.uint64), whole[8 + 8 * n:8 + 16 * n].view(np.int64), whole[8 + 16 * n:])

    def write(self, uri: str) -> None:
        """Write the array to a new file in any store that pyarrow can reach."""
        store, path = fs.FileSystem.from_uri(uri)
        store.create_dir(path.rpartition("/")[0])
        with store.open_output_stream(path) as out:
            for part in (np.array([len(self._digests)], np.int64), self._digests, self._ends, self._data):
                out.write(part.tobytes())

    def contains(self, texts: list[str]) -> np.ndarray:
        """Whether each text is in the array."""
        keys = [text.encode() for text in texts]
        digests = np.fromiter(map(self._digest, keys), np.uint64, len(keys))
        at, found = np.searchsorted(self._digests, digests), np.zeros(len(keys), bool)
        open_ = np.arange(len(keys))
        while True:  # texts with equal digests stand next to each other
            open_ = open_[at[open_] < len(self._digests)]
            open_ = open_[self._digests[at[open_]] == digests[open_]]
            if not len(open_):
                return found
            found[open_] = [self._text(i) == keys[k] for i, k in zip(at[open_], open_)]
            at[open_] += 1
            open_ = open_[~found[open_]]

    def _text(self, i: int) -> bytes:
        return self._data[self._ends[i - 1] if i else 0:self._ends[i]].tobytes()


class UrlFilter(NamedTuple):
    """A filter that was sent to the executors: its file, its longest host, and the path lengths that rules have."""

    file: str
    longest_host: int
    lengths: tuple[int, ...]


def share_filter(spark: SparkSession, rules: Mapping[str, str]) -> UrlFilter:
    """Write the rules to the shared folder and send the file to every executor.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. The rules pass
    through this process: lists of some ten million are fine.
    """
    entries, lengths, longest_host = set(), set(), 0
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        if not host or not slash or verdict not in ("allow", "block"):
            raise ValueError(f"not a rule: {rule!r}: {verdict!r}")
        # A host alone says that it has rules; hosts without any need one lookup.
        host = host.encode().lower().decode()  # A to Z alone
        entries |= {host, f"{verdict} {host}/{path}"}
        lengths.add(1 + len(path))
        longest_host = max(longest_host, len(host))
    file = f"url-filter-{uuid.uuid4().hex}"
    uri = f"{run_dir(spark, 'urls')}/{file}"
    DigestArray.of(entries).write(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
    spark.sparkContext.addFile(uri)
    return UrlFilter(file, longest_host, tuple(sorted(lengths)))


@cache
def _rules(file: str) -> DigestArray:
    return DigestArray.mapped(SparkFiles.get(file))


def _domains(host: str, longest: int) -> list[str]:
    """The host and the domains above it, up to the longest that has a rule."""
    first = max(0, len(host) - longest)
    above = [host[i + 1:] for i in range(max(0, first - 1), len(host)) if host[i] == "."]
    return above if first else [host, *above]


def _longest_rules(hosts: list[str], paths: list[str], shared: UrlFilter) -> list[tuple[str | None, str | None]]:
    """Rule and verdict of each URL; of rules of equal length the one with the longer host counts."""
    rules = _rules(shared.file)
    above = {host: _domains(host, shared.longest_host) for host in set(hosts)}
    domains = list({domain for some in above.values() for domain in some})
    listed = {domain for domain, known in zip(domains, rules.contains(domains)) if known}
    tried = [(url, len(domain), f"{domain}{path[:length]}") for url, (host, path) in enumerate(zip(hosts, paths))
             for domain in above[host] if domain in listed for length in shared.lengths if length <= len(path)]
    best: dict[int, tuple[int, int, str, str]] = {}
    for verdict in ("allow", "block"):
        fits = rules.contains([f"{verdict} {text}" for _, _, text in tried])
        for (url, host_length, text), fit in zip(tried, fits):
            if fit:
                found = (len(text), host_length, text, verdict)
                best[url] = max(best.get(url, found), found)
    return [best[url][2:] if url in best else (None, None) for url in range(len(hosts))]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: Mapping[str, str], otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    A rule fits if its host is the URL's host or a domain above it and the
    URL's path starts with the rule's path. The longest fitting rule gives the
    verdict. URLs that no rule fits, null ones included, have a null ``rule``
    and the verdict ``otherwise``. Further columns are ignored.
    """
    shared = share_filter(pages.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, _AT_ONCE) for at in range(0, batch.num_rows, _AT_ONCE)):
                found = _longest_rules(part.column(1).to_pylist(), part.column(2).to_pylist(), shared)
                yield pa.record_batch([*part.columns, pa.array([rule for rule, _ in found], pa.string()),
                                       pa.array([verdict or otherwise for _, verdict in found], pa.string())],
                                      ["page_id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path")) \
        .mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def judge_pages(spark: SparkSession, tables_dir: str, rules: Mapping[str, str] | None = None) -> DataFrame:
    """Judge the URL of every page by ``rules``, or by :data:`RULES` if none are given."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules or RULES)
