"""Judge URLs by a list of host and path rules, through a memory-mapped array of digests.

The rules' strings are hashed to 64 bits and sorted.  Spark sends the file with
the sorted digests and the strings to each executor once, where all workers map
it into memory, so a long list costs one copy a machine and no heap.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.session import new_work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Largest size of a rule file that is sent to the executors.
MAX_FILE_BYTES = 1 << 30
VERDICTS = ("allow", "block")


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty for null or other URLs."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def rule_file(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """Pack rules (host, path, verdict) as a sorted digest array with their strings.

    Layout, in 64-bit words: number of rules, greatest number of host labels,
    number of distinct path lengths, those lengths, the sorted digests, the
    strings' ends, the verdicts; then the strings in UTF-8.  Of rules with the
    same host and path, the last one counts.
    """
    verdicts = {(host.translate(str.maketrans(UPPER, LOWER)), path): VERDICTS.index(verdict)
                for host, path, verdict in rules}
    keyed = sorted((xxhash.xxh64_intdigest(host + path), host + path, v)
                   for (host, path), v in verdicts.items())
    texts = [text.encode() for _, text, _ in keyed]
    lengths = sorted({len(path) for _, path in verdicts})
    labels = max((host.count(".") + 1 for host, _ in verdicts), default=0)
    words = [len(keyed), labels, len(lengths), *lengths, *(k for k, _, _ in keyed),
             *np.cumsum([len(t) for t in texts], dtype=np.uint64).tolist(), *(v for _, _, v in keyed)]
    return np.array(words, np.uint64).tobytes() + b"".join(texts)


class RuleArray:
    """A mapped rule file that answers which rule fits a host and path best."""

    def __init__(self, path: str):
        words = np.memmap(path, np.uint64, "r", shape=(3,))
        n, self.labels, k = (int(w) for w in words)
        table = np.memmap(path, np.uint64, "r", offset=24, shape=(k + 3 * n,)) if n else np.empty(0, np.uint64)
        self.lengths = [int(x) for x in table[:k]]
        self.digests, self.ends, self.verdicts = (table[k + i * n:k + (i + 1) * n] for i in range(3))
        self.texts = np.memmap(path, np.uint8, "r", offset=24 + table.nbytes) if n else table

    def text(self, i: int) -> str:
        return bytes(self.texts[int(self.ends[i - 1]) if i else 0:int(self.ends[i])]).decode()

    def best(self, hosts: list[str], paths: list[str]) -> list[int | None]:
        """Index of the longest fitting rule of each URL; of equally long ones that with the longest host."""
        found: list[int | None] = [None] * len(hosts)
        rank: list[tuple[int, int]] = [(-1, -1)] * len(hosts)
        keys, owners, sizes = [], [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            parts = host.split(".")
            for first in range(max(0, len(parts) - self.labels), len(parts)):
                suffix = ".".join(parts[first:])
                for n in self.lengths:
                    if n <= len(path):
                        keys.append(suffix + path[:n])
                        owners.append(row)
                        sizes.append((len(suffix) + n, len(suffix)))
        if not keys or not len(self.digests):
            return found
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, digests)
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == digests)
        for h in hits.tolist():
            i = int(at[h])
            while i < len(self.digests) and self.digests[i] == digests[h]:  # rules may share a digest
                if self.text(i) == keys[h] and sizes[h] > rank[owners[h]]:
                    found[owners[h]], rank[owners[h]] = i, sizes[h]
                i += 1
        return found


@functools.lru_cache(maxsize=4)
def _opened(name: str) -> RuleArray:
    return RuleArray(SparkFiles.get(name))


def _publish(spark: SparkSession, content: bytes) -> str:
    """Write the rule file to the shared work folder and have Spark hand it to every executor."""
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"the rules take {len(content)} bytes; split them into lists of up to {MAX_FILE_BYTES}")
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'url_rules')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    for start in range(0, len(content), 1 << 24):
        out.write(bytearray(content[start:start + (1 << 24)]))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Judge each row's ``url`` by rules (host, path, verdict), with verdicts allow and block.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's.  The longest fitting rule decides, and of equally long ones that
    with the longest host.  Without one the verdict is ``default`` and the rule
    null.

    Returns page_id, host, path, rule and verdict, a row per row of ``pages``.
    Null URLs and those without ``://`` have an empty host and path.  Other
    columns are ignored.
    """
    name = _publish(pages.sparkSession, rule_file(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        array = _opened(name)
        for hosts, paths in batches:
            best = array.best(hosts.tolist(), paths.tolist())
            yield pd.DataFrame({
                "rule": pd.Series([None if i is None else array.text(i) for i in best], dtype=object),
                "verdict": pd.Series([default if i is None else VERDICTS[int(array.verdicts[i])] for i in best],
                                     dtype=object)})

    return (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("found", judged("host", "path"))
            .select("page_id", "host", "path", "found.rule", "found.verdict"))
