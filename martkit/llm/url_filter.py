"""Filtering of urls by a list of sites kept as a sorted array of digests.

A site is a host and the beginning of a path, such as example.org/shop/, and
covers the host's subdomains.  The list becomes one file: sorted 64-bit digests
of the sites, then the sites themselves.  Spark ships the file to every
executor, where Python workers map it into memory and share its pages.  A url
is looked up by the digests of all sites it could belong to, with one binary
search for a whole batch, and a hit counts only if the stored site is equal.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.llm.common import table

#: Sites with a verdict of their own, whatever the list says.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)

#: Sites blocked in full: betting, advertising, spam and adult pages.
BLOCKED_SITES = tuple(
    f"{name}.example.{ending}/"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for ending in ("com", "net", "org")
)


def _digest(site: str) -> int:
    return xxhash.xxh64_intdigest(site.encode("utf-8", "surrogatepass"))


def write_sites(sites: Iterable[tuple[str, str]], path: str, most: int = 50_000_000) -> None:
    """Writes (site, verdict) pairs as a sorted digest array.

    The file holds the numbers of path lengths, of sites and of the labels in the longest
    host, these lengths,
    the sites' digests in order, the ends of their strings and the strings,
    each led by its verdict.  More than ``most`` sites are refused, as the file
    goes to every executor.  Of repeated sites the last counts.
    """
    known = {site: verdict for site, verdict in sites}
    if len(known) > most:
        raise ValueError(f"{len(known)} sites are more than {most}")
    lengths = sorted({len(site) - site.index("/") if "/" in site else 0 for site in known})
    labels = max((site.partition("/")[0].count(".") + 1 for site in known), default=0)
    ordered = sorted(
        (_digest(site), f"{verdict} {site}".encode("utf-8", "surrogatepass")) for site, verdict in known.items()
    )
    with open(path, "wb") as file:
        np.array([len(lengths), len(ordered), labels, *lengths], np.uint64).tofile(file)
        np.array([digest for digest, _ in ordered], np.uint64).tofile(file)
        np.cumsum([0, *(len(text) for _, text in ordered)], dtype=np.uint64).tofile(file)
        file.writelines(text for _, text in ordered)


class SiteArray:
    """A file of :func:`write_sites`, mapped into memory."""

    def __init__(self, path: str):
        n_lengths, size, self.labels = np.fromfile(path, np.uint64, 3).tolist()
        numbers = np.memmap(path, np.uint64, "r", 24, n_lengths + 2 * size + 1)
        self.path_lengths = numbers[:n_lengths].tolist()
        self.digests, self.ends = numbers[n_lengths : n_lengths + size], numbers[n_lengths + size :]
        self.texts = np.memmap(path, np.uint8, "r", 24 + numbers.nbytes) if size else np.zeros(0, np.uint8)

    def _text(self, at: int) -> str:
        return bytes(self.texts[int(self.ends[at]) : int(self.ends[at + 1])]).decode("utf-8", "surrogatepass")

    def verdicts(self, urls: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """The longest site that each (host, path) belongs to, with its verdict."""
        owners, sites = [], []
        for n, (host, path) in enumerate(urls):
            labels = host.rsplit(".", self.labels)[-self.labels :] if host else []
            for cut in range(len(labels)):
                own = ".".join(labels[cut:])
                for length in self.path_lengths:
                    if length <= len(path):
                        owners.append(n)
                        sites.append(own + path[:length])
        found: list[tuple[str, str] | None] = [None] * len(urls)
        digests = np.array([_digest(site) for site in sites], np.uint64)
        places = np.searchsorted(self.digests, digests)
        for k in np.flatnonzero(places < len(self.digests)):
            at = int(places[k])
            while at < len(self.digests) and self.digests[at] == digests[k]:  # sites whose digests collide lie together
                verdict, site = self._text(at).split(" ", 1)
                best = found[owners[k]]
                if site == sites[k] and (best is None or len(site) > len(best[0])):
                    found[owners[k]] = site, verdict
                at += 1
        return found


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, A-Z in lower case, and the path of a url; both empty for NULL
    and without ``://``."""
    _, there, rest = (url or "").partition("://")
    if not there:
        return "", ""
    cuts = [at for mark in "?#" if (at := rest.find(mark)) >= 0]
    rest = rest[: min(cuts, default=len(rest))]
    host, slash, path = rest.partition("/")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path


def ship_sites(spark: SparkSession, sites: Iterable[tuple[str, str]]) -> str:
    """Makes a digest array of the sites and gives it to all executors; returns
    the name under which their workers find it."""
    name = f"sites-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="sites-"), name)
    write_sites(sites, path)
    spark.sparkContext.addFile(path)
    return name


def judge_urls(
    df: DataFrame,
    url: str = "url",
    rules: Iterable[tuple[str, str]] = RULES,
    blocked: Iterable[str] = BLOCKED_SITES,
) -> DataFrame:
    """``df`` without its url, with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest of ``rules`` that fits decides and is named; where none does, a
    url on a ``blocked`` site is blocked and all others are allowed, NULL and
    malformed ones too.  Rows are judged one by one; existing columns with the
    new names are replaced.
    """
    spark = df.sparkSession
    names = ["host", "path", "rule", "verdict"]
    rest = df.drop(url, *names)
    files = ship_sites(spark, rules), ship_sites(spark, ((site, "block") for site in blocked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, listed = (SiteArray(SparkFiles.get(name)) for name in files)
        for batch in batches:
            urls = [host_and_path(one) for one in batch.column(batch.num_columns - 1).to_pylist()]
            ruled, met = own.verdicts(urls), listed.verdicts(urls)
            verdicts = [r[1] if r else m[1] if m else "allow" for r, m in zip(ruled, met)]
            columns = [[u[0] for u in urls], [u[1] for u in urls], [r and r[0] for r in ruled], verdicts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c, pa.string()) for c in columns)], names=[*batch.schema.names[:-1], *names]
            )

    schema = T.StructType([*rest.schema.fields, *(T.StructField(name, T.StringType()) for name in names)])
    return df.select(*rest.columns, url).mapInArrow(run, schema)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"))
