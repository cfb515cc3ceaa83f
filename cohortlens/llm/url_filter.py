"""URL rules checked with a Bloom filter cascade.

The rules' keys are encoded in a Bloom filter. Every key that the corpus can ask for is tried on it;
those that pass without being listed go into a second filter, the listed keys that this one holds by
mistake go into a third, and so on until no error is left. For all keys of the corpus the cascade
then tells exactly which are listed. It stays as small as the list, so tasks carry it along and no
join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Block or allow a host with its subdomains, where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """All keys of rules that could fit: each suffix of the host's labels with each path prefix.

    Only prefixes of the given lengths are needed. The longest key comes first.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in sorted(path_lengths, reverse=True)]),
                       lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(
        lengths, lambda n: F.struct((-F.length(h) - n).alias("order"),
                                    F.concat(h, F.substring(path, F.lit(1), n)).alias("key")))))
    return F.transform(F.array_sort(keys), lambda x: x["key"])


class BloomFilter:
    """A set of strings that has every member and, by mistake, a share of all others."""

    def __init__(self, members: Collection[str], error: float, seed: int) -> None:
        self.size = max(64, math.ceil(-len(members) * math.log(error) / math.log(2) ** 2))
        self.probes, self.seed = max(1, round(-math.log2(error))), seed
        self.bits = bytearray(-(-self.size // 8))
        for member in members:
            for place in self._places(member):
                self.bits[place >> 3] |= 1 << (place & 7)

    def _places(self, key: str) -> Iterator[int]:
        step, start = divmod(xxhash.xxh3_128_intdigest(key.encode(), self.seed), 1 << 64)
        return ((start + i * step) % self.size for i in range(self.probes))

    def __contains__(self, key: str) -> bool:
        return all(self.bits[place >> 3] >> (place & 7) & 1 for place in self._places(key))


@dataclass(frozen=True)
class Cascade:
    """Filters of which each corrects the one before; exact for the keys it was built over."""

    filters: tuple[BloomFilter, ...]

    def __contains__(self, key: str) -> bool:
        for held, filter_ in enumerate(self.filters):
            if key not in filter_:
                return held % 2 == 1
        return len(self.filters) % 2 == 1


def build_cascade(listed: Collection[str], universe: DataFrame) -> Cascade:
    """A cascade that tells the listed keys from all other keys of ``universe`` (column key).

    The first filter's error is set so low that about as many other keys pass it as are listed. Only
    those come to the driver, and later levels hold only such errors: all of it is as small as the list.
    """
    inside, outside = set(listed), set(listed)
    first = BloomFilter(inside, min(0.5, max(1, len(inside)) / max(1, universe.count())), seed=0)

    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return keys.map(first.__contains__)

    inside, filters = {r.key for r in universe.where(passes("key")).collect()} - inside, [first]
    while inside:
        # Each level has its own hash, so that no collision outlives it.
        filters.append(BloomFilter(inside, 0.5, seed=len(filters)))
        inside, outside = {key for key in outside if key in filters[-1]}, inside
    return Cascade(tuple(filters))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    otherwise: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """The pages with four more columns: host, path, rule and verdict.

    Of the rules that fit a url, the one with the longest host and path decides; ``rule`` is null and
    ``verdict`` is ``otherwise`` where none fits. A url that is null or has no ``://`` has an empty
    host and path. If one key is listed with two verdicts, the first rule counts. Columns of the pages
    named like a new one are replaced; repeated rows stay repeated. The list of rules is given by the
    caller, and filters of about its size go to every task.
    """
    url = F.col(url_column)
    keys = rule_keys(url_host(url), url_path(url), {len(rule.path) for rule in rules})
    universe = cut_lineage(pages.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    verdicts = {rule.key: rule.verdict for rule in reversed(rules)}
    cascades = {v: build_cascade([k for k in verdicts if verdicts[k] == v], universe)
                for v in sorted(set(verdicts.values()))}

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [next(((k, v) for k in keys for v, listed in cascades.items() if k in listed), (None, otherwise))
                     for keys in batch.column(batch.num_columns - 1).to_pylist()]
            columns = [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=names)

    added = ("host", "path", "rule", "verdict")
    asked = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in added],
                         url_host(url).alias("host"), url_path(url).alias("path"), keys.alias("__keys"))
    schema = StructType([*asked.schema.fields[:-1], *StructType.fromDDL("rule string, verdict string").fields])
    names = schema.names
    return asked.mapInArrow(decide, schema)
