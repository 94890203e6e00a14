"""URL filter: a sort-merge range join of page addresses with host rules.

Hosts are turned round (``blog.example.com`` becomes ``com example blog``), so
all subdomains of a rule's host lie side by side in sorted order: a rule covers
an interval of keys.  Pages and rules are dealt to ranges of keys and sorted,
and one pass over each range keeps a stack of the rules whose intervals hold the
current key; intervals nest, so a rule leaves the stack when its interval ends.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOWER = {code: code + 32 for code in range(65, 91)}
#: Ends each label, so that a key is a prefix only of its own subdomains' keys.
_END = "\x01"
_LAST = "\U0010ffff"
PLACED = "place int, key string, is_page boolean, host string, path string, verdict string"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; empty without ``://``."""
    scheme, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    path = rest[end:]
    stop = min((at for at in map(path.find, "?#") if at >= 0), default=len(path))
    return rest[:end].translate(_LOWER), path[:stop]


def host_key(host: str) -> str:
    """The labels of ``host`` from last to first, each with an end mark."""
    return "".join(label + _END for label in reversed(host.split("."))) if host else ""


def sample_bounds(pages: DataFrame, ranges: int) -> list[str]:
    """Keys that cut the pages into about equal ranges, from a bounded sample.

    They only balance the work; any bounds give the same verdicts.
    """
    hashed = F.xxhash64("url", "page_id")
    sample = pages.select("url", hashed.alias("at")).orderBy("at", "url").limit(ranges * 40)
    keys = sorted(host_key(host) + path for host, path in (split_url(row.url) for row in sample.collect()))
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def place_pages(bounds: list[str]):
    """Task function: key and range of each page.  A key that fills several
    ranges is dealt to them in turn."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            rows = []
            for url in batch.column("url"):
                host, path = split_url(url.as_py())
                key = host_key(host) + path
                low, high = bisect_left(bounds, key), bisect_right(bounds, key)
                turn += 1
                rows.append((low + turn % (high - low + 1), key, True, host, path, None))
            if rows:
                yield _placed(rows, batch.column("page_id"))

    return place


def place_rules(bounds: list[str]):
    """Task function: one row for each range that a rule's interval meets."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, path, verdict in zip(*(batch.column(name).to_pylist() for name in ("host", "path", "verdict"))):
                host, key = host or "", host_key(host or "")
                low, high = bisect_left(bounds, key), bisect_right(bounds, key + _LAST)
                rows += [(at, key, False, host, path or "", verdict) for at in range(low, high + 1)]
            if rows:
                yield _placed(rows, None)

    return place


def _placed(rows: list[tuple], page_ids: pa.Array | None) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.string(), pa.bool_(), pa.string(), pa.string(), pa.string()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    names = ["place", "key", "is_page", "host", "path", "verdict"]
    if page_ids is not None:
        columns, names = [page_ids, *columns], ["page_id", *names]
    return pa.RecordBatch.from_arrays(columns, names=names)


def sweep(default: str):
    """Task function over rows sorted by range and key, rules first."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, stack = None, []  # of (key, rules by path)
        for batch in batches:
            ids, out = [], []
            columns = (batch.column(name).to_pylist() for name in ("place", "key", "is_page", "host", "path", "verdict"))
            for row, (at, key, is_page, host, path, verdict) in enumerate(zip(*columns)):
                if at != place:
                    place, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if is_page:
                    ids.append(row)
                    out.append((host, path, *_longest(stack, path, default)))
                    continue
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                rules = stack[-1][1]
                if rules.get(path, (None, None))[1] != "block":  # of equal rules, a block wins
                    rules[path] = (host + path, verdict)
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id").take(pa.array(ids)), *(pa.array(c, pa.string()) for c in zip(*out))],
                    names=["page_id", "host", "path", "rule", "verdict"],
                )

    return judge


def _longest(stack: list[tuple[str, dict]], path: str, default: str) -> tuple[str | None, str]:
    """The longest active rule whose path begins the page's path."""
    best = (None, default)
    for _, rules in stack:
        for size in {len(p) for p in rules}:
            rule = rules.get(path[:size]) if size <= len(path) else None
            if rule and (best[0] is None or len(rule[0]) >= len(best[0])):
                best = rule
    return best


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow", ranges: int | None = None) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains when the page's path starts with
    the rule's; the longest fitting rule (host and path) decides, and of equal
    rules a block.  Returns ``page_id``, ``host``, ``path``, ``rule`` (its host
    and path, else null) and ``verdict`` (``default`` without a rule).  A null
    URL, or one without ``://``, has an empty host and path, which only a rule
    with an empty host can fit.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sample_bounds(pages, ranges)
    kind = pages.schema["page_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"page_id {kind}, {PLACED}")
    placed = pages.select("page_id", "url").mapInArrow(place_pages(bounds), schema)
    covered = rules.select("host", "path", "verdict").distinct().mapInArrow(place_rules(bounds), PLACED)
    both = placed.unionByName(covered, allowMissingColumns=True)
    return (
        both.repartition(ranges, "place")
        .sortWithinPartitions("place", "key", "is_page")
        .mapInArrow(sweep(default), f"page_id {kind}, host string, path string, rule string, verdict string")
    )
