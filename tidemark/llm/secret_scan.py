"""Secret scan: credentials in texts, by pattern and by token efficiency.

Three patterns find what has a known form: values assigned to a name such as
``password``, access keys, and long runs of hexadecimal digits.  A random
string without such a form is given away by a public tokenizer: its vocabulary
holds the pieces that people write, so ordinary text needs few tokens and a
random string many.  A long string with few characters per token is reported
unless it is a digest or an identifier of known form.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests by their lengths, UUIDs, and names made of words and numbers.  A part
# of 20 letters or more may be a key, so it does not count as a word.
KNOWN = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[+/_=-]*(?:(?:[A-Z]?[a-z]{1,18}|[a-z]{19}|[A-Z]{1,19}|[0-9]+)[+/_=-]+)*"
    r"(?:[A-Z]?[a-z]{1,18}|[a-z]{19}|[A-Z]{1,19}|[0-9]+)[+/_=-]*)"
)
KINDS = ("assign", "access", "hex", "random")
# How the vocabulary splits text into pieces before it merges their bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of every pattern match, in text order.

    Names are matched before the length of their value is judged, so a short
    value still hides a name inside it.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, taken: list[Span], encode, ratio: float) -> list[Span]:
    """Strings outside ``taken`` with fewer than ``ratio`` characters a token."""
    found = []
    for match in STRING.finditer(text):
        start, end = match.span()
        if KNOWN.fullmatch(match[0]) or any(a < end and start < b for a, _, b in taken):
            continue
        if end - start < ratio * len(encode(match[0])):
            found.append((start, 3, end))
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, vocabulary: str, *, ratio: float = 2.2) -> DataFrame:
    """Find secrets in every text of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the path of a ``.tiktoken`` rank file; only the driver
    reads it.  Returns one row per row of ``docs``: ``n_assign``, ``n_access``,
    ``n_hex`` and ``n_random`` count the spans of each kind, ``spans`` lists
    them as ``kind:start:end`` by start (code points, end exclusive), and
    ``base_sha256`` is the digest of that list without the random strings.  A
    null or empty text has no spans.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pairs = (line.split() for line in ranks.value.splitlines())
        coder = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, special_tokens={}, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}
        )
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = pattern_spans(text)
                spans = sorted(base + random_spans(text, base, coder.encode_ordinary, ratio))
                kinds = [kind for _, kind, _ in spans]
                digest = hashlib.sha256(written(base).encode()).hexdigest()
                rows.append([*(kinds.count(k) for k in range(4)), digest, written(spans)])
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=NAMES)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string",
    )


NAMES = ["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"]
