"""Token ids of a corpus as packed binary files.

A file holds blocks of ids in patched frame-of-reference form.  The smallest id
of a block is subtracted from all, and the differences are packed at a width
that fits most of them (a chosen percentile); the high bits of the others are
kept in an exception list.  An index at the end gives the start of every block
and the id count of every document, so any run of ids can be read alone.

Layout, all numbers little-endian::

    "TMID" | blocks | doc_counts u32 * docs | block_starts u64 * blocks
           | docs u64 | blocks u64 | ids u64
    block:   ids u32 | least u32 | width u8 | exceptions u32
           | packed ids | exception places u32 * n | exception high bits u32 * n

Spark sorts the documents by ``doc_id`` into ranges and writes a file for each.
Files of lost or repeated tasks do no harm: only those listed in the results of
the tasks that succeeded are ever read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import words as W
from tidemark.llm.tables import small_transfers, stored
from tidemark.session import scratch_path

MAGIC = b"TMID"
BLOCK = "<IIBI"
TAIL = "<QQQ"
BLOCK_IDS = 1 << 16


def pack_block(ids: np.ndarray, percentile: float = 98.0) -> bytes:
    """One block of ids (unsigned 32-bit, at least one)."""
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype(np.uint32)
    usual = int(np.percentile(rest, percentile, method="lower"))
    width = usual.bit_length()
    far = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=np.int64)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width)
    packed = np.packbits(bits.ravel(), bitorder="little") if width else np.zeros(0, dtype=np.uint8)
    high = rest[far] >> np.uint32(width)
    return b"".join(
        [struct.pack(BLOCK, len(ids), least, width, len(far)), packed.tobytes(), far.astype("<u4").tobytes(), high.astype("<u4").tobytes()]
    )


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``start``."""
    count, least, width, exceptions = struct.unpack_from(BLOCK, data, start)
    at, size = start + struct.calcsize(BLOCK), -(-count * width // 8)
    rest = np.zeros((count, 32), dtype=np.uint8)
    packed = np.frombuffer(data, dtype=np.uint8, count=size, offset=at)
    rest[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(rest, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)
    places = np.frombuffer(data, dtype="<u4", count=exceptions, offset=at + size)
    high = np.frombuffer(data, dtype="<u4", count=exceptions, offset=at + size + 4 * exceptions)
    ids[places] |= high << np.uint32(width) if width < 32 else np.uint32(0)
    return ids + np.uint32(least)


class TokenWriter:
    """Write documents' ids to a binary stream, block by block."""

    def __init__(self, stream):
        self.stream, self.starts, self.counts, self.rest = stream, [], [], np.zeros(0, dtype=np.uint32)
        self.at = stream.write(MAGIC) or len(MAGIC)

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append the ids of some documents, ``counts`` of each."""
        self.counts.append(counts.astype("<u4"))
        self.rest = np.concatenate([self.rest, ids])
        while len(self.rest) >= BLOCK_IDS:
            self._block(self.rest[:BLOCK_IDS])
            self.rest = self.rest[BLOCK_IDS:]

    def _block(self, ids: np.ndarray) -> None:
        block = pack_block(ids)
        self.stream.write(block)
        self.starts.append(self.at)
        self.at += len(block)

    def finish(self) -> int:
        """Write what is left and the index; returns the number of ids."""
        if len(self.rest):
            self._block(self.rest)
        counts = np.concatenate(self.counts) if self.counts else np.zeros(0, dtype="<u4")
        total = int(counts.sum(dtype=np.uint64))
        self.stream.write(counts.tobytes() + np.array(self.starts, dtype="<u8").tobytes())
        self.stream.write(struct.pack(TAIL, len(counts), len(self.starts), total))
        return total


def read_documents(stream) -> Iterator[np.ndarray]:
    """The ids of each document of a token file, from a seekable stream."""
    stream.seek(0)
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    size = stream.seek(0, 2)
    stream.seek(size - struct.calcsize(TAIL))
    docs, blocks, _ = struct.unpack(TAIL, stream.read(struct.calcsize(TAIL)))
    index = size - struct.calcsize(TAIL) - 4 * docs - 8 * blocks
    stream.seek(index)
    counts = np.frombuffer(stream.read(4 * docs), dtype="<u4")
    starts = np.frombuffer(stream.read(8 * blocks), dtype="<u8").tolist() + [index]
    held, block = np.zeros(0, dtype=np.uint32), 0
    for count in counts.tolist():
        parts = [held]
        have = len(held)
        while have < count:
            stream.seek(starts[block])
            parts.append(unpack_block(stream.read(starts[block + 1] - starts[block])))
            have, block = have + len(parts[-1]), block + 1
        held = np.concatenate(parts) if len(parts) > 1 else held
        yield held[:count]
        held = held[count:]


# Letters a-z and ß to ÿ (two bytes each), and punctuation.  An apostrophe could
# begin one of the endings that the tokenizer splits off, so it is neither.
_LETTERS = bytes([*range(97, 123), 0xC3, *sorted({*range(0x9F, 0xC0)} - {0xB7})])
_MARKS = bytes(sorted({*range(33, 127)} - {*range(48, 58), *range(65, 91), *range(97, 123), 39}))
PIECES = W.byte_classes(W.BLANKS, _LETTERS, _MARKS, rest=3)


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of what is encoded by itself, and whether it is plain.

    A word of letters with punctuation after it makes two plain pieces, just as
    the tokenizer splits it.  Any other word stays whole.
    """
    starts, ends = W.spans(data, offsets, PIECES)
    kind = PIECES[data[starts]]
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[offsets] = True
    fresh = np.ones(len(starts), dtype=bool)
    fresh[1:] = (starts[1:] != ends[:-1]) | opens[starts[1:]]
    word = np.cumsum(fresh) - 1
    whole = np.bincount(word, weights=(kind == 3) | (~fresh & (kind == 1))) > 0
    ends_of_words = ends[np.append(fresh[1:], True)[: len(ends)]]
    ends = np.where(whole[word], ends_of_words[word], ends)
    kept = fresh | ~whole[word]
    return starts[kept], ends[kept], ~whole[word][kept]


#: Texts encoded together; hashing them takes some fifty times as much memory.
ENCODED_BYTES = 1 << 20


class WordEncoder:
    """Encode texts with a tokenizer that never joins words across white space.

    Each distinct word is encoded once and its ids are put in place, since a
    corpus repeats most of its words; up to ``most_known`` words are remembered.
    ``encode`` gives the same ids as the tokenizer gives for the whole texts.
    """

    def __init__(self, definition: str, most_known: int = 300_000):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        # Plain pieces are in normal form and need no further splitting.
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.final[[number for piece, number in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}  # ids as unsigned 32-bit integers
        self.most_known = most_known

    def _learn(self, plain: list[bytes], whole: list[bytes]) -> None:
        """Encode new pieces; the last token of a plain piece is marked as such."""
        for at in range(0, len(plain), 1 << 14):
            some = plain[at : at + (1 << 14)]
            lines = [b" ".join(some[i : i + 64]).decode() for i in range(0, len(some), 64)]
            ids = [i for line in self.plain.encode_batch_fast(lines, add_special_tokens=False) for i in line.ids]
            ends = (4 * np.flatnonzero(self.final[ids]) + 4).tolist()
            packed = np.array(ids, dtype=np.uint32).tobytes()
            for piece, start, end in zip(some, [0, *ends], ends, strict=False):
                self.known[piece] = packed[start:end]
        for piece in whole:
            ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
            self.known[piece] = np.array(ids, dtype=np.uint32).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has; null has none."""
        data, offsets = W.text_bytes(texts)
        # "<|" may begin a special token, which is matched before case is dropped
        if b"<|" not in data.tobytes():
            data = W.LOWER[data]
        raw = data.tobytes()
        starts, ends, plain = split_pieces(data, offsets)
        _, first, which = np.unique(W.span_hasher(data)(starts, ends), return_index=True, return_inverse=True)
        distinct = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        if len(self.known) > self.most_known:
            self.known = {}
        new = [(piece, alone) for piece, alone in zip(distinct, plain[first].tolist()) if piece not in self.known]
        self._learn([piece for piece, alone in new if alone], [piece for piece, alone in new if not alone])
        found = [self.known[piece] for piece in distinct]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        ids = np.frombuffer(b"".join(found), dtype=np.uint32)
        begins = np.cumsum(lengths) - lengths
        count = lengths[which]
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[which] - ends + count, count)
        return ids[at], W.per_document(count, np.searchsorted(starts, offsets))


def write_files(folder: str, encoders, end_id: int):
    """Task function: encode sorted documents into one file; a row per document
    tells its file and place there.  ``encoders`` is a broadcast dictionary with
    the tokenizer's ``definition``.  A Python worker keeps it from task to task,
    and in it the encoder that it makes of it, with the words it has learned."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)
        known = encoders.value
        if "encoder" not in known:
            known["encoder"] = WordEncoder(known["definition"])
        name, encoder, total = f"{uuid.uuid4().hex}.tokens", known["encoder"], 0
        writer = stream = None
        for batch in batches:
            if not len(batch):
                continue
            if writer is None:
                store.create_dir(base, recursive=True)
                stream = store.open_output_stream(f"{base}/{name}")
                writer = TokenWriter(stream)
            for start, end, _, _ in W.slices(batch.column("text"), ENCODED_BYTES):
                ids, counts = encoder.encode(batch.column("text").slice(start, end - start))
                places = np.cumsum(counts)
                writer.add(np.insert(ids, places, np.uint32(end_id)), counts + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, end - start),
                        pa.array([name] * (end - start)),
                        pa.array(np.arange(total, total + end - start)),
                    ],
                    names=["doc_id", "file", "place"],
                )
                total += end - start
        if writer is not None:
            writer.finish()
            stream.close()

    return write


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, *, end_id: int = 2) -> DataFrame:
    """Encode every text of ``docs`` into token files in ``folder``.

    ``tokenizer`` is the path of a tokenizer definition (JSON) whose pieces do
    not cross white space; only the driver reads it.  ``folder`` is a URI or
    path that executors share.  Documents come in ascending ``doc_id`` order
    (null first), each followed by ``end_id``; a null or empty text is that id
    alone.  Returns the index: ``doc_id``, ``file`` and ``place`` in the file.
    """
    encoders = docs.sparkSession.sparkContext.broadcast({"definition": Path(tokenizer).read_text()})
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write_files(folder, encoders, end_id), f"doc_id {kind}, file string, place long")
    with small_transfers(docs.sparkSession):
        index = stored(written, "token_index")
    encoders.destroy()
    return index


def digest_files(folder: str):
    """Task function: length and checksum of each document of the files."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_file(f"{base}/{name}") as stream:
                    rows = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in read_documents(stream)]
                counts, sums = np.array(rows, dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(rows)), pa.array(np.arange(len(rows))), pa.array(np.cumsum(counts) - counts), pa.array(counts), pa.array(sums)],
                    names=["file", "place", "before", "n_tokens", "ids_crc32"],
                )

    return digest


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the files of ``index`` back: one row per document with ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids
    as little-endian unsigned 32-bit integers)."""
    files = stored(index.groupBy("file").agg(F.min("doc_id").alias("least")), "token_files")
    spread = files.select("file").repartition(max(1, files.count()))  # a task for each file
    read = spread.mapInArrow(
        digest_files(folder), "file string, place long, before long, n_tokens long, ids_crc32 long"
    )
    read = stored(read, "token_digests")
    totals = read.groupBy("file").agg(F.sum("n_tokens").alias("total")).join(files, "file")
    earlier = Window.orderBy(F.col("least").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return (
        index.join(read, ["file", "place"])
        .join(offsets, "file")
        .select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def encode_corpus(docs: DataFrame, tokenizer: str, *, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and return what they hold, read back."""
    folder = folder or scratch_path(docs.sparkSession, "token_files")
    return read_token_files(write_token_files(docs, tokenizer, folder, end_id=end_id), folder)
