"""Texts as token ids in compact files that Spark, or any Parquet reader, can read from any block on.

Ids are stored in blocks by a patched frame of reference.  A block keeps its smallest
id and how far every id lies above it, packed at the bit width that most of them need;
the few wider ones are listed as exceptions.  A file row is a *segment*: whole documents
in order, their ids in blocks, and where each block starts.

Files are written in ascending ``doc_id`` order by sorted, range-partitioned tasks, one
shard each, through Spark's committed Parquet writer.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 4096
#: Share of a block's ids that the packed width must hold; the rest are exceptions.
PACKED_SHARE = 0.95
#: A segment ends with the document that fills it.
SEGMENT_IDS = 1 << 18
#: A block's header: ids, smallest id, packed width and exceptions.
HEADER = struct.Struct("<IIBI")
SEGMENT = "shard int, segment int, start long, doc_ids array<long>, lengths array<long>, block_starts array<long>, blocks binary"


def pack_block(ids: np.ndarray, share: float = PACKED_SHARE) -> bytes:
    """One block of ids (unsigned 32-bit, at least one) as header, packed ids and exceptions."""
    least = ids.min()
    above = ids - least
    width = int(np.partition(above, at := int(share * (len(ids) - 1)))[at]).bit_length()
    wide = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.empty(0, int)
    bits = np.unpackbits(above.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width:]
    return b"".join([HEADER.pack(len(ids), least, width, len(wide)), np.packbits(bits).tobytes(),
                     wide.astype("<u4").tobytes(), above[wide].astype("<u4").tobytes()])


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``start``."""
    count, least, width, exceptions = HEADER.unpack_from(data, start)
    start += HEADER.size
    packed = -(-count * width // 8)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(np.frombuffer(data, np.uint8, packed, start), count=count * width).reshape(count, width)
    above = np.packbits(bits).view(">u4").astype(np.uint32)
    wide = np.frombuffer(data, "<u4", 2 * exceptions, start + packed)
    above[wide[:exceptions]] = wide[exceptions:]
    return above + np.uint32(least)


#: White space as byte-level tokenizers see it.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Runs of white space that a token may span over a cut, and the character that marks the cuts.
LONG_SPACES = f"[{SPACES}]{{3}}|[{SPACES}]{{2}}$|\0".replace("\0", r"\x00")


class Encoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, each distinct word once.

    Byte-level tokenizers never join a word with white space after it, so a text has the
    ids of its words, each taken with the white space before it.  Ids of up to
    ``remembered`` words are kept.  Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered, self.known = Tokenizer.from_str(tokenizer_json), remembered, {}
        parts = json.loads(tokenizer_json)
        splitter = parts.get("pre_tokenizer") or {}
        self.by_word = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
                        and not parts.get("normalizer") and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"]
                                                                    for t in parts.get("added_tokens", [])))

    def _encode(self, texts: list) -> list:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            yield from (self._encode([text])[0] for text in texts.to_pylist())
            return
        for text, spaced in zip(texts, pc.match_substring_regex(texts, LONG_SPACES)):
            text = text.as_py()
            if spaced.as_py():
                words = WORDS.findall(text)
            else:
                # a mark before every space and line end cuts faster than a pattern
                words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
            try:
                yield b"".join(map(self.known.__getitem__, words))
            except KeyError:
                if len(self.known) > self.remembered:
                    self.known.clear()
                new = list(set(words).difference(self.known))
                self.known.update(zip(new, self._encode(new)))
                yield b"".join(map(self.known.__getitem__, words))


_encoders: dict = {}


def encoder(tokenizer_json: str) -> Encoder:
    """The worker process's encoder, which later tasks find with its words remembered."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = Encoder(tokenizer_json)
    return _encoders[tokenizer_json]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, segment_ids: int = SEGMENT_IDS,
                      block_ids: int = BLOCK_IDS) -> None:
    """Write the token ids of every whole ``text`` of ``docs``, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``tokenizer_json`` is the content of a tokenizer file.  A null text counts as empty; a
    null ``doc_id`` comes first, and rows with equal ids keep the order of the table.
    Other columns are ignored.  ``path`` must not exist yet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment, start, filled, held, doc_ids, lengths = TaskContext.get().partitionId(), 0, 0, 0, [], [], []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            blocks = [pack_block(ids[at:at + block_ids]) for at in range(0, len(ids), block_ids)]
            starts = np.cumsum([0] + [len(block) for block in blocks[:-1]])
            columns = [shard, segment, start, list(doc_ids), list(lengths), starts.tolist(), b"".join(blocks)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)], names=[
                "shard", "segment", "start", "doc_ids", "lengths", "block_starts", "blocks"])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(shared.value).encode(batch.column("text"))):
                held += [ids, end]
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4 + 1)
                filled += lengths[-1]
                if filled >= segment_ids:
                    yield flush()
                    segment, start, filled, held, doc_ids, lengths = segment + 1, start + filled, 0, [], [], []
        if doc_ids:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.monotonically_increasing_id().alias("place"))
    in_order = rows.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place")
    in_order.mapInArrow(encode, SEGMENT).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files at ``path``.

    ``ids`` are little-endian unsigned 32-bit integers and end with the end id; ``start``
    is the number of ids of all documents before it.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    # one row per shard, that is per task that wrote
    sizes = segments.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = sizes.select("shard", F.coalesce(F.sum("size").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                ids = np.concatenate([unpack_block(row["blocks"], at) for at in row["block_starts"]]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"] + row["before"]), pa.array(ends - starts),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return segments.join(F.broadcast(before), "shard").select("start", "before", "doc_ids", "lengths", "block_starts", "blocks").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")
