"""Store documents as token ids in bit- or byte-shuffled, compressed blocks.

Documents are laid out in the order of their ids.  A shard is one contiguous
range of them; its ids form blocks of a fixed size.  A block's ids are
transposed into planes, so that the bytes (or bits) of equal weight lie next to
each other, and every plane is compressed with zstandard.  Blocks are rows of a
Parquet table, which any store that Spark reads can hold; a second, small table
is the chunk index, which says where each block begins.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read
from starloom.sources.storage import new_run_folder

BLOCK_IDS = 65_536
#: The id that ends every document.
END = 1
#: Words whose ids a worker keeps before it starts afresh, and the longest that is kept.
KEPT_WORDS, LONGEST_KEPT = 1_000_000, 64
#: Punctuation that follows a letter; most words occur with and without it.
AFTER_LETTER = re.compile(rb"([a-z])([.,!?;:%$&*#]+)")
BLOCKS = "shard int, block int, n_ids int, planes array<binary>, documents array<struct<doc_id: bigint, n_ids: bigint, ends: boolean>>"


def to_planes(ids: np.ndarray, unit: str = "byte") -> list[bytes]:
    """Unsigned 32-bit ids as 4 byte planes or 32 bit planes, each compressed."""
    lanes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if unit == "bit":
        planes = np.packbits(np.unpackbits(lanes, axis=1, bitorder="little").T, axis=1)
    else:
        planes = np.ascontiguousarray(lanes.T)
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given; the number of planes tells the unit."""
    unpack = zstandard.ZstdDecompressor().decompress
    lanes = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes])
    if len(planes) == 32:
        lanes = np.packbits(np.unpackbits(lanes, axis=1, count=n_ids).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(lanes.T).view("<u4").reshape(-1)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    Each word is encoded once and remembered, so a text costs a lookup per
    word.  Words that are new in a text are encoded together.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        cuts = np.searchsorted([a for a, _ in found.offsets], starts)
        self.known.update((w, ids[i:j].tobytes()) for w, i, j in zip(words, cuts, cuts[1:]))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        data = (text or "").encode()
        # Case does not matter to the vocabulary, nor does a space between a letter and punctuation,
        # which the tokenizer separates anyway; both do to the names of its special tokens.
        words = data.split() if b"<|" in data else AFTER_LETTER.sub(rb"\1 \2", data.lower()).split()
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > KEPT_WORDS:
                known.clear()
            self._learn([w for w in set(words) if w not in known])
            out = b"".join(map(known.__getitem__, words))
            for w in words:
                if len(w) > LONGEST_KEPT:
                    known.pop(w, None)
            return out


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so that its words outlive a task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, unit: str = "byte") -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and store them under ``path``.

    A NULL text is an empty one.  Each document ends with the id ``END``.  Rows
    that share a doc_id stay separate documents, in the order of their texts;
    those without one come first.  The blocks go to ``path``/blocks and their
    index to ``path``/index.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, block = _encoder(shared.value), TaskContext.get().partitionId(), 0
        end, size = np.uint32(END).tobytes(), 4 * BLOCK_IDS
        buffer, inside = bytearray(), deque()

        def row(n_bytes: int) -> dict:
            ids, parts, left = np.frombuffer(bytes(buffer[:n_bytes]), "<u4"), [], n_bytes // 4
            while left:
                doc_id, n = inside[0]
                here = min(n, left)
                parts.append({"doc_id": doc_id, "n_ids": here, "ends": here == n})
                left -= here
                if here == n:
                    inside.popleft()
                else:
                    inside[0] = (doc_id, n - here)
            del buffer[:n_bytes]
            return {"shard": shard, "block": block, "n_ids": len(ids), "planes": to_planes(ids, unit), "documents": parts}

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                buffer += ids
                inside.append((None if doc_id is None else int(doc_id), len(ids) // 4))
                while len(buffer) >= size:
                    yield pd.DataFrame([row(size)])
                    block += 1
        if buffer:
            yield pd.DataFrame([row(len(buffer))])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     # Ids travel as text: pandas would turn whole numbers beside a NULL into floats.
     .select(F.col("doc_id").cast("string"), "text")
     .mapInPandas(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))
    chunk_index(docs.sparkSession.read.parquet(f"{path}/blocks")).write.parquet(f"{path}/index")


def chunk_index(blocks: DataFrame) -> DataFrame:
    """``shard``, ``block``, ``n_ids`` and ``start``, the ids of all blocks before it."""
    stored = blocks.select("shard", "block", "n_ids")
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    return stored.withColumn("within", within).join(shards, "shard").select(
        "shard", "block", "n_ids", (F.col("before") + F.col("within")).alias("start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document as doc_id, start, n_tokens and ids_crc32, from the decoded blocks.

    Blocks of a shard are decoded in order, one at a time, so a document may
    span any number of them.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, open_id, start, n, crc = False, None, 0, 0, 0
        for batch in batches:
            done = []
            for r in batch.itertuples():
                data, position = from_planes(r.planes, r.n_ids).tobytes(), 0
                for part in r.documents:
                    if not inside:
                        inside, open_id, start, n, crc = True, part["doc_id"], r.start + position, 0, 0
                    size = part["n_ids"]
                    crc = zlib.crc32(data[4 * position:4 * (position + size)], crc)
                    n, position = n + size, position + size
                    if part["ends"]:
                        done.append((open_id, start, n, crc))
                        inside = False
            yield pd.DataFrame(done, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    index = spark.read.parquet(f"{path}/index").select("shard", "block", "start")
    named = F.col("documents").cast("array<struct<doc_id: string, n_ids: bigint, ends: boolean>>")
    return (spark.read.parquet(f"{path}/blocks").withColumn("documents", named).join(index, ["shard", "block"]).repartition("shard").sortWithinPartitions("shard", "block")
            .mapInPandas(documents, "doc_id string, start long, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def store_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and store all documents, then list them as read back."""
    path = new_run_folder(spark, "tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        write_tokens(read(spark, source_dir, "documents"), path, f.read())
    return read_documents(spark, path)
