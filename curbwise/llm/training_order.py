"""Token sequences in training order, as shards of equally long records.

Every sequence gets a global slot by a keyed permutation, so the order is
random, reproducible and needs no table: a training run that stopped at slot
n goes on at byte n * stride.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from array import array
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwise.llm.tables import stored
from curbwise.session import new_output_dir, ship_package

# The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words encoded in one call, and pieces put together at a time.
_AT_ONCE = 10_000
_GATHERED = 1_000_000


class Encoder:
    """Token ids of texts, for a rank file's contents.

    Token boundaries fall on single spaces, so each different word of a batch
    is encoded once. Texts where white space touches a space are encoded whole.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        if len(table) >= 1 << 16:
            raise ValueError("a vocabulary of under 65,536 tokens is needed")
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self.end = len(table)
        self.opens_word = np.zeros(self.end, bool)
        self.opens_word[[rank for token, rank in table.items() if token.startswith(b" ")]] = True

    def _words(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of the words, a space before each, and how many ids each has."""
        ids, sizes = [], []
        for k in range(0, len(words), _AT_ONCE):
            ids.append(np.array(self.encode(" " + " ".join(words[k : k + _AT_ONCE])), np.uint16))
            starts = np.flatnonzero(self.opens_word[ids[-1]])
            sizes.append(np.diff(starts, append=len(ids[-1])))
        return ids, sizes

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts as numbers of pieces, an end token after each; the ids of all pieces in a row, and their sizes.

        Null and empty texts are left out.
        """
        texts = texts.filter(pc.greater(pc.binary_length(texts), 0))
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words, order = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        starts = split.offsets.to_numpy().astype(np.int64)
        starts, stops = starts[:-1] - starts[0], starts[1:] - starts[0]
        plain = np.flatnonzero(np.fromiter(map(eq, words, map(str.strip, words)), bool, len(words)) & (pc.binary_length(coded.dictionary).to_numpy() > 0))
        number = np.full(len(words), -1)
        number[plain] = np.arange(len(plain))
        ids, sizes = self._words([words[k] for k in plain])
        rest = number[order]
        crossing = np.flatnonzero(rest < 0)
        crossed = np.searchsorted(crossing, stops) > np.searchsorted(crossing, starts + 1)
        firsts = []
        for k, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
            first = words[order[start]]
            whole = first[-1:].isspace() or crossed[k]
            if whole:
                rest[start:stop] = len(plain) + len(starts) + 1
            rest[start] = len(plain) + k
            firsts.append(np.array(self.encode(texts[k].as_py() if whole else first), np.uint16))
        ids += [*firsts, np.array([self.end], np.uint16)]
        sizes += [np.array([*map(len, firsts), 1, 0], np.int64)]
        return np.insert(rest, stops, len(plain) + len(starts)), np.concatenate(ids), np.concatenate(sizes)


def permuted(index: np.ndarray, size: int, key: str, rounds: int = 6) -> np.ndarray:
    """Where a keyed permutation of 0 to size - 1 sends each index.

    A balanced Feistel network permutes the next power of four; indexes that
    leave the range walk on until they return to it (Black and Rogaway 2002).
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = [np.uint64(int.from_bytes(hashlib.sha256(f"{key}/{r}".encode()).digest()[:8], "little") | 1) for r in range(rounds)]
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in keys:
            f = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(31))) * k
            left, right = right, left ^ ((f >> np.uint64(33)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= np.uint64(size)]
    return out.astype(np.int64)


def _tokens(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[np.ndarray]:
    """The task's texts end to end, an end token after each."""
    encoder = Encoder(ranks)
    for batch in batches:
        order, ids, sizes = encoder.pieces(batch.column("text"))
        starts = np.cumsum(sizes) - sizes
        for k in range(0, len(order), _GATHERED):
            part = order[k : k + _GATHERED]
            size = sizes[part]
            yield ids[np.repeat(starts[part] - np.cumsum(size) + size, size) + np.arange(size.sum())]


def _records(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int) -> Iterator[np.ndarray]:
    """The task's tokens cut to records of ``length``; the last one is filled with end tokens."""
    rest = np.empty(0, np.uint16)
    for tokens in _tokens(batches, ranks):
        tokens = np.concatenate([rest, tokens])
        whole = len(tokens) // length * length
        yield tokens[:whole].reshape(-1, length)
        rest = tokens[whole:]
    if len(rest):
        yield np.append(rest, np.full(length - len(rest), len(ranks.splitlines()), np.uint16)).reshape(1, length)


def _count(ranks: bytes, length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n = Encoder(ranks), 0
        for batch in batches:
            order, _, sizes = encoder.pieces(batch.column("text"))
            n += int(sizes[order].sum())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([-(-n // length)], pa.int64())], ["task", "n"])

    return count


def _place(ranks: bytes, length: int, starts: dict[int, tuple[int, int]], size: int, key: str, per_shard: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, left = starts.get(TaskContext.get().partitionId(), (0, 0))
        for records in _records(batches, ranks, length):
            n = len(records)
            slots = permuted(np.arange(at, at + n), size, key)
            at, left = at + n, left - n
            ends = pa.py_buffer(np.arange(n + 1, dtype=np.int32) * np.int32(2 * length))
            tokens = pa.Array.from_buffers(pa.binary(), n, [None, ends, pa.py_buffer(records.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array((slots // per_shard).astype(np.int32)), pa.array(slots), tokens], ["shard", "slot", "tokens"])
        if left:
            raise RuntimeError("the texts of a task changed between two reads; store them first")

    return place


def _write(folder: str, stride: int):
    """Writes each shard's records in order, under a name of its own that becomes the shard's when it is whole."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        now, out, rows = None, None, []

        def close():
            if out:
                out.close()
                store.move(rows[-1]["part"], f"{root}/{rows[-1]['file']}")

        for batch in batches:
            shards, slots, tokens = (batch.column(c) for c in ("shard", "slot", "tokens"))
            shards = shards.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                shard = int(shards[start])
                if shard != now:
                    close()
                    now, name = shard, f"shard-{shard:06d}.bin"
                    rows.append({"shard": shard, "file": name, "first_slot": slots[start].as_py(), "sequences": 0, "sum": hashlib.sha256(), "part": f"{root}/{name}.{uuid.uuid4().hex}"})
                    out = store.open_output_stream(rows[-1]["part"])
                data = b"".join(tokens[start : stop].to_pylist())
                out.write(data)
                rows[-1]["sequences"] += stop - start
                rows[-1]["sum"].update(data)
        close()
        columns = [pa.array([r[c] for r in rows], t) for c, t in (("shard", pa.int32()), ("file", pa.string()), ("first_slot", pa.int64()), ("sequences", pa.int64()))]
        sizes, sums = pa.array([r["sequences"] * stride for r in rows], pa.int64()), pa.array([r["sum"].hexdigest() for r in rows], pa.string())
        yield pa.RecordBatch.from_arrays([*columns, sizes, sums], ["shard", "file", "first_slot", "sequences", "bytes", "sha256"])

    return write


def write_training_order(docs: DataFrame, ranks: bytes, key: str = "order", length: int = 1024, per_shard: int = 8192, folder: str | None = None, max_tasks: int = 50_000) -> DataFrame:
    """Writes all texts of ``docs`` as token sequences in training order and returns the list of shards.

    ``ranks`` is the content of a tokenizer's rank file. A record is
    ``length`` 16-bit token ids; slot s is record s % per_shard of shard
    s // per_shard. Documents are packed end to end, an end token (the first
    id after the vocabulary) behind each; only the last record of each input
    task has filling. Null and empty texts are left out; other columns are
    ignored; an empty table gives no shards.

    ``docs`` must come straight from stored files: it is read twice, first to
    count each task's sequences, then to place them. ``folder`` is a URI that
    all executors can write to, by default a new one in the shared folder.
    A task writes one shard, or several neighbouring ones where there are
    more than ``max_tasks``.

    Returns shard, file, first_slot, sequences, bytes, sha256 and folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_output_dir(spark, "training_order")
    texts = docs.select("text")
    counts = {r["task"]: r["n"] for r in texts.mapInArrow(_count(ranks, length), "task int, n long").collect()}
    starts, size = {}, 0
    for task in sorted(counts):
        starts[task] = (size, counts[task])
        size += counts[task]
    shards = -(-size // per_shard)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    placed = texts.mapInArrow(_place(ranks, length, starts, size, key, per_shard), "shard int, slot long, tokens binary")
    per_task = max(1, -(-shards // max_tasks))
    task = F.floor(F.col("shard") / per_task).cast("int")
    dealt = placed.repartitionById(max(1, -(-shards // per_task)), task).sortWithinPartitions("slot")
    schema = "shard int, file string, first_slot long, sequences long, bytes long, sha256 string"
    return stored(dealt.mapInArrow(_write(folder, 2 * length), schema), "shards").withColumn("folder", F.lit(folder))
