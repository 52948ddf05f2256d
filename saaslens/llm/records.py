"""Write token ids as length-delimited binary records, with an offset index.

A shard holds one record for each document, framed as: length of the data
(8 bytes), masked checksum of the length (4), the data, masked checksum of
the data (4), all little-endian. The data are token ids of two bytes each,
or four where the vocabulary needs them. Beside each shard, an index file
lists document id, offset and number of tokens (8 bytes each), so that a
reader can fetch records in any order. Checksums are CRC-32, rotated and
shifted so that a checksum stored in data doesn't check itself.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saaslens.llm.textops import chunks, stored, text_bytes

_INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_MARKS = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'))
MANIFEST = "shard string, first long, n_docs long, n_tokens long, width int"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    size = struct.pack("<Q", len(data))
    return b"".join([size, struct.pack("<I", masked(size)), data, struct.pack("<I", masked(data))])


def unframe(stream) -> bytes:
    """The next record's data; raises ``ValueError`` if a checksum doesn't fit."""
    head = stream.read(12)
    size, check = struct.unpack("<QI", head)
    if masked(head[:8]) != check:
        raise ValueError("a record's length is damaged")
    data = stream.read(size)
    if len(data) < size or masked(data) != struct.unpack("<I", stream.read(4))[0]:
        raise ValueError("a record's data are damaged")
    return data


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


class WordTokenizer:
    """Encodes many texts at once with a tokenizer that drops white space and folds case.

    Its tokens span neither white space nor the step from a letter to a
    punctuation mark other than the apostrophe. So texts are cut there, and
    each distinct word is encoded once for a chunk of texts; the words met
    first, which include the frequent ones, are remembered.
    """

    REMEMBERED = 400_000

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.marks = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = ["one", "two", ",", "ten"]
        if self.ids(" One\nTwo, ten") != [i for p in parts for i in self.ids(p)] or self.ids("one") != self._letters("one"):
            raise ValueError("the tokenizer has to drop white space, fold case and part words from punctuation")

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        """A word of the letters a-z needs neither normalising nor cutting."""
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        new = {w: array("I", self._letters(w)).tobytes() for w in words if w not in self.known and w.isascii() and w.isalpha()}
        other = [w for w in words if w not in self.known and w not in new]
        if other:
            found = self.tokenizer.encode(other, is_pretokenized=True, add_special_tokens=False)
            ends = 4 * np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(other)))
            ids = array("I", found.ids).tobytes()
            new |= {w: ids[a:b] for w, a, b in zip(other, [0, *ends.tolist()], ends.tolist())}
        out = [new[w] if w in new else self.known[w] for w in words]
        self.known |= dict(islice(new.items(), max(0, self.REMEMBERED - len(self.known))))
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts and the offsets of each text."""
        raw, offsets = text_bytes(column)
        letter = _LETTERS[raw]
        raw = np.where(letter & (raw < 97), raw + 32, raw).astype(np.uint8)
        solid = (raw != 32) & (raw != 10)
        starts = solid.copy()
        starts[1:] &= ~solid[:-1] | letter[:-1] & _MARKS[raw[1:]]
        heads = offsets[:-1][offsets[:-1] < len(raw)]
        starts[heads] = solid[heads]
        at = np.flatnonzero(starts)
        if not len(at):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        places = np.append(np.cumsum(solid)[at] - 1, solid.sum())
        words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(places), pa.py_buffer(raw[solid])).dictionary_encode()
        spelled = self._encode_words(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled)) // 4
        ids, first, code = np.frombuffer(b"".join(spelled), np.uint32), np.cumsum(sizes) - sizes, words.indices.to_numpy()
        many = sizes[code]
        stops = np.append(0, np.cumsum(many))
        out = ids[np.arange(stops[-1]) + np.repeat(first[code] - stops[:-1], many)]
        bounds = stops[np.searchsorted(at, offsets)]
        joined = raw.tobytes()
        if any(mark in joined for mark in self.marks):
            # Special tokens may be spelled out in a text; the tokenizer then sees the text as it is.
            parts = [
                np.array(self.ids(column[i].as_py()), np.uint32) if any(m in joined[offsets[i] : offsets[i + 1]] for m in self.marks) else out[a:b]
                for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
            ]
            out, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return out, bounds


def _write(folder: str, definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        width = 2 if max(tokenizer.tokenizer.get_vocab_size(), end_id + 1) <= 65536 else 4
        store, root = _opened(folder)
        # A repeated attempt writes files of its own; only those that its rows name are read.
        shard = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        index, offset, out = [], 0, None
        for batch in chunks(batches, "text"):
            out = out or store.open_output_stream(f"{root}/{shard}.records")
            ids, places = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, places[1:], end_id).astype(f"<u{width}")
            places = places + np.arange(len(places))
            records = [frame(ids[a:b].tobytes()) for a, b in zip(places, places[1:])]
            out.write(b"".join(records))
            sizes = np.array([len(r) for r in records])
            part = np.zeros(len(records), _INDEX)
            part["doc_id"], part["offset"], part["n_tokens"] = batch.column("doc_id"), offset + np.cumsum(sizes) - sizes, np.diff(places)
            index.append(part)
            offset += int(sizes.sum())
        if index:
            out.close()
            rows = np.concatenate(index)
            with store.open_output_stream(f"{root}/{shard}.index") as file:
                file.write(rows.tobytes())
            row = {"shard": shard, "first": int(rows["doc_id"][0]), "n_docs": len(rows), "n_tokens": int(rows["n_tokens"].sum()), "width": width}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.string()), ("first", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())]))

    return run


def write_records(documents: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents to ``folder`` in order of ``doc_id``; returns the manifest, a row for each shard.

    ``tokenizer_file`` is a definition for the tokenizers library, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. ``end_id``
    closes each document, so null and empty texts have one token. Rows with a
    null id are left out. Without rows there are no files. ``folder`` has to be reachable from all
    executors.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    store, root = _opened(folder)
    store.create_dir(root, recursive=True)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(_write(folder, definition, end_id), MANIFEST))


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{root}/{row['shard']}.index") as file:
                    index = np.frombuffer(file.read(), _INDEX)
                start = row["start"] + np.cumsum(index["n_tokens"]) - index["n_tokens"]
                with store.open_input_stream(f"{root}/{row['shard']}.records", buffer_size=1 << 20) as file:
                    sums = [zlib.crc32(np.frombuffer(unframe(file), f"<u{row['width']}").astype("<u4").tobytes()) for _ in index]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (index["doc_id"].astype("i8"), start, index["n_tokens"].astype("i8"), np.array(sums, np.int64))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return run


def read_summary(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each record, from the files.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is
    the CRC-32 of its ids as 32-bit integers. Damaged records raise an error.
    """
    before = Window.orderBy("first", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return shards.repartition(max(1, manifest.count())).mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def fetch(folder: str, shard: str, offset: int, width: int) -> np.ndarray:
    """The token ids of one record, found by its offset in the index."""
    store, root = _opened(folder)
    with store.open_input_file(f"{root}/{shard}.records") as file:
        file.seek(offset)
        return np.frombuffer(unframe(file), f"<u{width}")
