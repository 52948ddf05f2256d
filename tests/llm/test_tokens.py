"""Pieces and records: exact round trips, and equality with the tokenizers' own results."""

import os
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from saaslens.llm import pieces, records

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made-up texts with odd spacing, scripts and spelled-out special tokens.
ODD = [
    "", None, " ", "\n", "  two  spaces\n\n and ▁ a mark\t", "日本語 😀x İSTANBUL ΣΑΣ", "é é  e ́x", "<s> </s> <0x41> <unk>",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "don't we'll 's it's.fine 'Sky", "x" * 3000 + " " + "ab" * 3000, "A\x1cb\x00c\r\nd", "foo-bar,baz...qux",
]
SCHEMA = "doc_id long, text string, pieces string, start int"


def test_pieces_without_dropout_equal_the_library():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    table = pieces.load_pieces(model)
    texts = [t for t in ODD if t and "▁" not in t]
    ids, offsets = pieces.encode(table, pa.array(texts), np.zeros(len(texts), np.uint64), 0.0)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == SentencePieceProcessor(model_proto=model).encode(texts)


def test_dropout_varies_pieces_and_keeps_the_text(spark):
    rows = [(i, t, "clash", 0) for i, t in enumerate(ODD + [f"understanding internationalisation {i}" for i in range(40)])]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = pieces.encode_documents(documents, dropout=0.3).orderBy("doc_id").collect()
    assert len(got) == len(rows) and all(r.lossless for r in got)
    assert len({tuple(r.pieces[:6]) for r in got[-40:]}) > 1
    again = pieces.encode_documents(documents.repartition(3), dropout=0.3).orderBy("doc_id").collect()
    assert [r.pieces for r in again] == [r.pieces for r in got]
    other = pieces.encode_documents(documents, dropout=0.3, seed=9).orderBy("doc_id").collect()
    assert [r.pieces for r in other] != [r.pieces for r in got]
    assert pieces.encode_documents(documents.limit(0)).collect() == []


def test_every_place_is_cut_anew_and_as_one_by_one():
    """A frequent word in made-up texts; one by one means word for word from a heap, without arrays of words."""
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        table = pieces.load_pieces(file.read())
    texts = [f"understanding {i} " * 5 + "日本語😀 internationalisation" for i in range(100)] + ["", "x" * 400]
    salts = np.arange(len(texts), dtype=np.uint64)
    ids, offsets = pieces.encode(table, pa.array(texts), salts, 0.1)
    assert pieces.decode(table, ids, offsets).to_pylist() == texts
    cuts = set()
    for i, text in enumerate(texts):
        alone = []
        for place, word in enumerate(f" {text}".replace(" ", "\n ").split("\n")[1:]):
            symbols, _ = pieces._symbols(table, pa.array([word]))
            salt = pieces.mix(np.array([np.uint64(i)]) + np.uint64(place) * pieces._ROUNDS[2])[0]
            got = pieces.merge_word(table, symbols, salt, 0.1)
            cuts |= {tuple(got)} if word == " understanding" else set()
            alone += got
        assert ids[offsets[i] : offsets[i + 1]].tolist() == alone
    assert len(cuts) > 24


def test_encoding_a_large_batch_takes_little_memory():
    """Made-up texts, most of whose words occur once."""
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    pieces.load_pieces(model)
    texts = [" ".join(f"word{i * 7919 + j * 104729:x}" for j in range(500)) for i in range(800)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "_salt": list(range(len(texts)))})
    tracemalloc.start()
    rows = sum(out.num_rows for out in pieces._encode_rows(model, 1, 0.1)(iter([batch])) if all(out.column("lossless").to_pylist()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts) and peak < 150_000_000


def test_a_very_long_word_takes_little_time():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        table = pieces.load_pieces(file.read())
    text = "国際化と地域化internationalisation" * 8000
    start = time.perf_counter()
    ids, offsets = pieces.encode(table, pa.array([text]), np.zeros(1, np.uint64), 0.1)
    assert time.perf_counter() - start < 30 and pieces.decode(table, ids, offsets).to_pylist() == [text]


def test_records_hold_the_library_ids_in_order(spark, scratch):
    rows = [(3 * i + 1, t, "clash", 0) for i, t in enumerate(ODD * 3)] + [(None, "left out", "", 0)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = records.write_records(documents, f"{scratch}/records")
    got = records.read_summary(spark, f"{scratch}/records", manifest).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json"), 0
    assert len(got) == len(rows) - 1
    for r, (key, text, *_) in zip(got, rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(r) == (key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    shard = manifest.first()
    index = np.fromfile(f"{scratch}/records/{shard.shard}.index", records._INDEX)
    assert len(records.fetch(f"{scratch}/records", shard.shard, int(index["offset"][-1]), shard.width)) == index["n_tokens"][-1]


def test_a_damaged_record_is_refused():
    framed = bytearray(records.frame(b"some data"))
    assert records.unframe(pa.BufferReader(bytes(framed))) == b"some data"
    framed[14] ^= 1
    with pytest.raises(ValueError):
        records.unframe(pa.BufferReader(bytes(framed)))


def test_no_documents_give_no_records(spark, scratch):
    manifest = records.write_records(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert records.read_summary(spark, f"{scratch}/none", manifest).collect() == []
