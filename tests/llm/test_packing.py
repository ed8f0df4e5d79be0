"""Packing: every id in exactly one piece, no padding but in one sequence, whatever the partitions."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandcast.llm import packing
from demandcast.llm.encoding import Encoder
from demandcast.llm.queries import default_tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer_on_odd_text(name):
    # Made up: characters on which the tokenizers' own splitting rules turn.
    parts = ["a", "Bc", "é", "　", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "'s", "中", "1", ".", "́", "<|endoftext|>", "Σ", "word " * 40]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(4000)] + ["x" * 5000, "", " "]
    encoder = Encoder(default_tokenizer(name))
    for _ in range(2):
        ids, ends = encoder.encode(pa.array(texts))
        found = [ids[low:high].tolist() for low, high in zip([0, *ends], ends)]
        assert found == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_encoder_forgets_pieces_and_stays_right(monkeypatch):
    monkeypatch.setattr("demandcast.llm.encoding.PIECES_KEPT", 50)
    encoder = Encoder(default_tokenizer())
    for first in range(0, 2000, 100):
        texts = [f"common words and number {n} zq{n}" for n in range(first, first + 100)]
        ids, ends = encoder.encode(pa.array(texts))
        assert ids[: ends[0]].tolist() == encoder.tokenizer.encode(texts[0], add_special_tokens=False).ids
        assert len(encoder._hashes) < 300


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["some", "longer", "words,", "here"], k=rng.choice([1, 9, 60, 300, 3000]))) for _ in range(150)]
    rows = [(n, text) for n, text in enumerate(texts)] + [(900, None), (901, ""), (None, "no key"), (3, texts[3]), (3, texts[3])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash")).withColumn("key", F.lit(1))


@pytest.mark.parametrize("partitions", [1, 7, 90])
def test_every_id_once_and_one_short_sequence(docs, scratch_dir, partitions):
    path = default_tokenizer("word_bpe_49k.json")
    packed = packing.pack_documents(docs.repartition(partitions), f"{scratch_dir}/packed{partitions}", path, size=256, open_windows=4)
    sequences = packed.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(len(row.ids) != 4 * 256 for row in sequences) <= 1
    found = {}
    for row in sequences:
        ids, end = np.frombuffer(row.ids, "<u4"), 0
        for piece in row.pieces:
            assert piece.offset == end
            end += piece.length
            found.setdefault((piece.key, piece.doc_tokens), []).append((piece.start, ids[piece.offset : end].tolist()))
        assert end == len(ids)
    tokenizer = Encoder(path).tokenizer
    expected = {}
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        expected.setdefault((row.doc_id, len(ids)), []).append(ids)
    assert found.keys() == expected.keys()
    for name, texts in expected.items():
        if len(texts) == 1:
            assert sum((ids for _, ids in sorted(found[name])), []) == texts[0]
        assert sum(len(ids) for _, ids in found[name]) == len(texts) * name[1]


def test_digests_and_empty_table(docs, scratch_dir):
    path = default_tokenizer("word_bpe_49k.json")
    packed = packing.pack_documents(docs.where("doc_id = 901"), f"{scratch_dir}/one", path)
    [row] = packing.piece_digests(packed).collect()
    assert (row.doc_id, row.start, row.length, row.doc_tokens, row.offset) == (901, 0, 1, 1, 0)
    assert row.ids_crc32 == zlib.crc32((1).to_bytes(4, "little"))
    assert packing.pack_documents(docs.where("doc_id = -5"), f"{scratch_dir}/none", path).count() == 0


def test_pieces_stay_whole_while_a_window_has_room():
    ids = np.arange(30, dtype=np.uint32)
    pieces = [packing.Piece(n, 0, ids[:length], length) for n, length in enumerate([6, 7, 3, 4])]
    windows = list(packing.pack(pieces, 10, 2))
    assert [[piece.key for piece in window.pieces] for window in windows] == [[1, 2], [0, 3]]
