"""File formats and chat text: what is written reads back the same."""

import os
from collections import Counter
from itertools import product
from math import comb, prod, sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandcast.llm import chat, mixing, token_records, warc
from demandcast.llm.encoding import Encoder
from demandcast.llm.queries import default_tokenizer, new_folder

# Made up: white space where tokens may span a space, control strings, text beyond ASCII.
TEXTS = [None, "", " ", "   a", "a   b", " a \n b ", "a \n ", "it's  ok", "<|endoftext|> x", "é　è \t z", "plain words, twice", "plain words, twice"]


def test_encoder_agrees_with_the_tokenizer():
    plain = Tokenizer.from_file(default_tokenizer())
    plain.encode_special_tokens = True
    texts = [text or "" for text in TEXTS]
    ids, ends = Encoder(default_tokenizer()).encode(pa.array(texts))
    assert [ids[low:high].tolist() for low, high in zip([0, *ends], ends)] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_token_records_keep_order_and_index(spark):
    docs = spark.createDataFrame([(len(TEXTS) - n, text) for n, text in enumerate(TEXTS)] + [(None, "x")], "doc_id long, text string")
    folder = new_folder(spark, "test_tokens")
    manifest = token_records.write_records(docs.repartition(3), folder, default_tokenizer())
    rows = sorted(token_records.record_digests(spark, manifest, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(1, len(TEXTS) + 1)]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    shard = manifest.orderBy("n_records", ascending=False).first()
    forward = list(token_records.read_shard(folder, shard.shard))
    backward = list(token_records.read_shard(folder, shard.shard, range(shard.n_records - 1, -1, -1)))
    assert [key for key, _ in forward] == [key for key, _ in backward][::-1]


def test_damaged_record_is_noticed(tmp_path):
    record = bytearray(token_records.frame(1, np.array([1, 2, 3], "<u2")))
    record[-6] ^= 1
    (tmp_path / "record").write_bytes(record)
    with open(tmp_path / "record", "rb") as source, pytest.raises(ValueError):
        token_records.read_frame(source)


def test_archives_store_equal_payloads_once(spark):
    pages = [(1, "u1", "<p>a</p>"), (2, "u 2\r\n", "<p>a</p>"), (3, None, None), (4, "u4", ""), (5, "ü", "é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_folder(spark, "test_archives")
    rows = {r.page_id: r for r in warc.archive_records(warc.write_archives(table, folder), folder).collect()}
    assert {n: (r.record_type, r.refers_to, r.payload_bytes) for n, r in rows.items()} == {
        1: ("revisit", 2, 8), 2: ("response", None, 8), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 2)
    }
    assert {r.record_type for r in warc.archive_records(warc.write_archives(table, folder + "-2", min_bytes=9), folder + "-2").collect()} == {"response"}


def test_chat_text_reads_back_and_masks_answers(spark):
    # Made up: messages that imitate the template, and attachments.
    rows = [
        (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nhi <\\|x"),
        (1, 1, "us\ner", None),
        (1, 3, None, "end <"),
        (2, 1, "assistant", ""),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    messages = table.selectExpr(
        "conv_id", "turn", "role",
        "array(named_struct('type','text','text',text,'uri',null,'width',null,'height',null,'seconds',null,'pages',null),"
        "named_struct('type','image','text',null,'uri','i','width',28,'height',15,'seconds',null,'pages',null)) as parts",
    ).selectExpr("conv_id", "turn", "role", f"cast(parts as array<{chat.PART_TYPE}>) as parts")
    out = chat.format_conversations(messages)
    got = out.select("*", chat.read_turns(out.formatted).alias("turns"), chat.masked_text(out.pieces).alias("masked")).where("conv_id = 1").first()
    assert [t.role for t in got.turns] == ["us\ner", "assistant", ""]
    assert [t.text for t in got.turns] == ["<|image|>", rows[0][3] + "<|image|>", "end <<|image|>"]
    assert got.masked == rows[0][3] + "<|image|>"
    assert got.n_tokens_attached == 12 and [a.uri for a in got.attachments] == ["i"] * 3


def test_small_sources_come_near_their_targets(spark):
    # Made up: twenty sources of ten documents of very different sizes.
    rows = [(20 * n + s, f"s{s:02d}", " ".join(["w"] * (1 + (n * 37 + s * 11) % 97))) for s in range(20) for n in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    shares = mixing.document_mixture(docs).collect()
    for source in {row.source for row in shares}:
        own = [row for row in shares if row.source == source]
        # The smallest documents decide how near a source can come.
        assert abs(sum(row.taken for row in own) - own[0].target) <= max(row.size for row in own) / 2
        assert all(row.taken <= 2 * row.size for row in own)


def test_mixture_meets_targets_and_splits_all_blocks(spark):
    rows = [(n, "w " * (n % 7), [None, "a", "b", "b", "b"][n % 5], "x") for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, extra string")
    config = mixing.MixtureConfig(block_docs=20, shard_words=1000)
    found = mixing.document_mixture(docs, config).collect()
    size, target, taken = Counter(), {}, Counter()
    for r in found:
        size[r.source] += r.size
        target[r.source] = r.target
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size and r.taken == r.size * len(r.shards)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] and abs(taken[s] - target[s]) <= 7 for s in size)
    assert len({shard for r in found for shard in r.shards}) > 4
    again = mixing.document_mixture(docs.repartition(5), config).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in found}
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs, config).collect())
    assert copies == Counter({r.doc_id: len(r.shards) for r in found if r.shards})
    assert mixing.document_mixture(docs.limit(0), config).count() == 0


def test_halves_are_drawn_without_replacement(spark):
    quota, draws = [5, 3, 4], 40_000
    nodes = spark.range(draws).selectExpr("id as node", "array(0L, 0L, 0L) as first", "array(5L, 3L, 4L) as quota")
    halves = mixing.halve_quotas(nodes, 3).collect()
    found = Counter(tuple(r.quota) for r in halves if r.node % 2 == 0)
    for left in product(*[range(k + 1) for k in quota]):
        chance = prod(map(comb, quota, left)) / comb(12, 6) if sum(left) == 6 else 0
        assert abs(found[left] - draws * chance) <= 5 * sqrt(draws * chance)
    assert all(r.first == ([0] * 3 if r.node % 2 == 0 else [k - own for k, own in zip(quota, r.quota)]) for r in halves)


def test_a_million_blocks_are_split_by_several_tasks(spark):
    quota = [600_000, 0, 1, 399_999]
    quotas = spark.createDataFrame([(quota,)], "quota array<long>")
    shards = mixing.split_quotas(quotas, 10, 1).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in shards}) > 4
    for rank, blocks in enumerate(quota, 1):
        own = sorted((r.first, r.quota) for r in shards if r.rank == rank and r.quota)
        assert [first for first, _ in own] == [sum(n for _, n in own[:at]) for at in range(len(own))]
        assert sum(n for _, n in own) == blocks
    # About 977 blocks a shard, 586 of them from the first source, with a standard deviation of 15.
    assert all(500 < r.quota < 672 for r in shards if r.rank == 1)
