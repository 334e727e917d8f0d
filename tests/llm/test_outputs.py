import os
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from ratingworks.llm import simple8b, token_files
from ratingworks.llm.conversations import render_conversations
from ratingworks.llm.mixing import mix_sources, poisson_table
from ratingworks.llm.token_files import WordEncoder, read_token_files, write_token_files
from tests.llm.rows import documents, odd_rows, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70_000), st.integers(0, 2**64 - 1)), max_size=400))
@settings(max_examples=150, deadline=None)
def test_packing_round_trip(values):
    packed = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(packed, len(values)).tolist() == values


def test_small_ids_share_words():
    assert len(simple8b.encode(np.full(600, 1))) == 10
    assert len(simple8b.encode(np.full(600, 20_000))) == 150 and len(simple8b.encode(np.full(6, 1 << 61))) == 12


@given(st.lists(st.text(alphabet="aBcéÉßİΣσς'’.,!<|>*$ \n\t1½ ́st", max_size=40), max_size=5))
@settings(max_examples=200, deadline=None)
def test_words_encode_as_whole_texts_do(texts):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = [*texts, "it's <|endoftext|>We'Re"]
    ids, counts = encoder.encode(pa.array(texts))
    whole = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(x) for x in whole] and ids.tolist() == [i for x in whole for i in x]


def test_copies_stay_mixed_in_token_files(spark):
    rows = [(i, prose("en", 20, i), "en", "small" if i < 10 else "large") for i in range(200)]
    mixed = corpus_pipeline.mix_to_weights(spark, documents(spark, rows), "")
    written = corpus_pipeline.write_token_files(spark, mixed, "").orderBy("start").collect()
    ids = [r.doc_id for r in written]
    assert Counter(ids) == Counter(r.doc_id for r in mixed.collect())
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 30


def test_token_files_round_trip(spark, scratch):
    rows = [r for r in odd_rows() if r[0] != 9] + [(20 + i, prose("en", 400, i)) for i in range(30)]
    write_token_files(documents(spark, rows), f"{scratch}/tokens", TOKENIZER, 2)
    with open(TOKENIZER, encoding="utf-8") as file:
        tokenizer = WordEncoder(file.read()).tokenizer
    start, expected = 0, []
    for doc_id, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = [(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in read_token_files(spark, f"{scratch}/tokens").collect()]
    assert sorted(got, key=lambda r: r[1]) == expected
    write_token_files(documents(spark, []), f"{scratch}/none", TOKENIZER, 2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_sources_reach_their_weights(spark):
    sizes = {"large": 3000, "small": 300, "unwanted": 200, None: 50}
    rows = [(i, prose("en", 5, i), "en", s) for s, n in sizes.items() for i in range(n)]
    docs = documents(spark, rows)
    mixed = mix_sources(docs, {"large": 1, "small": 3}, epochs=2).selectExpr("source", "length(text) AS n").groupBy("source").sum("n").collect()
    total = sum(len(r[1]) for r in rows)
    share = {r[0]: r[1] / total / 2 for r in mixed}
    assert set(share) == {"large", "small"} and abs(share["large"] - 0.25) < 0.02 and abs(share["small"] - 0.75) < 0.04
    even = {r[0]: r[1] for r in mix_sources(docs).groupBy("source").agg({"n_chars": "sum"}).collect()}
    assert set(even) == set(sizes) and all(abs(v / total - 0.25) < 0.08 for v in even.values())


def test_mixing_is_repeatable_and_takes_odd_rows(spark):
    docs = documents(spark, odd_rows()).withColumnRenamed("keys", "copy")
    once, again = ([tuple(r) for r in mix_sources(docs, seed=3).collect()] for _ in range(2))
    assert Counter(once) == Counter(again)
    assert mix_sources(docs.limit(0)).count() == 0 and mix_sources(docs, {}).count() == 0


def test_poisson_table(spark):
    row = spark.range(1).selectExpr("CAST(2.5 AS DOUBLE) AS rate")
    table = row.select(poisson_table(row.rate)).first()[0]
    assert np.allclose(table[:3], [0.0820850, 0.2872975, 0.5438131]) and np.isclose(table[-1], 1)


def test_only_the_longest_snapshots_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]  # made up for the test
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (None, 0, "user", "lost"), (6, None, "user", "x")]
    rows += [(7, t, "user", str(t)) for t in range(2500)] + [(8, t, "user", str(t)) for t in range(2400)]
    got = {(r.conv_id, r.part): r for r in render_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"), part_turns=1000).collect()}
    assert set(got) == {(2, 0), (5, 0), (6, 0), (7, 0), (7, 1), (7, 2)}
    assert got[2, 0].text == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n<|user|>\nbye\n<|end|>\n<|unknown|>\n\n<|end|>\n"
    assert (got[5, 0].n_turns, got[7, 2].n_turns) == (2, 500) and got[7, 1].text.startswith("<|user|>\n1000\n")


def test_mixing_keeps_columns_with_any_name(spark):
    docs = documents(spark, [(i, prose("en", 20, i)) for i in range(20)])
    odd = docs.withColumnRenamed("part", "mix_source").withColumnRenamed("score", "mix_key").withColumnRenamed("keys", "Mix_Table")
    mixed = mix_sources(odd)
    assert mixed.columns == [*odd.columns, "copy"] and {(r.mix_source, r.mix_key) for r in mixed.collect()} == {("p", "x")}


def test_long_conversations_stay_whole(spark):
    turns = spark.createDataFrame([(1, i, "user", f"t{i}") for i in range(1500)], "conv_id bigint, turn int, role string, text string")
    assert [(r.part, r.n_turns) for r in render_conversations(turns).collect()] == [(0, 1500)]
    assert sorted((r.part, r.n_turns) for r in render_conversations(turns, part_turns=600).collect()) == [(0, 600), (1, 600), (2, 300)]
    assert render_conversations(turns.limit(0)).count() == 0


def test_encoding_takes_little_memory_at_a_time(monkeypatch):
    monkeypatch.setattr(token_files, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    with open(TOKENIZER, encoding="utf-8") as file:
        run = token_files._encode_blocks(file.read(), 2)
    text = "made up words for the test " * 40
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(8000)), "text": [text] * 8000})
    next(run([batch.slice(0, 10)]))  # reads the tokenizer
    tracemalloc.start()
    blocks = sum(1 for _ in run([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert blocks > 8 and peak < 40 << 20
