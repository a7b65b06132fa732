import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from souk.llm import bpe, packing, pii, quality, token_files, toxicity
from souk.llm.chat import ChatTemplate, conversation_digests, escape, format_conversations, parse_turns, unescape
from souk.llm.tokens import TextEncoder, read_spec

SCHEMA = "doc_id long, text string, ids string, length string"
# Made up for the tests: white space, marks, accents, emoji and added tokens in odd places.
ODD_TEXTS = [
    None, "", " ", "\n\n ", "a", "the  the\n\nthe", "don't WE'LL it's 's", "x\x1cy q\x85z a\xa0b", "İ ŒΣ Σ", "a\x00b \x00 \x00",
    "<|endoftext|> a<|endoftext|>b<|startoftext|>", "é ́ ᄀ ᅡ", "\U0001f600\U0001f1e9\U0001f1ea 1 22 333 ½",
    "word. word, word., ...", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "x" * 20_000, "ab " * 9000, "中文字符和日本語", "﻿z K",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def library_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_encoding_equals_the_library(tokenizer_file, name):
    encoder = TextEncoder(read_spec(tokenizer_file(name)))
    for text, ids in zip(ODD_TEXTS * 2, encoder.encode(ODD_TEXTS * 2)):
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(tokenizer_file(name), text)


def test_words_of_a_large_vocabulary_are_encoded_once(tokenizer_file, monkeypatch):
    encoder = TextEncoder(read_spec(tokenizer_file("word_bpe_49k.json")))
    letters = str.maketrans("0123456789", "abcdefghij")
    words = [str(i).translate(letters) for i in range(350_000)]
    texts = [" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)]
    first = list(encoder.encode(texts))
    monkeypatch.setattr(encoder, "_learn", lambda new: pytest.fail(f"{len(new)} words were forgotten"))
    assert list(encoder.encode(texts)) == first


def test_byte_pair_codec_equals_the_library(spark, tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    ids = docs_of(spark, ODD_TEXTS).select("doc_id", "text", bpe.encode("text", path).alias("own"))
    for row in ids.select("*", bpe.decode("own", path).alias("again")).collect():
        assert row.own == library_ids(path, row.text), row.text
        assert row.again == (row.text or "")


def test_codec_equals_the_library_on_any_text(tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    codec, tokenizer = bpe.BytePairCodec(read_spec(path)), Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from("aaabe th.'s \n\t  1é"), st.characters(exclude_categories=["Cs", "Cn"]))))
    def check(text):
        ids = codec.encode(text)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text

    check()


def test_packing_covers_every_token_once_without_gaps(spark, tokenizer_file):
    texts = [*ODD_TEXTS, *[f"word{i} " * (i % 90) for i in range(200)], "same text " * 30, "same text " * 30]
    path, capacity = tokenizer_file("word_bpe_49k.json"), 64
    pieces = packing.token_pieces(docs_of(spark, texts), path, 1, capacity).cache()
    rows = packing.pack(pieces, capacity).collect()
    packs = {}
    for r in rows:
        packs.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in packs.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert sum(n for _, n in parts) <= capacity
    ids = {}
    for r in sorted(rows, key=lambda r: (r.id, r.start)):
        assert r.start == len(ids.setdefault(r.id, []))
        ids[r.id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*library_ids(path, t), 1] for i, t in enumerate(texts)}
    assert sum(r.length for r in rows) > 0.97 * capacity * len(packs)
    assert packing.pack(pieces.limit(0), capacity).count() == 0


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30), max_size=20))
def test_patterns_hold_the_histogram(histogram):
    held = {}
    for packs, lengths in packing.pack_patterns(histogram, 50):
        assert sum(lengths) <= 50
        for length in lengths:
            held[length] = held.get(length, 0) + packs
    assert held == histogram


@pytest.mark.parametrize("histogram", [{100: 1001}, {100: 5000, **dict.fromkeys(range(1, 2049), 5)}])
def test_one_common_short_length_leaves_little_padding(histogram):
    packs = sum(n for n, _ in packing.pack_patterns(histogram, 2048))
    assert sum(length * n for length, n in histogram.items()) > 0.95 * 2048 * packs


def test_token_files_read_back_in_id_order(spark, tokenizer_file, tmp_path):
    path, folder = tokenizer_file("word_bpe_49k.json"), f"{tmp_path}/files"
    manifest = token_files.write_token_files(docs_of(spark, ODD_TEXTS).orderBy("text"), folder, path, 2, length=16)
    start = 0
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        want = [*library_ids(path, text), 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, want)
        start += len(want)
    first = min(manifest.collect())
    tokens, mask = token_files.read_sequence(folder, first.token_file, 0)
    assert len(tokens) == len(mask) == 16 and tokens[0] == 2
    empty = f"{tmp_path}/empty"
    token_files.write_token_files(docs_of(spark, []), empty, path, 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_personal_data_spans():
    # Made-up addresses and numbers; the card numbers only satisfy or break the checksum.
    text = "mail a.b@x.example.com, 10.0.0.1 or 10.0.0.999; card 4111 1111 1111 1111 not 4111 1111 1111 1112; +49 (30) 1234-5678"
    assert [(k, text[a:b]) for k, a, b, _ in pii.find_spans(text)] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    assert pii.redact_text(text).startswith("mail [EMAIL], [IP] or 10.0.0.999; card [CARD] not")
    assert [s[0] for s in pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert pii.find_spans("IBAN GB83 WEST 1234 5698 7654 32") == []
    assert [s[0] for s in pii.find_spans("call me: 555-123-4567")] == ["local_phone"]
    assert pii.find_spans("part 555-123-4567 of the list") == []
    assert pii.find_spans(None) == pii.find_spans("") == []


def test_long_runs_scan_in_linear_time():
    for text in ("a" * 200_000, "1" * 200_000, "@" * 200_000, "+1 " * 60_000, "1." * 100_000):
        pii.find_spans(text)


def test_redaction_keeps_rows_and_updates_the_length(spark):
    docs = spark.createDataFrame([(1, "to a@b.example", 14), (2, None, None), (2, "x", 1)], "doc_id long, text string, n_chars long")
    assert sorted(map(tuple, pii.redact(docs, length="n_chars").collect()), key=str) == [
        (1, "to [EMAIL]", 10), (2, "x", 1), (2, None, None)]


@given(st.text(st.sampled_from("<|\\>ab\n")))
def test_escaping_is_reversible_and_hides_marks(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text) and "|>" not in escape(text)


def test_conversations_read_back(spark):
    # Made-up turns that hold the marks themselves.
    rows = [(1, 1, "assistant", "<|end|>\n ok"), (1, 0, "user", "\\<|user|>"), (2, 0, "assistant", None), (2, 0, None, "x")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, loss string")
    segments = format_conversations(turns)
    parts = sorted(segments.where("conv_id = 1").collect(), key=lambda r: r.position)
    assert list(parse_turns(r.segment for r in parts)) == [("user", "\\<|user|>"), ("assistant", "<|end|>\n ok")]
    assert [unescape(r.segment) for r in parts if r.loss] == ["<|end|>\n ok"]
    found = {r.conv_id: (r.n_turns, r.loss_chars, r.in_order) for r in conversation_digests(segments).collect()}
    assert found == {1: (2, 11, True), 2: (2, 0, False)}
    assert format_conversations(turns.limit(0), ChatTemplate()).count() == 0


def test_quality_tells_held_out_junk_from_prose(spark):
    rng = np.random.default_rng(1)
    words = ["river", "stone", "walks", "under", "green", "light", "often", "and", "the", "a"]
    good = [" ".join(rng.choice(words, rng.integers(8, 200))).capitalize() + "." for _ in range(200)]
    bad = [" ".join(w + "###" for w in rng.choice(words, rng.integers(8, 200))) for _ in range(60)]
    rows = [(t, int(i < 200), i % 3 == 0) for i, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "text string, label int, held boolean").withColumn(
        "statistics", quality.text_statistics("text")).cache()
    model = quality.fit(table.where("not held"), "statistics", "label")
    scored = table.where("held").select("label", quality.score("statistics", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) > 0.97
    assert quality.fit(table.where("label = 1"), "statistics", "label") is None
    assert len(quality.statistics(None)) == len(quality.statistics("x" * 100_000)) == quality.N_STATISTICS


def test_toxicity_knows_unseen_misspellings(spark):
    rng = np.random.default_rng(2)
    plain = [f"w{zlib.crc32(str(i).encode()) % 9973:x}" for i in range(300)]
    # Made-up insults: a stem with changing endings.
    texts = [[*rng.choice(plain, 60)] for _ in range(240)]
    for i in range(0, 240, 4):
        texts[i][7], texts[i][30] = (f"blorgish{rng.choice(['er', 'ing', 'ed', 'ly'])}" for _ in range(2))
    labels = np.array([int(i % 4 == 0) for i in range(240)])
    joined = [" ".join(t) for t in texts]
    model = toxicity.train(joined[:200], labels[:200])
    fresh = [re.sub("blorgish[a-z]+", "blorgishez", t) for t in joined[200:]] + [None, ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(fresh)], "i int, text string").coalesce(1)
    scores = [r.s for r in table.select("i", toxicity.score("text", model).alias("s")).orderBy("i").collect()]
    assert np.mean((np.array(scores[:40]) >= 0.5) == labels[200:]) > 0.9
    assert scores[40] == scores[41]


def test_toxicity_trains_embeddings_in_all_dimensions_with_the_layer():
    # Made-up texts: every third one holds an invented insult.
    texts = [f"plain words number {i % 7} here" + " grubbler" * (i % 3 == 0) for i in range(60)]
    used, embedding, layer, bias = toxicity.train_embeddings(texts, np.array([int(i % 3 == 0) for i in range(60)]))
    assert embedding.shape == (len(used), toxicity.DIMENSIONS) and np.isfinite(bias)
    assert np.linalg.matrix_rank(embedding) == toxicity.DIMENSIONS
    start = np.random.default_rng(0).normal(size=toxicity.DIMENSIONS)
    assert abs(start @ layer) < (1 - 1e-9) * np.linalg.norm(start) * np.linalg.norm(layer)  # the layer turned
    place = {bucket: i for i, bucket in enumerate(used)}
    insult = [embedding[place[b]] @ layer for b in toxicity.subwords("grubbler")]
    assert min(insult) > 0


def test_word_encoding_equals_the_library_on_letters_that_change(tokenizer_file):
    path = tokenizer_file("word_bpe_49k.json")
    encoder, tokenizer = TextEncoder(read_spec(path)), Tokenizer.from_file(path)
    parts = ["é", "é", "É", "İ", "Σ", "Σας", "K", "ſ", "ß", "ẞ", "ﬁ", "Ǆ", "ª", "中", "क़", "a", "B", ".", ",", "'s",
             "1", "½", "\n", " ", "\xa0", "가", "<|endoftext|>", "Å", "ŉ", "𐐀"]

    @settings(max_examples=2000, deadline=None)
    @given(st.lists(st.sampled_from(parts), max_size=12).map("".join))
    def check(text):
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    check()
