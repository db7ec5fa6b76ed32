"""Encoders, counters and token tables against the tokenizer libraries and exact round trips."""

import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import packing, piece_encoding, queries, token_blocks, token_counts, tokens

# Made-up texts of odd characters: contractions, rare white space, marks, scripts and special strings.
PARTS = ["a", "É", "'s", "'ll", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "Σ", "²", "9", "한", "👍🏽", "_", "...", "<|endoftext|>", "\x00", "the", "ing"]
odd_texts = st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=3)), max_size=12).map("".join)
ODD_ROWS = [(1, None), (2, ""), (3, " \n "), (4, "One text, and its copy."), (5, "One text, and its copy."), (5, "same id"), (6, "long word " * 9000)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_library(name):
    library, encoder = Tokenizer.from_file(vocabulary(name)), tokens.text_encoder(vocabulary(name), tokens.newer_characters())

    @settings(max_examples=300, deadline=None)
    @given(odd_texts)
    def same(text):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    same()


def test_transducers_count_the_tokens_of_the_library():
    path = vocabulary("byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.token_counter(path)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(odd_texts, min_size=1, max_size=5))
    def same(texts):
        assert counter.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]

    same()


@given(st.lists(st.one_of(st.integers(0, 60_000), st.integers(0, 2**32 - 1)), max_size=1500))
@settings(max_examples=60, deadline=None)
def test_blocks_give_the_ids_back(ids):
    ids = np.array(ids, dtype=np.uint32)
    data = token_blocks.encode_blocks(ids)
    assert token_blocks.decode_blocks(data).tolist() == ids.tolist()
    assert token_blocks.decode_blocks(data, 1, 2).tolist() == ids[512:1024].tolist()


def test_token_table_of_odd_rows(spark, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string").selectExpr("*", "'x' AS id", "'x' AS start")
    token_blocks.write_tokens(docs, str(tmp_path / "t"), path, end_id=2)
    got = sorted((r.start, r.id, r.n_tokens, r.ids_crc32, bytes(r.ids)) for r in token_blocks.read_tokens(spark, str(tmp_path / "t")).collect())
    ids = {(i, t): tokens.text_encoder(path, tokens.newer_characters()).encode(t or "") + b"\2\0\0\0" for i, t in ODD_ROWS}
    assert Counter(r[4] for r in got) == Counter(ids.values()) and [r[1] for r in got] == sorted(i for i, _ in ODD_ROWS)
    at = 0
    for start, _, size, crc, raw in got:
        assert (start, size, crc) == (at, len(raw) // 4, zlib.crc32(raw))
        at += size


def test_packing_holds_each_id_once(spark):
    path = vocabulary("word_bpe_49k.json")
    docs = spark.createDataFrame(ODD_ROWS[:5] + ODD_ROWS[6:], "doc_id long, text string")
    rows = packing.pack_sequences(docs, path, end_id=1, window=64).toPandas()
    assert (rows.groupby("sequence_id").length.sum() <= 64).all()
    assert ((rows.groupby("sequence_id").length.sum() < 64).sum()) <= 1
    for keys in (["id", "start"], ["sequence_id", "offset"]):
        ordered = rows.sort_values(keys)
        assert (ordered.groupby(keys[0]).length.cumsum() - ordered.length == ordered[keys[1]]).all()
    texts = {r.doc_id: tokens.text_encoder(path, tokens.newer_characters()).encode(r.text or "") + b"\1\0\0\0" for r in docs.collect()}
    for r in rows.itertuples():
        assert zlib.crc32(texts[r.id][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
    assert rows.length.sum() == sum(len(t) // 4 for t in texts.values())
    assert packing.pack_sequences(docs.limit(0), path, end_id=1).count() == 0


def test_all_terms_of_a_text_find_its_neighbours():
    draw = np.random.default_rng(4)
    # Each text has 100 terms of its own, and shares up to 30 commoner ones with others.
    texts = [np.append(np.arange(100) + 100 * (i + 1), draw.integers(0, 100, 30)).astype(np.uint32) for i in range(60)]
    held = np.bincount(np.concatenate([np.unique(t) for t in texts]))
    rarity = np.log(1 + (60 - held + 0.5) / (held + 0.5))
    scores = packing.LexicalIndex(texts, rarity).scores(0)
    norm = packing.SATURATION  # all texts are equally long
    for text, score in zip(texts, scores):
        times = Counter(text.tolist())
        expected = sum(rarity[t] * times[t] * (packing.SATURATION + 1) / (times[t] + norm) for t in set(texts[0].tolist()))
        assert np.isclose(score, expected, rtol=1e-5)


def unigram_model(vocabulary, source):
    """A model file of the library's own unigram kind, with our pieces and scores."""

    def number(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + number(n >> 7)

    def field(k, body):
        return number(k << 3 | 2) + number(len(body)) + body

    def whole(k, n):
        return number(k << 3) + number(n)

    out = b""
    for i in range(source.get_piece_size()):
        kind = 2 if source.is_unknown(i) else 3 if source.is_control(i) else 6 if source.is_byte(i) else 1
        score = number(2 << 3 | 5) + struct.pack("<f", vocabulary.scores[i])
        out += field(1, field(1, source.id_to_piece(i).encode()) + score + whole(3, kind))
    settings_ = field(3, field(1, b"identity") + whole(3, 1) + whole(4, 0) + whole(5, 1))
    return SentencePieceProcessor(model_proto=out + field(2, whole(3, 1) + whole(35, 1)) + settings_)


def test_pieces_are_those_of_the_library():
    path = vocabulary("piece_bpe_32k.model")
    encoder = piece_encoding.piece_encoder(path, True)
    library = unigram_model(encoder.vocabulary, SentencePieceProcessor(model_file=path))

    @settings(max_examples=300, deadline=None)
    @given(odd_texts)
    def same(text):
        ids = np.frombuffer(encoder.encode([text])[0], "<u4")
        expected, scores = library.encode(text), encoder.vocabulary.scores
        assert ids.tolist() == expected or np.isclose(scores[ids].sum(), scores[expected].sum())
        assert encoder.decode(ids) == text

    same()


def test_piece_encodings_hold_their_ids(spark, sf001):
    for row in queries.piece_encodings(spark, sf001).limit(50).collect():
        assert len(row.ids) == 4 * row.n_pieces and zlib.crc32(row.ids) == row.ids_crc32
