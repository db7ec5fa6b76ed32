"""Every operator and pipeline stage on odd rows: nulls, empty and long texts, repeats, clashing columns, no rows."""

import os
import random

import pytest

import corpus_pipeline
from quarry.llm import embeddings, fixity, language_model, packing, piece_encoding, quality_rules, simhash, token_blocks, token_counts
from quarry.workspace import fresh_folder

# Made-up prose: common words in any order.
WORDS = """the of and to in is that for it as was with be by on not he his but at are this have from or had an they which one you were
all her she there would their we him been has when who will no more if out so up said what its about than into them can only""".split()
DRAW = random.Random(11)
PROSE = ["\n".join(" ".join(DRAW.choices(WORDS, k=10)).capitalize() + "." for _ in range(9)) for _ in range(40)]
TEXTS = [(i, t) for i, t in enumerate(PROSE)]
TEXTS += [(100, None), (101, ""), (102, " \n\t"), (103, PROSE[3]), (104, "word and more " * 40_000), (105, PROSE[5]), (105, PROSE[5]), (105, "same id"), (None, PROSE[7])]
# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, id int, place string, slice double, label string, component int"


def frame(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, "en" if i != 8 else None, None, 7, "x", None, "y", 1) for i, t in rows], SCHEMA)


def labels(spark):
    return spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(102, 0, 0), (None, 1, None), (3, None, 0)], "doc_id long, quality int, toxic int")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def written_tokens(docs):
    folder = fresh_folder(docs.sparkSession, "odd-tokens")
    token_blocks.write_tokens(docs, folder, vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_blocks.read_tokens(docs.sparkSession, folder).drop("start")


OPERATORS = {
    "simhash": simhash.near_duplicates,
    "token_table": written_tokens,
    "token_counts": lambda docs: token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"), 1024),
    "pieces": lambda docs: piece_encoding.encode_pieces(docs, vocabulary("piece_bpe_32k.model"), ranked=True),
    "quality_rules": lambda docs: quality_rules.assess(docs, None),
    "perplexity": lambda docs: language_model.classify(docs, labels(docs.sparkSession)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(spark, name):
    docs = frame(spark)
    found = [tuple(r) for r in OPERATORS[name](docs).collect()]
    assert sorted(str(r[0]) for r in found) == sorted(str(i) for i, _ in TEXTS)
    # Repeated rows get equal results.
    assert len({r for r in found if r[0] == 105}) <= 2
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_packing_keeps_every_id_of_odd_rows(spark):
    pack = lambda docs: packing.pack_sequences(docs, vocabulary("word_bpe_49k.json"), end_id=1)
    pieces = pack(frame(spark)).collect()
    assert sum(p.length for p in pieces) == sum({(p.id, p.doc_tokens): p.doc_tokens for p in pieces}.values()) + next(p.doc_tokens for p in pieces if p.id == 5)
    assert {p.id for p in pieces} == {i for i, _ in TEXTS} and pack(frame(spark, [])).count() == 0


def test_perplexity_without_trusted_text(spark):
    found = language_model.classify(frame(spark), labels(spark).limit(0)).collect()
    assert len(found) == len(TEXTS) and all(r.perplexity is None for r in found) and {r.kept for r in found} == {True, False}


def test_vectors_and_archives_with_clashing_columns(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 1, 5), (1, [1.0, 0.0], 1, 5), (None, [1.0, 0.0], 1, 5)], "vec_id long, embedding array<double>, label int, id int")
    found = embeddings.near_duplicate_vectors(vectors, 0.9)
    assert found.count() == 3 and embeddings.near_duplicate_vectors(vectors.limit(0), 0.9).count() == 0
    records = spark.createDataFrame([("f", 0, 1, bytearray(b"a"), "x", 1), ("f", 1, 2, None, "x", 1)], "file string, offset long, record_id long, record binary, digest string, copy int")
    assert [r.fault for r in fixity.audit(records, records.where("record IS NULL")).collect()] == ["missing"]


def test_pipeline_stages_on_odd_rows(spark):
    folder = fresh_folder(spark, "odd-pipeline")
    labels(spark).write.parquet(f"{folder}/labels.parquet")
    docs = frame(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = [(r.doc_id, r.text) for r in kept.collect()]
        assert rows and set(rows) <= set(TEXTS) and len(rows) <= len(TEXTS)
        if name == "near_duplicates":
            assert sum(t == PROSE[3] for _, t in rows) == 1
        else:
            # Clean documents stay.
            assert {i for i, _ in rows} >= set(range(38)) - {8} or name == "quality_classifier"
            assert not {100, 101, 102} & {i for i, _ in rows}
