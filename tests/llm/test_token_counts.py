"""Token counts of whole and of cut texts against the libraries themselves. All texts are made up for the tests."""

import os
import random

import pytest

from sevora.llm import token_counts

SCHEMA = "doc_id long, text string, n_tokens string, digest int"


def texts():
    draw = random.Random(5)
    words = ["the", "Über", "naïve", "x1", "don't", "  ", "\n\n", "<|endoftext|>", "日本語", "🙂", "a,b", "...", "12345", "\t"]
    mixed = [" ".join(draw.choices(words, k=k)) for k in (1, 30, 200, 900)]
    # Runs without a word boundary align only in wider overlaps, or in none.
    return [None, "", " ", *mixed, mixed[-1], "a" * 3000, "ab <|endoftext|>" * 90, "x" * 700 + " and more " * 60 + "é" * 900, "<|endoftext|>" * 200]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library_on_whole_texts(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".json"):
        tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
        expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts()]
    else:
        model = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=path)
        expected = [len(model.encode(t or "")) for t in texts()]
    rows = [(None if i == 4 else i // 2, t, "clash", 1) for i, t in enumerate(texts())]
    documents = spark.createDataFrame(rows, SCHEMA)
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    wanted = sorted(((r[0], len((r[1] or "").encode()), n) for r, n in zip(rows, expected)), key=key)
    for sizes in ({}, {"chunk_bytes": 200, "overlap_bytes": 60}):
        found = [tuple(r) for r in token_counts.count_tokens(documents, path, **sizes).collect()]
        assert sorted(found, key=key) == wanted


def test_no_documents_no_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0
