"""Code lengths against a plain computation. All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sevora.llm import language
from sevora.llm.words import text_bytes


def made_up(letters, many, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(20, 60))) for _ in range(many)]


def chances(counts, context):
    """The chance of each byte after a context, escaping to shorter ones."""
    below = chances(counts, context[1:]) if context else [1 / 256] * 256
    seen = counts.get(context, {})
    room = sum(p for byte, p in enumerate(below) if byte not in seen)
    total = sum(seen.values()) + len(seen)
    return [seen[b] / total if b in seen else len(seen) * p / room / total for b, p in enumerate(below)] if seen else below


def test_code_lengths_match_plain_prediction(spark):
    texts = {"aa": made_up("abcdé ", 12, 1), "bb": made_up("abcxyz ", 9, 2)}
    rows = [(lang, text) for lang, found in texts.items() for text in found + found[:2]]
    trees = language.train_trees(spark.createDataFrame(rows, "lang string, text string"), least_share=0)
    asked = ["abcd xyz é", "zzzz", "q", texts["aa"][0] * 5]
    found = language.code_lengths(trees, *text_bytes(pa.array(asked)))
    for column, lang in enumerate(("aa", "bb")):
        counts = {}
        for data in (t.encode() for t in texts[lang]):
            for i, byte in enumerate(data):
                for k in range(min(i, language.DEPTH) + 1):
                    counts.setdefault(data[i - k:i], Counter())[byte] += 1
        for row, data in enumerate(t.encode() for t in asked):
            bits = -sum(math.log2(chances(counts, data[max(0, i - language.DEPTH):i])[byte]) for i, byte in enumerate(data))
            assert np.isclose(found[row, column], bits, rtol=1e-4)


def test_a_language_with_few_texts_keeps_its_contexts(spark):
    few = made_up("stuvw", 30, 3)
    rows = [("small", t) for t in few] + [("large", t) for t in made_up("abcdefghijklm nop", 8000, 4)]
    trees = language.train_trees(spark.createDataFrame(rows, "lang string, text string"), 10000)
    contexts = {t[i - k:i] for t in few for i in range(1, len(t)) for k in range(1, min(i, language.DEPTH) + 1)}
    width = int(trees.symbols[256]) + 1
    for context in contexts:
        node = 0
        for byte in context.encode():
            node = trees.step[node * width + trees.symbols[byte]]
        # A context of its own is reached by no other: with one letter in front it leads on.
        assert node > 0
    assert len(trees.step) // width > len(contexts)


def test_ties_and_texts_without_letters(spark):
    labelled = spark.createDataFrame([("bb", "same text"), ("aa", "same text")], "lang string, text string")
    asked = spark.createDataFrame([(1, "same"), (2, None), (3, "12 !"), (4, "")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.add_language(asked, labelled).orderBy(F.col("doc_id")).collect()}
    assert found == {1: ("aa", 0.5), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("und", 0.0)}
