"""Phrases against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

from sevora.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string, phrase string, rank int"


def brute_force(rows, least_count, best):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if a < least_count or len(phrase) < 2:
                continue
            if any(100 * f[q] >= 50 * a and f[q] >= least_count and (q[:2] == phrase or q[1:] == phrase) for q in f if len(q) == 3 > len(phrase)):
                continue
            score, _, l, r = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:best])]
    return sorted(found)


def made_up():
    draw = random.Random(2)
    words = [f"W{i}é" if i % 3 else f"w{i}" for i in range(25)] + ["new york", "New York City", "naïve Bayes", "z z z"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(draw.randint(0, 300))) for _ in range(50)]
    texts += [None, "", "?!", " \n", texts[0], "one only"]
    return [(None if i % 9 == 0 else i // 2, t, [None, "en", "en", "de"][i % 4], "clash", "clash", 0) for i, t in enumerate(texts)]


def test_phrases_match_brute_force(spark, monkeypatch):
    rows = made_up()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(documents, 4, 40).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 4, 40)
    # Small shards, and a mark table so small that it rules out next to nothing.
    monkeypatch.setattr(phrases, "SHARD_BYTES", 500)
    monkeypatch.setattr(phrases, "MARK_BITS", 1 << 15)
    assert sorted(map(tuple, phrases.collocations(documents, 4, 5000).collect())) == brute_force(rows, 4, 5000)


def test_no_texts_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
