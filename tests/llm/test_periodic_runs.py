"""Runs of repeated words against brute force. All texts are made up for the tests."""

import random
import re

import pytest

from sevora.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, runs string, n_words string"


def brute_force(words, least_words, least_periods):
    runs = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_periods * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def texts():
    draw = random.Random(11)
    found = [None, "", " \n", "one", "a " * 24, "a " * 23, "a b " * 40, ("x y z " * 9 + "q ") * 4, "a " * 30 + "b " * 30 + "a " * 30]
    for letters in (2, 3, 50):
        for _ in range(25):
            words = draw.choices([f"w{i}é" for i in range(letters)], k=draw.randint(1, 120))
            at, period = draw.randrange(len(words)), draw.randint(1, 12)
            words[at:at] = (words[at:at + period] * 40)[:draw.randint(1, 90)]
            found.append(draw.choice([" ", "\n", "\t "]).join(words))
    return found + found[-3:]


@pytest.mark.parametrize("limits", [(24, 3), (6, 2), (5, 4)])
def test_runs_match_brute_force(spark, limits):
    rows = [(None if i == 7 else i // 2, t, "clash", "clash") for i, t in enumerate(texts())]
    expected = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = brute_force(words, *limits)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((str(doc_id), len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = periodic_runs.find_runs(spark.createDataFrame(rows, SCHEMA), *limits).collect()
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)


def test_digests_name_the_run_that_repeats_most(spark):
    rows = [(1, "a b " * 20 + "c " * 30 + "d " * 30, None, None), (2, "no run here", None, None)]
    first, second = periodic_runs.run_digests(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 40, 30, 1, 30000)
    assert second[1:6] == (0, None, None, None, None) and second.collapsed_sha256 and second.runs_sha256
    assert periodic_runs.run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
