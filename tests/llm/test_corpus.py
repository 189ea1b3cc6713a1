"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sevora.llm import (class_model, contamination, files, jaccard, language, mixing, neighbours, recurrence, repeats, sharding,
                        token_files, warc, words)
from sevora.sources.tables import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, shared passages, null, empty and blank texts, and an extra column."""
    draw = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=30))
    near = [t.split() for t in texts[:20]]
    for t in near:
        t[len(t) // 2] = "changed"
    texts += texts[:10] + [" ".join(t) for t in near] + [f"{t} {passage}" for t in texts[20:30]] + [None, "", " \t\n", "ONE two"]
    rows = [(i * 3, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int").cache()


@pytest.fixture(params=[256, 3], ids=["direct", "relayed"])
def ranges(request, monkeypatch):
    """Few ranges to write to make eight blocks exchange through relays."""
    monkeypatch.setattr(recurrence, "MOST_RANGES", request.param)


def test_repeats_match_brute_force(documents, ranges):
    texts = {r.doc_id: WORD.findall(r.text or "") for r in documents.collect()}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][k:k + 13]), i)
    found = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    assert set(found) == set(texts)
    for i, words in texts.items():
        covered = {x for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for x in range(k, k + 13)}
        assert found[i].kept == " ".join(w for x, w in enumerate(words) if x not in covered)
        assert {x for span in found[i].repeats for x in range(span.first_word, span.end_word)} == covered


@pytest.mark.parametrize("limits", [{}, {"LEADER_ROUNDS": 0}, {"LEADER_ROUNDS": 0, "SHORT_LIST": 1, "BLOCK_SHINGLES": 100}])
def test_similar_groups_match_brute_force(documents, monkeypatch, limits, ranges):
    for name, value in limits.items():
        monkeypatch.setattr(jaccard, name, value)
    sets = {}
    for r in documents.collect():
        words = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_mix_reaches_targets(documents):
    pieces = mixing.mix_sources(documents, block_words=16).toPandas()
    taken = (pieces["end_word"] - pieces["first_word"]).fillna(0)
    by_source = taken.groupby(pieces["source"].fillna("null")).sum()
    target = pieces.groupby(pieces["source"].fillna("null"))["target"].max()
    assert ((by_source - target).abs() <= 1).all()
    assert (taken.groupby(pieces["doc_id"]).sum() <= 2 * pieces.groupby("doc_id")["size"].max()).all()


def test_shards_are_even_and_gapless_and_grow_with_few_moves(spark, documents):
    found = sharding.shard_corpus(documents, 4).toPandas()
    assert len(found) == documents.count()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = spark.range(64).selectExpr("cast(id as int) virtual_slot", "100L + id bytes", "1L rows").cache()
    before = sharding.place_slots(sizes, 4).toPandas().set_index("virtual_slot").sort_index()
    after = sharding.place_slots(sizes, 5, spark.createDataFrame(before.reset_index())).toPandas().set_index("virtual_slot").sort_index()
    assert (before["shard"] != after["shard"]).sum() <= 64 // 5 + 5
    assert after.groupby("shard")["bytes"].sum().std() < 60


def test_damaged_archive_loses_only_the_damaged_record():
    pages = [(i, f"http://x/{i}", f"<p>{i}</p>".encode() * 50) for i in range(5)]
    plain = [warc.page_record(i, u, p, len(p), warc.digest(p), None, "2000-01-01T00:00:00Z") for i, u, p in pages]
    for members in (plain, [zlib.compressobj(wbits=31) for _ in plain]):
        if members is not plain:
            members = [m.compress(r) + m.flush() for m, r in zip(members, plain)]
        # The third record is corrupted on purpose.
        half = len(members[2]) // 2
        broken = members[2][:half] + b"\0" * 30 + members[2][half + 30:]
        found = list(warc.read_archive(b"".join([*members[:2], broken, *members[3:]])))
        assert [r["payload"] for r in found if not r["error"]] == [p for i, _, p in pages if i != 2]
        gaps = [(r["offset"], r["length"]) for r in found if r["error"]]
        assert gaps == [(sum(map(len, members[:2])), len(broken))]


def test_archives_round_trip(spark):
    rows = [(1, "u 1", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\n")]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), "2000-01-01T00:00:00Z")
    found = {r.record_id: r for r in warc.read_archives(files).collect()}
    assert found["<urn:page:1>"].refers_to == "<urn:page:2>" and found["<urn:page:1>"].payload_bytes == 4
    assert found["<urn:page:3>"].refers_to == "<urn:page:4>"
    assert found["<urn:page:5>"].payload.decode() == "é\r\n\r\n"


def test_a_damaged_member_gives_up_the_records_around_the_damage():
    draw = random.Random(1)
    payloads = [draw.randbytes(5000) for _ in range(6)]
    plain = [warc.page_record(i, "u", p, len(p), warc.digest(p), None, "2000-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    squeeze = lambda content: (m := zlib.compressobj(wbits=31)).compress(content) + m.flush()
    # The fourth record was already damaged when the archive was compressed as a whole.
    inner = squeeze(b"".join([*plain[:3], plain[3][:2000] + b"?" + plain[3][2001:], *plain[4:]]))
    found = list(warc.read_archive(inner))
    assert [r["payload"] for r in found if not r["error"]] == payloads[:3] + payloads[4:]
    assert [(r["offset"], r["length"]) for r in found if r["error"]] == [(0, len(inner))]
    # The second half of the member is missing; a whole member follows.
    half = squeeze(b"".join(plain))
    half = half[:len(half) // 2]
    found = list(warc.read_archive(half + squeeze(plain[5])))
    assert [r["payload"] for r in found if not r["error"]] == payloads[:2] + payloads[5:]
    assert [(r["offset"], r["length"]) for r in found if r["error"]] == [(0, len(half))]


def test_rows_without_an_id(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(None, passage), (5, passage), (None, "short"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect()) == [(0, 0), (0, 0), (0, 20), (5, 0)]
    assert {r.component_id for r in jaccard.similar_groups(docs).where("n_shingles = 16").collect()} == {5}
    pages = spark.createDataFrame([(None, "u", "same"), (4, "u", "same"), (3, "u", "same")], "page_id long, url string, html string")
    pages.write.parquet(f"{(folder := new_work_dir(spark, 'pages'))}/pages.parquet")
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.archived_pages(spark, folder).collect()}
    assert found == {None: ("response", None), 4: ("response", None), 3: ("revisit", 4)}


def test_mixed_texts_keep_columns_of_any_name(documents):
    named = documents.withColumn("repeat", F.lit("kept")).withColumn("slot", F.lit(1))
    mixed = mixing.mixed_texts(named, block_words=16)
    assert mixed.columns == named.columns
    assert {r["repeat"] for r in mixed.select("repeat").distinct().collect()} == {"kept"}


def test_object_store_names():
    assert [files.arrow_uri(x) for x in ("s3a://b/k", "s3://b/k", "file:/a", "file:///a", "/a")] == ["s3://b/k", "s3://b/k", "file:/a", "file:///a", "/a"]


def test_pipeline_keeps_one_of_each_document(spark):
    """Copies, near copies, repeated and missing ids, a benchmark item, and clean texts of two sources."""
    draw = random.Random(4)
    text = lambda n=80: " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n))
    clean = [text() for _ in range(40)]
    item = text(20)
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate(clean)]
    rows += [(100 + i, t + " end", "s0") for i, t in enumerate(clean[:10])]
    rows += [rows[3]] * 3 + [(None, lost := text(), "s1")] * 2 + [(200, f"{text()} {item} {text()}", "s0"), (201, "12 34", "s1"), (202, None, None)]
    folder = new_work_dir(spark, "corpus")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'en' lang", "length(text) n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
    assert sorted(r.text for r in docs.collect()) == sorted([*clean, lost])
    final = corpus_pipeline.run(spark, folder).collect()
    words_of = {w for t in [*clean, lost] for w in t.split()}
    assert final and all(set(r.text.split()) <= words_of for r in final)
    assert abs(sum(len(r.text.split()) for r in final) - 1.5 * 80 * 41) <= 2


def test_tokens_round_trip(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    encode = tokenizers.Tokenizer.from_file(path).encode
    start = 0
    found = {r.doc_id: r for r in token_files.read_tokens(token_files.write_tokens(documents, path)).collect()}
    for r in documents.orderBy("doc_id").collect():
        ids = encode(r.text or "", add_special_tokens=False).ids + [0]
        assert (found[r.doc_id].start, np.frombuffer(found[r.doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_values_of_every_length_survive_packing():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    blocks = b"".join(token_files.pack_block(np.array([7, 9]), np.array([3, 4]), values))
    (ids, counts, found), = token_files.unpack_blocks(blocks)
    assert ids.tolist() == [7, 9] and counts.tolist() == [3, 4] and found.tolist() == values.tolist()


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 8)).astype(np.float32)
    vectors[300:500] = vectors[0]  # a third of the rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, relax=1.0, shard_rows=200).toPandas()
    scores = np.round(vectors.astype(float) @ vectors.astype(float).T, 10)
    for query, rows in found.groupby("query_id"):
        others = [i for i in range(700) if i != query]
        assert rows.sort_values("rank")["vec_id"].tolist() == sorted(others, key=lambda i: (-scores[query, i], i))[:5]


def test_edited_items_are_found_and_clean_texts_left(spark):
    item = [f"item{i}" for i in range(30)]
    edited = item[:10] + ["other"] + item[11:20] + item[21:]
    clean = " ".join(f"clean{i}" for i in range(300))
    rows = [(1, f"{clean} {' '.join(item).upper()}, {clean}"), (2, f"x {' '.join(edited)} y"), (3, clean), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = contamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 7, 0), (2, 7, 2)}


@pytest.mark.parametrize("size", [5, 10, 11, 12, 13, 14, 15, 20])
def test_items_of_every_length_are_found_wherever_they_stand(size):
    draw = random.Random(size)
    items = [[f"i{draw.getrandbits(40)}" for _ in range(size)] for _ in range(1000)]
    texts = []
    for number, item in enumerate(items):
        edited = list(item)
        for place in draw.sample(range(size), int(size * contamination.MOST_EDITS) if number % 2 else 0):
            edited[place] = "other"
        texts.append(" ".join(["before"] * draw.randint(0, 7) + edited + ["behind"] * draw.randint(0, 7)))
    split = [words.split_words(*words.text_bytes(pa.array(x)), words.PLAIN) for x in ([" ".join(i) for i in items], texts)]
    found = {row for row, item, *_ in contamination.ItemIndex(np.arange(1000), split[0], 0.99).find(split[1]) if row == item}
    assert found >= set(range(0, 1000, 2))
    assert len(found) >= 500 + 0.985 * 500


def test_language_on_held_out_documents(spark, sf_small):
    found = language.document_languages(spark, sf_small).where("held_out")
    truth = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95


def test_classes_cover_every_word_seen_often_enough(spark):
    # Names and verbs take turns; each of the 20,000 words occurs five times.
    draw, texts = random.Random(9), []
    for _ in range(class_model.LEAST_COUNT):
        names, verbs = ([f"{kind}{i}" for i in range(10000)] for kind in ("name", "verb"))
        draw.shuffle(names)
        draw.shuffle(verbs)
        texts += [" ".join(f"the {n} will {v}" for n, v in zip(names[k:k + 50], verbs[k:k + 50])) for k in range(0, 10000, 50)]
    rows = [(i, t, False) for i, t in enumerate(texts)]
    rows += [(10000 + i, f"the name{i} will", True) for i in range(10000)] + [(20000 + i, f"the verb{i} will", True) for i in range(10000)]
    found = class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    scores = found.where("doc_id >= 10000").toPandas().set_index("doc_id")["score"].sort_index()
    assert (scores.loc[10000:19999].to_numpy() > scores.loc[20000:29999].to_numpy() + 0.5).mean() > 0.99


def test_documents_without_labels_stay_in_the_corpus(spark, documents):
    with_text = {r.doc_id for r in documents.collect() if re.search("[a-z]", r.text or "")}
    for labelled in (0, 30):
        docs = documents.withColumn("lang", F.expr(f"if(doc_id < {labelled}, lang, null)"))
        kept = corpus_pipeline.known_language(spark, docs, "").collect()
        assert {r.doc_id for r in kept} == with_text
        assert {r.lang for r in kept} == {"en" if labelled else None}


def test_empty_tables(documents):
    empty = documents.where("false")
    for result in (repeats.remove_repeats(empty), jaccard.similar_groups(empty), mixing.mix_sources(empty),
                   sharding.shard_corpus(empty), language.add_language(empty, empty)):
        assert result.count() == 0
