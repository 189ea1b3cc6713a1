import pytest

from claim_tables import claims_rows
from sevora.operators import quality


def test_quarantine_reports_each_problem_once(spark):
    # Made-up claims with a null, a lower-case code, a padded code and junk text.
    train = claims_rows(spark, [(1, "A", None, "b", 0.1, None, 5.0), (1, "A", None, "b", 0.1, None, 5.0),
                                (2, "AB ", "ABC", "héllo", 0.2, 0.3, None)])
    test = claims_rows(spark, [(3, "ABCD", "A", "A", None, 0.1)], labelled=False)
    got = {(r.source, r.id, r.column): (r.problem, r.value)
           for r in quality.claims_quarantine(train, test).collect()}
    assert got == {
        ("claims_train", 1, "cat2"): ("null_value", None),
        ("claims_train", 1, "cat3"): ("malformed_code", "b"),
        ("claims_train", 1, "cont2"): ("null_value", None),
        ("claims_train", 2, "cat1"): ("malformed_code", "AB "),
        ("claims_train", 2, "cat3"): ("malformed_code", "héllo"),
        ("claims_train", 2, "loss"): ("null_value", None),
        ("claims_test", 3, "cat1"): ("malformed_code", "ABCD"),
        ("claims_test", 3, "cont1"): ("null_value", None),
    }
    assert [r.id for r in quality.clean_rows(test).collect()] == []


def test_schema_check(spark):
    train = spark.createDataFrame([(1, "A", "x", 1.0, 2.0)], "id bigint, cat1 string, paid string, cont1 double, loss double")
    test = spark.createDataFrame([(2, "A", 1.0, 3.0)], "id bigint, cat1 string, cont1 double, extra double")
    rows = {(r.source, r.column): r for r in quality.claims_schema_check(spark, train, test).collect()}
    assert rows[("claims_train", "paid")].problem == "string_not_categorical"
    assert rows[("claims_test", "extra")].problem == "extra_in_test"
    assert rows[("claims_test", "paid")].problem == "missing_in_test"
    assert rows[("claims_train", "loss")].role == "label"


def test_id_integrity(spark):
    train = claims_rows(spark, [(1, "A", "A", "A", 0.1, 0.1, 5.0), (2, "A", "A", "A", 0.1, 0.1, 6.0),
                                (2, "B", "A", "A", 0.1, 0.1, 6.0)])
    test = claims_rows(spark, [(1, "A", "A", "A", 0.1, 0.1)], labelled=False)
    scored = spark.createDataFrame([(10, "train", 1, 5.0, 1.0), (10, "train", 7, 1.0, 1.0), (11, "train", 2, 9.0, 1.0)],
                                   "run_id bigint, split string, id bigint, label double, prediction double")
    settings = spark.createDataFrame([(10,)], "run_id bigint")
    got = {(r.problem, r.source, r.id) for r in quality.id_integrity(train, test, scored, settings).collect()}
    assert got == {("in_train_and_test", "claims_train", 1), ("unknown_claim", "scored_claims", 7),
                   ("unknown_run", "scored_claims", 11), ("label_mismatch", "scored_claims", 2),
                   ("conflicting_copies", "claims_train", 2)}


def test_id_integrity_sends_no_claim_ids_to_every_task(spark, scratch):
    # Made-up claims in wide files: few bytes are estimated for their ids alone, however many there are.
    train = claims_rows(spark, [(i, "A", "A", "A", 0.1, 0.1, 5.0) for i in range(50)])
    for name, table in (("train", train), ("test", train.drop("loss").where("id > 48"))):
        table.write.parquet(f"{scratch}/{name}")
    scored = spark.createDataFrame([(10, 1, 5.0), (10, 2, None), (10, None, 5.0)], "run_id bigint, id bigint, label double")
    settings = spark.createDataFrame([(10,)], "run_id bigint")
    found = quality.id_integrity(spark.read.parquet(f"{scratch}/train"), spark.read.parquet(f"{scratch}/test"), scored, settings)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join [id#" not in plan and "BroadcastHashJoin [id" not in plan
    assert {tuple(r) for r in found.collect()} == {("in_train_and_test", "claims_train", 49), ("unknown_claim", "scored_claims", None)}


def test_continuous_summary_and_quantiles(spark):
    train = claims_rows(spark, [(i, "A", "A", "A", float(i), None, float(i * 10)) for i in range(1, 101)])
    test = claims_rows(spark, [(1000, "A", "A", "A", 1.0, 2.0)], labelled=False)
    s = {(r.source, r.column): r for r in quality.continuous_summary(train, test).collect()}
    assert s[("claims_train", "cont1")].n == 100 and s[("claims_train", "cont2")].n_null == 100
    assert s[("claims_test", "cont1")].stddev is None
    q = {r.probability: r.loss for r in quality.loss_quantiles(train).collect()}
    assert q[0.5] == pytest.approx(500.0)
    assert list(q.values()) == sorted(q.values())
