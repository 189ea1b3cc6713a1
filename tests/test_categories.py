import pytest

from claim_tables import claims_rows
from sevora.operators import categories, features
from sevora.operators import rows as claim_rows
from sevora.operators.rows import one_row_per_key


def test_vocabulary_order_over_both_tables(spark):
    train = claims_rows(spark, [(1, "b", "A", "A", 0.1, 0.2, 1.0), (2, "b", "A", "A", 0.1, 0.2, 2.0),
                                (3, "a", "A", "A", 0.1, 0.2, 3.0), (4, "c", "A", "A", 0.1, 0.2, 4.0)])
    test = claims_rows(spark, [(5, "c", "A", "A", 0.1, 0.2), (6, "d", "A", "A", 0.1, 0.2)], labelled=False)
    vocab = categories.category_vocabulary(train, test).where("column = 'cat1'")
    assert {r.value: r.idx for r in vocab.collect()} == {"b": 0, "c": 1, "a": 2, "d": 3}
    train_only = categories.category_vocabulary(train, test, "train").where("column = 'cat1'")
    assert {r.value: r.idx for r in train_only.collect()} == {"b": 0, "a": 1, "c": 2}


def odd_tables(spark):
    # Odd rows made up for the test: a null code, a lower-case and a padded spelling.
    train = claims_rows(spark, [(1, "A", "B", "C", 0.5, 0.5, 10.0), (2, "A", None, "C", 0.5, 0.5, 20.0),
                                (3, "a", "B", "C ", 0.5, None, 30.0), (3, "a", "B", "C ", 0.5, None, 30.0)])
    test = claims_rows(spark, [(9, "A", "Z", "C", 0.5, 0.5)], labelled=False)
    return train, test


def test_encoding_keep_skip_error(spark):
    train, test = odd_tables(spark)
    vocab = categories.category_vocabulary(train, None, "train")
    kept = {r.id: r.idx for r in categories.category_encoding(train, vocab, "keep").collect()}
    assert kept[2][1] == 1.0  # null in cat2 -> vocabulary size (only "B" seen)
    assert kept[3][0] != kept[1][0]  # "a" is its own code, not "A"
    skipped = categories.category_encoding(train, vocab, "skip").collect()
    assert sorted(r.id for r in skipped) == [1, 3, 3]
    unseen = categories.category_encoding(test, vocab, "skip").collect()
    assert unseen == []
    with pytest.raises(Exception, match="cat2"):
        categories.category_encoding(test, vocab, "error").collect()


def test_union_unseen_and_cardinality(spark):
    train, test = odd_tables(spark)
    union = {(r.column, r.value): (r.n_train, r.n_test) for r in categories.category_union(train, test).collect()}
    assert union[("cat2", None)] == (1, 0)
    assert union[("cat2", "Z")] == (0, 1)
    unseen = [(r.column, r.value) for r in categories.unseen_categories(train, test).collect()]
    assert unseen == [("cat2", "Z")]
    card = {r.column: r for r in categories.category_cardinality(train, test).collect()}
    assert card["cat1"].n_union == 2 and card["cat2"].n_test_only == 1 and card["cat2"].null_train == 1


def test_feature_vectors_and_one_hot(spark):
    train, test = odd_tables(spark)
    fv = {r.id: r for r in features.feature_vectors(train, test, excluded=[]).collect()}
    assert sorted(fv) == [1]  # row 2 has a null code, row 3 a null number
    assert len(fv[1].features) == 5
    oh = features.one_hot_features(train, test, excluded=[]).first()
    assert oh.id == 1 and oh.cont == [0.5, 0.5]
    assert oh.active == sorted(oh.active)


def test_loss_profile_shares(spark):
    train, _ = odd_tables(spark)
    prof = categories.category_loss_profile(train).where("column = 'cat1'").collect()
    assert sum(r.share for r in prof) == pytest.approx(1.0)
    by = {r.value: r for r in prof}
    assert by["a"].n == 1 and by["A"].mean_loss == pytest.approx(15.0)


def test_encoding_by_join_matches_lookup(spark):
    train, test = odd_tables(spark)
    vocab = categories.category_vocabulary(train, test)
    for mode in ("keep", "skip"):
        by_lookup = sorted(tuple(r) for r in categories.category_encoding(train, vocab, mode).collect())
        by_join = sorted(tuple(r) for r in categories.category_encoding(train, vocab, mode, lookup_budget=2).collect())
        assert by_lookup == by_join
    lookup, joined, sizes = categories.lookup_and_join_columns(vocab, ["cat1", "cat2", "cat3"], 3)
    assert lookup == ["cat1"] and joined == ["cat2", "cat3"] and sizes["cat2"] == 2
    with pytest.raises(Exception, match="cat2"):
        categories.category_encoding(test, vocab.where("value <> 'Z'"), "error", lookup_budget=0).collect()


def test_codes_are_encoded_without_a_function_call_per_value(spark):
    df = claims_rows(spark, [(1, "b", "x", "é", 0.1, 0.2, 1.0), (2, "a", None, "z", 0.3, 0.4, 2.0)])
    labels = {"cat1": ["a", "b"], "cat2": ["x"], "cat3": ["é"]}
    encoded = categories.encode(df, labels, list(labels), "keep")
    assert "UDF" not in encoded._jdf.queryExecution().optimizedPlan().toString()
    expected = df
    for model in categories.encoding_models(labels, list(labels), "keep"):
        expected = model.transform(expected)
    names = ["id", "idx_cat1", "idx_cat2", "idx_cat3"]
    assert sorted(encoded.select(names).collect()) == sorted(expected.select(names).collect())
    assert all(encoded.schema[c].metadata == expected.schema[c].metadata for c in names[1:])


def test_rows_are_sorted_only_after_they_are_spread_by_id(spark):
    df = claims_rows(spark, [(1, "a", "b", "c", 0.1, 0.2, 1.0)] * 2 + [(2, "a", "b", "c", 0.1, 0.2, 1.0)])
    one = one_row_per_key(df)
    assert sorted(r.id for r in one.collect()) == [1, 2]
    plan = one._jdf.queryExecution().sparkPlan().toString() + one._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange"):]
    assert "Exchange" in plan and "Sort" not in below


def test_tasks_sort_no_more_rows_of_larger_tables(spark, monkeypatch):
    monkeypatch.setattr(claim_rows, "ROWS_PER_PARTITION", 100)
    df = spark.range(3000).selectExpr("id % 2000 AS id")
    one = one_row_per_key(df)
    assert one.rdd.getNumPartitions() == 30
    assert sorted(r.id for r in one.collect()) == list(range(2000))


def test_vectors_move_between_tasks_instead_of_claims(spark):
    df = claims_rows(spark, [(1, "a", "b", "c", 0.1, 0.2, 1.0)] * 2 + [(2, "a", "b", "c", 0.1, 0.2, 1.0)])
    found = features.feature_vectors(df, df, excluded=[])
    assert sorted(r.id for r in found.collect()) == [1, 2]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "cat1#" not in plan[:plan.index("RepartitionByExpression")]
