"""Small claim tables for the tests."""


def claims_rows(spark, rows, labelled=True, n_cat=3, n_cont=2):
    """Small claims tables built by the tests: id, cat1..catN, cont1..contM[, loss]."""
    cols = ["id bigint"] + [f"cat{i} string" for i in range(1, n_cat + 1)]
    cols += [f"cont{i} double" for i in range(1, n_cont + 1)]
    if labelled:
        cols.append("loss double")
    return spark.createDataFrame(rows, ", ".join(cols))
