"""sevora: claim-severity regression on Spark.

Reads wide tables of categorical and numeric claim attributes, samples and
splits them reproducibly, builds category vocabularies and feature vectors,
tunes random-forest and gradient-boosted-tree regressors by cross-validated
grid search, and reports errors, importances and predictions as DataFrames.
"""

__version__ = "0.1.0"
