"""remarksift: sort reader comments into worth reading and worthless, on Spark.

The library turns scored comments and a term dictionary into term-presence
features with a typo-tolerant similarity join, then trains and applies naive
Bayes, a linear SVM and least-squares models. Every job is a DataFrame plan:
sources parse the line-oriented files, operators are plain functions from
DataFrames to DataFrames, plans wire them into end-to-end jobs and streaming
holds the incremental versions.
"""

__version__ = "0.1.0"
