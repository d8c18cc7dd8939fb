"""Finding phrases of one or more words in tokenized texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarksift.functions.text import explode_tokens


def words(tokens: str) -> F.Column:
    """The non-empty tokens, in order."""
    return F.filter(tokens, lambda token: token != "")


def match_phrases(texts: DataFrame, phrases: DataFrame, keys: list[str]) -> DataFrame:
    """How often each phrase occurs in each text: ``keys``, ``term_idx``, ``n_words``, ``n_occurrences``.

    ``texts`` has ``keys`` and ``words``, ``phrases`` has ``term_idx`` and ``words``.
    Every run of words as long as some phrase meets the phrases in an equi-join, so
    the work grows with the texts and the number of different phrase lengths, not
    with the number of phrases. A word never holds a space, so words joined by spaces
    name a run. Overlapping occurrences all count; a phrase without words never
    occurs, and null words give no rows.
    """
    phrases = phrases.where(F.size("words") > 0).select("term_idx", F.size("words").alias("n_words"), F.array_join("words", " ").alias("run"))
    lengths = sorted(r["n_words"] for r in phrases.select("n_words").distinct().collect())

    def runs(length: int) -> F.Column:
        starts = F.sequence(F.lit(1), F.size("words") - length + 1)
        return F.when(F.size("words") >= length, F.transform(starts, lambda at: F.array_join(F.slice("words", at, length), " ")))

    every = F.concat(*[F.coalesce(runs(n), F.array().cast("array<string>")) for n in lengths]) if lengths else F.array().cast("array<string>")
    runs_of_texts = texts.select(*keys, explode_tokens(every).alias("run")).where(F.col("run").isNotNull())
    # Most runs are no phrase; they are dropped before anything is counted for each text.
    found = runs_of_texts.join(phrases.select("run").distinct(), "run", "left_semi")
    counts = found.groupBy(*keys, "run").agg(F.count("*").cast("int").alias("n_occurrences"))
    return counts.join(phrases, "run").select(*keys, "term_idx", "n_words", "n_occurrences")
