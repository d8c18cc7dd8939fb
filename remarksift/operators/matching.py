"""Typo-tolerant matching of corpus tokens to dictionary terms.

The matcher compares each *distinct* token once, never each occurrence: the
vocabulary is far smaller than the token stream, and the pairs it yields are
joined back to comments on the token.

Every word is expanded to the strings reachable by deleting up to ``limit``
characters, and tokens meet terms in an equi-join on the hashes of those strings.
Any pair within ``limit`` edits shares such a string, and Spark's bounded
Levenshtein verifies every candidate, so the result is exact. The work follows the
candidates, not vocabulary times dictionary, and one plan serves every dictionary
size; adaptive execution broadcasts a side that turns out small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remarksift.functions.text import explode_tokens, fold_free_substitutions
from remarksift.session import materialize

# Number of token-term pairs up to which the pairs are broadcast when they are
# joined back to comments (about 100 bytes a pair, so at most ~100 MB).
MAX_BROADCAST_PAIRS = 1_000_000

MATCH_COLUMNS = ["token", "term_idx", "term", "distance"]


def _matcher_input(word: Column, fold: bool) -> Column:
    return fold_free_substitutions(word) if fold else word


def vocabulary(tokens: DataFrame, column: str = "token") -> DataFrame:
    """Distinct tokens, spread evenly over the session's shuffle partitions.

    The distinct keeps its map-side partial aggregation; the round-robin
    repartition afterwards gives the CPU-heavy matching stage a fixed number of
    evenly sized tasks that adaptive execution will not merge into one.
    """
    n = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tokens.select(F.col(column).alias("token")).distinct().repartition(n)


def _deletion_variants(word: Column, depth: int) -> Column:
    """All distinct strings obtained from ``word`` by deleting up to ``depth`` characters."""

    def one_deletion(s: Column) -> Column:
        n = F.length(s)
        positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
        return F.transform(positions, lambda i: F.concat(F.substring(s, 1, i - 1), F.substring(s, i + 1, n)))

    level = F.array(word)
    everything = level
    for _ in range(depth):
        level = F.array_distinct(F.flatten(F.transform(level, one_deletion)))
        everything = F.concat(everything, level)
    return F.array_distinct(everything)


def match_fuzzy(tokens: DataFrame, terms: DataFrame, limit: int = 2, *, fold_free_pairs: bool = False) -> DataFrame:
    """Similarity join of distinct tokens to terms within ``limit`` edits.

    tokens: a ``token`` column (repeats allowed). terms: ``term_idx, term``.
    Returns one row per distinct ``(token, term_idx)`` with ``term`` and the
    code-point Levenshtein ``distance`` (insert, delete and substitute cost 1;
    the limit is inclusive). With ``fold_free_pairs`` lower-case i/j and u/w
    substitute for free.
    """

    def keys(word: str) -> Column:
        variants = _deletion_variants(_matcher_input(F.col(word), fold_free_pairs), limit)
        return F.explode(F.array_distinct(F.transform(variants, lambda v: F.xxhash64(v)))).alias("key")

    # Only tokens about as long as some term can match; this keeps very long ones from being expanded.
    lengths = {r[0] + d for r in terms.select(F.length("term")).distinct().collect() for d in range(-limit, limit + 1)}
    near = vocabulary(tokens).where(F.length("token").isin(sorted(lengths)))
    candidates = near.select("token", keys("token")).join(terms.select("term_idx", "term", keys("term")), "key")
    distance = F.levenshtein(_matcher_input(F.col("token"), fold_free_pairs), _matcher_input(F.col("term"), fold_free_pairs), limit)
    matched = candidates.select("token", "term_idx", "term", distance.alias("distance")).where(F.col("distance") >= 0)
    return matched.distinct()


@dataclass(frozen=True)
class MatchedPairs:
    """Token-term pairs written to the shared folder, with their counted size."""

    pairs: DataFrame
    rows: int

    def join_tokens(self, exploded: DataFrame) -> DataFrame:
        """Inner-join rows with a ``token`` column to the pairs.

        The pairs are broadcast only when their counted size is within
        ``MAX_BROADCAST_PAIRS``; otherwise both sides shuffle on the token and
        adaptive execution splits the partitions of hot tokens.
        """
        side = F.broadcast(self.pairs) if self.rows <= MAX_BROADCAST_PAIRS else self.pairs
        return exploded.join(side, "token")


def matched_pairs(tokens: DataFrame, terms: DataFrame, limit: int = 2, **options) -> MatchedPairs:
    """Run :func:`match_fuzzy` once, write the result to the shared folder and count it.

    Jobs that join the pairs back to comments use this, so the similarity
    join runs once and a lost executor re-reads its output instead of
    recomputing it; the count comes from the Parquet footers.
    """
    pairs = materialize(match_fuzzy(tokens, terms, limit, **options), "matched_pairs")
    return MatchedPairs(pairs, pairs.count())


def match_exact(comment_tokens: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """Case-sensitive equality join of each comment's distinct tokens to the terms.

    Returns ``keys + [term_idx, token]``, one row per comment and matching term.
    A plain equi-join: Spark shuffles or broadcasts by size and splits skewed
    token keys at run time.
    """
    exploded = comment_tokens.select(*keys, explode_tokens(F.array_distinct("tokens")).alias("token")).where(
        F.col("token").isNotNull()
    )
    return exploded.join(terms.withColumnRenamed("term", "token"), "token").select(*keys, "term_idx", "token")
