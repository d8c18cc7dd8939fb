"""Term-presence features: which dictionary terms each comment contains.

Bit j of a comment is set when at least one of its tokens matches term j.
Bits record presence, not counts; one token may set many bits and no best
match is chosen. A comment without matches keeps an all-zero vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarksift.functions.text import explode_tokens
from remarksift.functions.vectors import empty_int_array
from remarksift.operators.matching import MAX_BROADCAST_PAIRS, MatchedPairs


def comment_hits(
    comments: DataFrame, pairs: MatchedPairs, keys: list[str], carry: list[str] | None = None
) -> DataFrame:
    """One row per comment, distinct token of it, and term that token matches.

    comments: ``keys + carry + [tokens]``; pairs: the matcher's checkpointed
    ``token, term_idx, term, distance``. An equi-join on the token: the pairs
    are broadcast when their counted size allows, and otherwise adaptive
    execution splits hot tokens (a stop word can sit in a third of all
    comments) across several tasks.
    """
    carry = carry or []
    exploded = comments.select(*keys, *carry, explode_tokens(F.array_distinct("tokens")).alias("token")).where(
        F.col("token").isNotNull()
    )
    return pairs.join_tokens(exploded).select(*keys, *carry, "token", "term_idx", "term", "distance")


def presence_features(
    comments: DataFrame, pairs: MatchedPairs, keys: list[str], carry: list[str] | None = None
) -> DataFrame:
    """``keys + carry + [term_ids]``: ascending distinct matched term indices per comment.

    Every comment appears once, with ``[]`` when nothing matched.

    When the pairs are within the broadcast bound, the comments are read once:
    each comment's distinct tokens are looked up in the broadcast pairs and
    grouped on the key, and since a comment's rows sit in one task, the map-side
    partial aggregate leaves one row per comment to shuffle. That aggregate sorts
    its input, so tokens without a match are dropped before it, except a
    comment's first one, which keeps the comment in the result. Otherwise the hits come from a shuffled join
    and are unioned with the comments' keys (without their text) before the
    one group-by, so only hits and keys cross the network.
    """
    carry = carry or []
    if pairs.rows <= MAX_BROADCAST_PAIRS:
        tokens = comments.select(*keys, *carry, F.posexplode_outer(F.array_distinct("tokens")).alias("position", "token"))
        looked_up = tokens.join(F.broadcast(pairs.pairs.select("token", "term_idx")), "token", "left")
        # A comment without tokens has a single row with neither position nor token.
        needed = looked_up.where(F.col("term_idx").isNotNull() | F.col("position").isNull() | (F.col("position") == 0))
        grouped = needed.groupBy(*keys, *carry).agg(F.collect_set("term_idx").alias("_ids"))
    else:
        base = comments.select(*keys, *carry, F.lit(None).cast("int").alias("term_idx"))
        hits = comment_hits(comments, pairs, keys, carry).select(*keys, *carry, "term_idx")
        grouped = base.unionByName(hits).groupBy(*keys, *carry).agg(F.collect_set("term_idx").alias("_ids"))
    return grouped.select(*keys, *carry, F.coalesce(F.array_sort("_ids"), empty_int_array()).alias("term_ids"))
