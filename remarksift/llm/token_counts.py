"""Count the tokens of documents under a unigram model over a tokenizer's vocabulary.

A word's best split into pieces depends, up to any character, only on the
characters before it. Distinct words are therefore walked as a trie, in sorted
order, and every shared prefix is scored once; a word's token count is the one
stored where it ends.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarksift.llm import text_batches as tb
from remarksift.session import read_table

SPACE = "▁"
#: Distinct words whose count a task remembers; others are scored again.
MAX_REMEMBERED = 300_000


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary with log-probabilities.

    A vocabulary of merges ranks its pieces but has no probabilities; these follow
    from the ranks by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -math.log(rank + 2.7) for rank, i in enumerate(plain)}


class TokenCounter:
    """Counts tokens word by word; characters without a piece cost one token for each UTF-8 byte."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        #: Every ending of a piece, with the piece's score if it is one itself.
        self.endings = {piece[i:]: pieces.get(piece[i:], -math.inf) for piece in pieces for i in range(len(piece))}
        self.byte = min(pieces.values(), default=0.0) - 1.0
        self.known: dict[str, int] = {}

    def count_words(self, words: set[str]) -> dict[str, int]:
        """Token counts of distinct words, by one walk over their trie."""
        counts, endings = {}, self.endings
        scores, tokens, before = [0.0], [0], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best, count = -math.inf, 0
                if word[end - 1] not in self.pieces:
                    size = len(word[end - 1].encode())
                    best, count = scores[end - 1] + size * self.byte, tokens[end - 1] + size
                for start in range(end - 1, -1, -1):
                    piece = endings.get(word[start:end])
                    if piece is None:
                        break
                    if scores[start] + piece > best:
                        best, count = scores[start] + piece, tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            counts[word] = tokens[-1]
            before = word
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """Token counts of texts; null and empty texts have none. A space belongs to the word after it."""
        split = [(SPACE + text.replace(" ", " " + SPACE)).split(" ") if text else [] for text in texts]
        new = self.count_words(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > MAX_REMEMBERED:
            self.known = {word: self.known[word] for words in split for word in words if word in self.known}
        self.known.update(new)
        return [sum(map(self.known.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``docs`` with ``n_tokens``, in place of an input column of that name; only ``text`` is read."""
    docs = docs.drop("n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            for group in tb.groups(batch):
                yield group.append_column("n_tokens", pa.array(counter.count(group["text"].to_pylist()), pa.int64()))

    return docs.mapInArrow(count, T.StructType([*docs.schema, T.StructField("n_tokens", T.LongType())]))


def document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's number of tokens; the vocabulary defaults to the 32k pieces in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_pieces(model_file)).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens")
