"""Score documents for toxicity with one Kneser-Ney model for each class.

Both models predict a character from the ones before it inside a word. Each
discounts its own counts and backs off to a distribution that the classes share,
so an expression that neither class has seen says nothing, and inflected forms of
a known insult still count. A document's evidence sums how far each word's toxic
log-likelihood exceeds the ordinary one beyond what chance gives, divided by the
square root of its words, as chance sums grow with that. Labelled documents that the
models were not built from turn the evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarksift.llm import text_batches as tb
from remarksift.session import materialize, read_table

#: Characters in an n-gram, the predicted one included.
ORDER = 5
DISCOUNT = 0.9
#: A word's log-likelihood ratio within this distance of 0 is taken for chance.
CHANCE = 2.0
#: Distinct words whose score a task remembers; others are scored each time.
MAX_REMEMBERED = 300_000

_PAD, _END = "\x02", "\x03"
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case."""
    return _WORD.findall((text or "").lower())


def _padded(word: str) -> str:
    return _PAD * (ORDER - 1) + word + _END


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``toxic`` of one document for each distinct labelled text.

    Only ids and hashes are shuffled. A text labelled both ways counts as toxic.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(known, "doc_id")
    return hashed.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))


def _distinct_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``words``, the text's distinct words with spaces between them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in tb.groups(batch):
                words = [" ".join(set(words_of(x.as_py()))) for x in group["text"]]
                yield group.drop_columns(["text"]).append_column("words", pa.array(words, pa.string()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(pack, f"doc_id {kind}, text_hash long, words string")


def count_grams(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """How often each class has each n-gram in all ``labelled`` documents; a word counts once for each document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[int, Counter] = defaultdict(Counter)
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["words"].to_pylist()):
                words[toxic].update(text.split())
        for toxic, counted in words.items():
            grams: Counter = Counter()
            for word, n in counted.items():
                padded = _padded(word)
                for at in range(len(word) + 1):
                    grams[padded[at : at + ORDER]] += n
            yield pa.RecordBatch.from_pydict({"toxic": [toxic] * len(grams), "gram": list(grams), "n": list(grams.values())}, schema)

    schema = pa.schema([("toxic", pa.int32()), ("gram", pa.string()), ("n", pa.int64())])
    joined = _distinct_words(docs).join(labelled.hint("merge"), ["doc_id", "text_hash"]).select("toxic", "words")
    counted = joined.mapInArrow(count, "toxic int, gram string, n long")
    return counted.groupBy("gram").agg(
        *[F.coalesce(F.sum(F.when(F.col("toxic") == c, F.col("n"))), F.lit(0)).alias(name) for c, name in ((1, "toxic"), (0, "ordinary"))]
    )


class ClassModels(dict):
    """The log-likelihood ratio of words under the toxic and the ordinary model, remembered by n-gram."""

    def __init__(self, grams: list[tuple[str, int, int]]) -> None:
        """``grams``: n-gram, count in toxic and in ordinary text."""
        self.counts = {gram: (toxic, ordinary) for gram, toxic, ordinary in grams}
        totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for gram, *counts in grams:
            total = totals[gram[:-1]]
            for k, n in enumerate(counts):
                total[k] += n
                total[k + 2] += n > 0
        self.contexts = {context: tuple(total) for context, total in totals.items()}
        # Shared backoff: in how many different contexts a character follows the shorter context.
        self.lower = []
        shorter = Counter(gram[1:] for gram in self.counts)
        while True:
            followed: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for gram, n in shorter.items():
                followed[gram[:-1]][0] += n
                followed[gram[:-1]][1] += 1
            self.lower.append((dict(shorter), {k: tuple(v) for k, v in followed.items()}))
            if len(next(iter(shorter), "x")) == 1:
                break
            shorter = Counter(gram[1:] for gram in shorter)

    def _shared(self, gram: str) -> float:
        """The chance of the last character after the others, from both classes together."""
        chance = 1e-4
        for counts, followed in reversed(self.lower):
            part = gram[len(gram) - len(next(iter(counts), gram)) :]
            if context := followed.get(part[:-1]):
                total, kinds = context
                chance = (max(counts.get(part, 0) - DISCOUNT, 0) + DISCOUNT * kinds * chance) / total
        return chance

    def __missing__(self, gram: str) -> float:
        """log P(last character | toxic) - log P(last character | ordinary) after the gram's other characters."""
        context = self.contexts.get(gram[:-1])
        if context is None:
            return 0.0
        shared = self._shared(gram[1:])
        logs = []
        for n, of, kinds in zip(self.counts.get(gram, (0, 0)), context[:2], context[2:]):
            logs.append(math.log((max(n - DISCOUNT, 0) + DISCOUNT * kinds * shared) / of if of else shared))
        if len(self) < MAX_REMEMBERED:
            self[gram] = logs[0] - logs[1]
        return logs[0] - logs[1]

    def ratio(self, word: str) -> float:
        """log P(word | toxic) - log P(word | ordinary)."""
        padded = _padded(word)
        return math.fsum(self[padded[at : at + ORDER]] for at in range(len(word) + 1))


class _Evidence(dict):
    """How far the ratios of the words met so far exceed chance."""

    def __init__(self, models: ClassModels) -> None:
        self.models = models

    def __missing__(self, word: str) -> float:
        ratio = self.models.ratio(word)
        value = max(ratio - CHANCE, 0.0)
        if len(self) < MAX_REMEMBERED:
            self[word] = value
        return value

    def of(self, text: str | None) -> float:
        """The evidence for toxicity in a text; 0 without words."""
        words = words_of(text)
        return math.fsum(map(self.__getitem__, words)) / math.sqrt(len(words)) if words else 0.0


def _with_evidence(docs: DataFrame, models, name: str) -> DataFrame:
    """``docs`` with the length-normalised log-likelihood ratio of ``text``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = _Evidence(models.value)
        for batch in batches:
            for group in tb.groups(batch):
                yield group.append_column(name, pa.array([evidence.of(x.as_py()) for x in group["text"]], pa.float64()))

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def fit_logistic(rows: DataFrame) -> tuple[float, float]:
    """Slope and offset that turn ``evidence`` into the chance that ``toxic`` is 1, by Newton's method with a weak prior.

    Every step is one aggregate over all rows.
    """
    scale = rows.agg(F.stddev_pop("evidence")).first()[0] or 1.0
    x = F.col("evidence") / scale
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), x * float(weights[0]) + float(weights[1])))))
        error, spread = chance - F.col("toxic"), chance * (1 - chance)
        sums = rows.agg(*[F.sum(c) for c in (error * x, error, spread * x * x, spread * x, spread)]).first()
        gradient = np.array(sums[:2]) + 1e-3 * weights
        curvature = np.array([[sums[2], sums[3]], [sums[3], sums[4]]]) + 1e-3 * np.eye(2)
        step = np.clip(np.linalg.solve(curvature, gradient), -5, 5)
        weights -= step
        if np.abs(step).max() < 1e-10:
            break
    return float(weights[0] / scale), float(weights[1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, the chance from 0 to 1 that a document is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other labels are left out). Three
    quarters of the distinct labelled texts, chosen by a hash, build the models, with
    every n-gram in them. All others turn evidence into a probability. Without
    examples of both classes every score is 0. A null or empty text gets the score of a text without evidence.
    Input columns named ``toxicity`` are replaced, others are kept.
    """
    docs = docs.drop("toxicity")
    spark = docs.sparkSession
    labelled = materialize(labelled_documents(docs, labels), "labelled_documents")
    calibrating = F.pmod("text_hash", F.lit(4)) == 0
    counts = count_grams(docs, labelled.where(~calibrating)).select("gram", "toxic", "ordinary").toArrow()
    if not counts.num_rows:
        return docs.withColumn("toxicity", F.lit(0.0))
    models = spark.sparkContext.broadcast(ClassModels(list(zip(*(counts[name].to_pylist() for name in counts.column_names)))))
    # The hash alone leaves out most texts before they are read, and only evidence is shuffled.
    others = _with_evidence(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(calibrating), models, "evidence").drop("text")
    rows = materialize(others.join(labelled.where(calibrating), ["doc_id", "text_hash"]).select("evidence", "toxic"), "toxicity_evidence")
    if rows.agg(F.count_distinct("toxic")).first()[0] < 2:
        return docs.withColumn("toxicity", F.lit(0.0))
    slope, offset = fit_logistic(rows)
    return _with_evidence(docs, models, "toxicity").withColumn("toxicity", 1 / (1 + F.exp(-(F.col("toxicity") * slope + offset))))


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document's label is kept from training, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learnt from."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being toxic; a fifth of the labels is held out to measure it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
