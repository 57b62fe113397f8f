"""Scores texts with a log-bilinear neural language model learnt from the corpus.

The network predicts the class of the next word from the classes of the last few words.  Frequent
words are classes of their own; the others are grouped by their ending, so that unknown words have
a class too.  Within a class, words are as likely as they are frequent.  Counts of all words are
exact: those of frequent words are sent to every task, those of rare words are joined.

Noise-contrastive estimation trains the network on every training token: each task improves its own
copy on its part of the corpus, and the copies are averaged a few times per pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.llm.scratch import Scratch
from navspark.llm.totals import array_total, packed
from navspark.llm.words import blocks, find_words, prefix_hash, span_hash

#: Words whose counts every task holds, some 17 bytes each.
BROADCAST_WORDS = 1 << 18
#: Classes: the end of a text, frequent words, frequent endings, and all other words.
OWN_CLASSES = 127
ENDING_CLASSES = 127
CLASSES = 2 + OWN_CLASSES + ENDING_CLASSES
OTHER = CLASSES - 1
END = 0

CONTEXT = 4
WIDTH = 24
NOISE = 40
#: Tokens handled at once; matrix products of this size stay within one thread and its cache.
BATCH = 512
SCORE_BATCH = 64
RATE = 0.1
#: Copies of the network are averaged so many times in a pass over the corpus.
ROUNDS = 3
#: A small corpus is read again until training has seen so many tokens, in at most ``MOST_PASSES``.
LEAST_TOKENS = 2_000_000
MOST_PASSES = 8

_CHUNK = 1 << 17
_ONES = np.ones(CLASSES, np.float32)
_CODED = "key bigint, doc_id bigint, training boolean, n_tokens bigint, n_known bigint, log_counts double, classes binary, rare array<bigint>"


def _endings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The last three bytes of each word, in lower case, as a number."""
    code = np.zeros(len(start), np.int64)
    for back in (3, 2, 1):
        at = end - back
        byte = data[np.maximum(at, 0)].astype(np.int64)
        byte += 32 * ((byte >= 65) & (byte <= 90))
        code = code * 256 + np.where(at >= start, byte, 0)
    return code


def _scan(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, word hashes, endings and word bounds of each block of texts."""
    for block in blocks(texts):
        words = find_words(block)
        hashes = span_hash(prefix_hash(block.data, lower=True), words.start, words.end)
        yield block.first, hashes.view(np.int64), _endings(block.data, words.start, words.end), words.bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        training = batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
        hashes, endings, learnt = [np.zeros(batch.num_rows, np.int64)], [np.zeros(batch.num_rows, np.int64)], [training]
        for first, own, ending, bounds in _scan(batch.column("text")):
            hashes.append(own)
            endings.append(ending)
            learnt.append(np.repeat(training[first : first + len(bounds) - 1], np.diff(bounds)))
        word, at, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(word),
                pa.array(np.concatenate(endings)[at]),
                pa.array(np.bincount(which)),
                pa.array(np.bincount(which, np.concatenate(learnt)).astype(np.int64)),
            ],
            ["word", "ending", "n", "c"],
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Every word's hash, its ending, and how often it occurs in all texts (``n``) and in training
    texts (``c``).  Word 0 is the end of a text."""
    parts = docs.select("training", "text").mapInArrow(_count_words, "word bigint, ending bigint, n bigint, c bigint")
    return parts.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"), F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """Counts of the most frequent words and the classes of all; arrays are sorted by their keys."""

    tokens: int
    types: int
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    endings: np.ndarray
    ending_classes: np.ndarray
    #: Per class, the sum of count + 1 over its words, plus 1 for unknown ones.
    weights: np.ndarray
    #: Per class, how often it occurs in training texts.
    frequency: np.ndarray

    def class_of(self, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.endings, endings), len(self.endings) - 1)
        return np.where(self.endings[at] == endings, self.ending_classes[at], OTHER).astype(np.uint8)


def _frequent_words(counted: DataFrame) -> pd.DataFrame:
    """The most frequent words, as many as fit into ``BROADCAST_WORDS``.

    A histogram of the counts' logarithms tells from which count on.
    """
    step = F.floor(F.log2("n") * 16)
    sizes = counted.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    fitting = np.cumsum([row["count"] for row in sizes]) <= BROADCAST_WORDS
    least = sizes[int(fitting.sum()) - 1].step if fitting.any() else float("inf")
    return counted.where(step >= least).toArrow().to_pandas()


def build_vocabulary(counted: DataFrame) -> Vocabulary:
    """Choose classes by the counts of ``count_words``."""
    top = _frequent_words(counted)
    total = counted.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("tokens"),
        F.count_if(F.col("c") > 0).alias("types"),
        F.coalesce(F.sum(F.when(F.col("word") == END, F.col("c"))), F.lit(0)).alias("ends"),
    ).first()
    own = top[top.word != END].sort_values(["c", "word"], ascending=[False, True]).head(OWN_CLASSES)
    # At most 2^24 endings exist; words with classes of their own don't count.
    grouped = counted.where(~F.col("word").isin([END, *own.word.tolist()])).groupBy("ending").agg(
        F.sum("c").alias("c"), F.count_if(F.col("c") > 0).alias("types")
    )
    usual = grouped.orderBy(F.desc("c"), "ending").limit(ENDING_CLASSES).toPandas()
    whole = grouped.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("c"), F.coalesce(F.sum("types"), F.lit(0)).alias("types")).first()

    weights, frequency = np.ones(CLASSES), np.zeros(CLASSES)
    frequency[END], weights[END] = total.ends, total.ends + 1
    frequency[1 : 1 + len(own)] = own.c
    weights[1 : 1 + len(own)] = own.c + 1
    first = 1 + OWN_CLASSES
    frequency[first : first + len(usual)] = usual.c
    weights[first : first + len(usual)] = usual.c + usual.types + 1
    frequency[OTHER] = whole.c - usual.c.sum()
    weights[OTHER] = frequency[OTHER] + whole.types - usual.types.sum() + 1

    usual["cls"] = np.arange(first, first + len(usual))
    usual = usual.sort_values("ending")
    top = top.sort_values("word")
    made = Vocabulary(
        int(total.tokens),
        int(total.types),
        top.word.to_numpy(np.int64),
        top.c.to_numpy(np.int64),
        np.zeros(len(top), np.uint8),
        np.append(usual.ending.to_numpy(np.int64), 1 << 40),
        np.append(usual.cls.to_numpy(np.int64), OTHER),
        weights,
        frequency,
    )
    made.classes = made.class_of(top.ending.to_numpy(np.int64))
    made.classes[np.searchsorted(made.words, own.word.to_numpy(np.int64))] = np.arange(1, 1 + len(own))
    made.classes[made.words == END] = END
    return made


def _encode(shared):
    """Turn texts into word classes, add up what frequent words contribute, and list rare words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        key = TaskContext.get().partitionId() << 40
        logs = np.log10(vocabulary.counts + 1.0)
        end = vocabulary.frequency[END]
        for batch in batches:
            for first, hashes, endings, bounds in _scan(batch.column("text")):
                size = len(bounds) - 1
                text = np.repeat(np.arange(size), np.diff(bounds))
                at = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
                frequent = vocabulary.words[at] == hashes
                classes = np.where(frequent, vocabulary.classes[at], 0).astype(np.uint8)
                classes[~frequent] = vocabulary.class_of(endings[~frequent])
                known = frequent & (vocabulary.counts[at] > 0)
                rare = np.concatenate([[0], np.cumsum(np.bincount(text[~frequent], minlength=size))]).astype(np.int32)
                data = classes.tobytes()
                rows = pa.array(np.arange(first, first + size))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(key, key + size)),
                        batch.column("doc_id").take(rows),
                        batch.column("training").take(rows),
                        pa.array(np.diff(bounds) + 1),
                        pa.array(np.bincount(text[known], minlength=size) + int(end > 0)),
                        pa.array(np.bincount(text[frequent], logs[at[frequent]], size) + np.log10(end + 1)),
                        pa.array([data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~frequent])),
                    ],
                    [field.split()[0] for field in _CODED.split(", ")],
                )
                key += size

    return encode


@dataclass
class Network:
    """Scores ``next``: the sum over the last words of ``place * seen[word]``, times ``said[next]``, plus ``bias``."""

    seen: np.ndarray
    place: np.ndarray
    said: np.ndarray
    bias: np.ndarray

    @classmethod
    def unpack(cls, values: np.ndarray) -> Network:
        sizes = [CLASSES * WIDTH, CONTEXT * WIDTH, CLASSES * WIDTH, CLASSES]
        parts = np.split(values.astype(np.float32), np.cumsum(sizes)[:-1])
        return cls(*(p.reshape(-1, WIDTH) for p in parts[:3]), parts[3])

    def arrays(self) -> list[np.ndarray]:
        return [self.seen, self.place, self.said, self.bias]

    def pack(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays()]).astype(np.float64)

    def expect(self, context: np.ndarray) -> np.ndarray:
        """What the words of each row of ``context`` lead to, as a vector."""
        return sum(self.seen[context[:, i]] * self.place[i] for i in range(CONTEXT))

    def log_probabilities(self, context: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each following class, normalised over all classes."""
        said = np.ascontiguousarray(self.said.T)
        reach = np.abs(self.said).sum(axis=1).max()
        vectors = self.expect(context)
        # Scores that exponentials can't hold are rare; only then does it pay to look for the greatest.
        large = np.abs(vectors).max(initial=0) * reach + np.abs(self.bias).max() > 80
        found, rows = np.empty(len(following), np.float32), np.arange(SCORE_BATCH)
        for first in range(0, len(following), SCORE_BATCH):
            scores = vectors[first : first + SCORE_BATCH] @ said
            scores += self.bias
            if large:
                scores -= scores.max(axis=1, keepdims=True)
            own = scores[rows[: len(scores)], following[first : first + SCORE_BATCH]]
            found[first : first + SCORE_BATCH] = own - np.log(np.exp(scores, out=scores) @ _ONES)
        return found


def new_network(shares: np.ndarray) -> Network:
    """A network that gives each class its share whatever came before."""
    pick = np.random.default_rng(7)
    seen, said = (pick.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for _ in range(2))
    return Network(seen, np.ones((CONTEXT, WIDTH), np.float32), said * 0, np.log(shares).astype(np.float32))


def _positions(classes: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, context and next class of every token, in chunks; ends of texts surround each text."""
    sizes = np.array([len(v.as_py()) for v in classes], np.int64) + CONTEXT + 1
    joined = np.frombuffer(b"".join(bytes(CONTEXT) + v.as_py() + bytes(1) for v in classes), np.uint8)
    row = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    following = np.ones(len(joined), bool)
    for k in range(CONTEXT):
        following[begin + k] = False
    places = np.flatnonzero(following)
    for first in range(0, len(places), _CHUNK):
        at = places[first : first + _CHUNK]
        yield row[at], np.stack([joined[at - 1 - i] for i in range(CONTEXT)], axis=1), joined[at]


def _added(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per class, the sum of the ``values`` of its rows."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    total = np.zeros((CLASSES, values.shape[1]), np.float32)
    total[ordered[first]] = np.add.reduceat(values[order], first, axis=0)
    return total


def learn(net: Network, spent: Network, context: np.ndarray, following: np.ndarray, shares: np.ndarray, pick: np.random.Generator) -> None:
    """Improve ``net`` on a batch: tell its next classes from noise drawn by ``shares``.

    ``spent`` sums the squared steps of each weight, by which its later steps shrink.
    """
    noise = pick.choice(CLASSES, NOISE, p=shares)
    odds = (np.log(NOISE) + np.log(shares)).astype(np.float32)
    vector = net.expect(context)
    real = (vector * net.said[following]).sum(axis=1) + net.bias[following] - odds[following]
    false = vector @ net.said[noise].T + net.bias[noise] - odds[noise]
    pull = 1 / (1 + np.exp(np.clip(real, -30, 30)))
    push = -1 / (1 + np.exp(np.clip(-false, -30, 30)))
    back = pull[:, None] * net.said[following] + push @ net.said[noise]
    said = _added(following, np.concatenate([pull[:, None] * vector, pull[:, None]], axis=1))
    np.add.at(said, noise, np.concatenate([push.T @ vector, push.sum(axis=0)[:, None]], axis=1))
    place, seen = np.zeros_like(net.place), np.zeros_like(net.seen)
    for i in range(CONTEXT):
        sums = _added(context[:, i], back)
        seen += sums * net.place[i]
        place[i] = (sums * net.seen).sum(axis=0)
    for weights, used, step in zip(net.arrays(), spent.arrays(), (seen, place, said[:, :-1], said[:, -1]), strict=True):
        step = step / len(following)
        used += step * step
        weights += RATE * step / np.sqrt(used + 1e-8)


def _train(start: np.ndarray, shares: np.ndarray, seed: int):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = len(start) // 2
        net, spent = Network.unpack(start[:half]), Network.unpack(start[half:])
        pick = np.random.default_rng([seed, TaskContext.get().partitionId()])
        tokens = 0
        for batch in batches:
            for _, context, following in _positions(batch.column(0)):
                order = pick.permutation(len(following))
                for first in range(0, len(order), BATCH):
                    own = order[first : first + BATCH]
                    learn(net, spent, context[own], following[own], shares, pick)
                tokens += len(order)
        yield packed(np.concatenate([[tokens], tokens * net.pack(), tokens * spent.pack()]))

    return train


def train_network(coded: DataFrame, vocabulary: Vocabulary) -> Network:
    """Train on the texts of ``coded`` that are meant for it, each token once per pass."""
    shares = (vocabulary.frequency + 1) / (vocabulary.frequency + 1).sum()
    net = new_network(shares)
    spent = Network(*(np.zeros_like(a) for a in net.arrays()))
    state = np.concatenate([net.pack(), spent.pack()])
    passes = min(MOST_PASSES, max(1, -(-LEAST_TOKENS // max(1, vocabulary.tokens))))
    for turn in range(passes * ROUNDS):
        part = coded.where(F.col("training") & (F.pmod(F.xxhash64("key"), F.lit(ROUNDS)) == turn % ROUNDS))
        total = array_total(part.select("classes").mapInArrow(_train(state, shares, turn), "packed binary"), 1 + len(state))
        if total[0]:
            state = total[1:] / total[0]
    return Network.unpack(state[: len(state) // 2])


def _judge(net: Network, weights: np.ndarray):
    """Add up, per text, the logarithms of class probability over class weight."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(weights)
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for row, context, following in _positions(batch.column("classes")):
                found = net.log_probabilities(context, following)
                total += np.bincount(row, found / np.log(10) - logs[following], batch.num_rows)
            names = [n for n in batch.schema.names if n != "classes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(total)], [*names, "class_score"])

    return judge


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """One row per row of ``docs``: how likely its text is, as a base-10 logarithm.

    ``training`` marks the rows to learn from; all are scored.  Tokens are a text's words, in
    lower case, and its end.

    * ``doc_id``; ``n_tokens``; ``n_known``: those that training texts have too;
      ``train_tokens``: all tokens of training texts.
    * ``score``: by the network; ``base_score``: by word frequency alone, with one added to each count.

    NULL, empty and wordless texts consist of their end.  Rows that repeat a doc_id are scored each
    by its own text, and a NULL in ``training`` is false.  Without training rows all classes are
    equally likely.  Columns other than doc_id and text matter only to ``training``.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(training, F.lit(False)).alias("training"), F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    )
    with Scratch(spark, "language-model") as scratch:
        counted = scratch.store(count_words(rows), "words")
        vocabulary = build_vocabulary(counted)
        shared = spark.sparkContext.broadcast(vocabulary)
        coded = scratch.store(rows.mapInArrow(_encode(shared), _CODED), "coded")
        net = train_network(coded, vocabulary)
        names = ["key", "doc_id", "n_tokens", "n_known", "log_counts"]
        schema = "key bigint, doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, class_score double"
        judged = coded.select(*names, "classes").mapInArrow(_judge(net, vocabulary.weights), schema)
        rare = (
            coded.select("key", F.explode("rare").alias("word"))
            .join(counted.select("word", "c"), "word")
            .groupBy("key")
            .agg(F.sum(F.log10(F.col("c") + 1.0)).alias("rare_counts"), F.count_if(F.col("c") > 0).alias("rare_known"))
        )
        joined = judged.join(rare, "key", "left").withColumn("_logs", F.col("log_counts") + F.coalesce("rare_counts", F.lit(0.0)))
        scored = joined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (F.col("_logs") - F.col("n_tokens") * F.lit(float(np.log10(vocabulary.tokens + vocabulary.types + 1)))).alias("base_score"),
            (F.col("_logs") + F.col("class_score")).alias("score"),
        )
        return scratch.keep(scored)
