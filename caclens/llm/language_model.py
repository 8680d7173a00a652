"""Log-probabilities of whole texts under a recurrent language model, beside a unigram baseline."""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.llm.common import Tokens, in_fold, map_texts, pieces, read, settle
from caclens.llm.recurrent import CLASSES, MEMBERS, GatedModel

#: The end of a text, as a word; no real word holds a line break.
END = "\n"
#: Words that a task trains on between two averages of all tasks' models, and the most such rounds.
TASK_WORDS, ROUNDS = 1 << 20, 3
#: Most frequent words whose counts the tasks hold; the counts of all others are joined.
FREQUENT = 200_000
#: Groups of words that the model does not know one by one, by their first two characters.
GROUPS = 64
SMOOTHING = 0.1
#: Bytes of text that a task works on at a time.
PIECE = 2 << 20


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts (one column), with a count of texts under the end word."""
    def work(batch):
        for piece in pieces(batch, 0, PIECE):
            tokens = Tokens(piece.column(0))
            n = np.bincount(tokens.codes, minlength=len(tokens.words)).astype(np.int64)
            words = pa.concat_arrays([tokens.words, pa.array([END], pa.large_string())]).cast(pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(np.append(n, piece.num_rows))], ["word", "n"])

    return map_texts(texts, "word string, n long", work).groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> dict[str, int]:
    """The words above a count that no more than ``most`` words reach."""
    step = F.floor(F.log2("n") * 8).cast("int")
    sizes = {r.step: r.words for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect()}
    total, least = 0, None
    for at in sorted(sizes, reverse=True):
        total += sizes[at]
        if total > most:
            break
        least = at
    found = counts.where(step >= least).toArrow() if least is not None else None
    return dict(zip(found["word"].to_pylist(), found["n"].to_pylist())) if found else {}


@dataclass
class TextScorer:
    """The recurrent model's symbols: frequent words by themselves, all others by group."""

    counts: dict[str, int]
    symbols: dict[str, int]
    log_groups: np.ndarray

    @classmethod
    def fit(cls, counts: dict[str, int], groups: dict[int, tuple[int, int]], ends: int) -> tuple[TextScorer, GatedModel]:
        """The symbols and an untrained model of them.

        ``groups`` has the summed count and the number of all words by group, ``ends`` the number of texts.
        """
        order = sorted((w for w in counts if w != END), key=lambda w: (-counts[w], w))
        known = [END, *order[:CLASSES * MEMBERS - GROUPS - 1]]
        totals = np.array([groups.get(g, (0, 0)) for g in range(GROUPS)], float)
        for word in known[1:]:
            totals[group_of(word)] -= counts[word], 1
        mass = np.append([ends, *(counts[w] for w in known[1:])], np.zeros(CLASSES * MEMBERS - len(known)))
        mass[-GROUPS:] = totals[:, 0]
        return cls(counts, {w: i for i, w in enumerate(known)}, np.log10(totals[:, 0] + SMOOTHING * (totals[:, 1] + 1))), GatedModel(mass)

    def encode(self, tokens: Tokens) -> tuple[list[np.ndarray], np.ndarray]:
        """Each text's symbols with the end, and each distinct word's group or -1."""
        words = tokens.words.to_pylist()
        first = CLASSES * MEMBERS - GROUPS
        codes = np.array([self.symbols[w] if w in self.symbols else first + group_of(w) for w in words], np.int32)
        own = codes[tokens.codes] if len(words) else np.zeros(0, np.int32)
        texts = [np.append(own[a:b], np.int32(0)) for a, b in zip(tokens.bounds, tokens.bounds[1:])]
        return texts, np.where(codes >= first, codes - first, -1)


def group_of(word: str) -> int:
    return crc32(word[:2].encode()) % GROUPS


def train(model: GatedModel, texts: DataFrame, scorer: Broadcast, words: int) -> GatedModel:
    """Train ``model`` in the tasks on all ``texts`` (one column) of about ``words`` words.

    Texts of the same symbols are trained on once, with the weight of all
    their copies.  In each round every task goes on from the common model with
    its share of texts not seen before; the mean of their weights, by words,
    is the next common model.
    """
    def encode(batch):
        for piece in pieces(batch, 0, PIECE):
            found, _ = scorer.value.encode(Tokens(piece.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([t.astype(np.int16).tobytes() for t in found], pa.binary())], ["symbols"])

    rounds = int(np.clip(words // TASK_WORDS, 1, ROUNDS))
    distinct = settle(map_texts(texts, "symbols binary", encode).groupBy("symbols").agg(F.count("*").alias("copies"))
                      .withColumn("turn", F.pmod(F.xxhash64(F.lit(rounds), "symbols"), F.lit(rounds))))
    # few texts in a task make a poor model, and so does an order in which like texts follow each other
    distinct = distinct.coalesce(-(-words // (TASK_WORDS * rounds))).sortWithinPartitions(F.xxhash64("symbols"), "symbols")
    for turn in range(rounds):
        common = texts.sparkSession.sparkContext.broadcast(model)

        def work(batches, turn=turn, common=common):
            own, seen, part, size = deepcopy(common.value), 0.0, [], 0  # the common model serves other tasks too

            def learn():
                own.train([np.frombuffer(s, np.int16).astype(np.int32) for s, _ in part], np.array([n for _, n in part], float), turn, rounds)

            for b in batches:
                for symbols, n in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                    part.append((symbols, n))
                    size += len(symbols) // 2
                    seen += len(symbols) // 2 * n
                    if size >= 2 * TASK_WORDS:
                        learn()
                        part, size = [], 0
            if part:
                learn()
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([np.append(own.flat() * seen, seen).tobytes()], pa.binary())], ["sums"])

        sums = distinct.where(F.col("turn") == turn).select("symbols", "copies").mapInArrow(work, "sums binary") \
            .rdd.map(lambda r: np.frombuffer(r.sums)).treeAggregate(0.0, np.add, np.add)
        if np.ndim(sums):
            model = model.load(sums[:-1] / sums[-1])
    return model


def text_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> DataFrame:
    """Score whole texts with models that never saw the held-out fold.

    Returns ``id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (unigram) and ``score``, both as log10 of the text's probability.  The
    model gives each frequent word a probability of its own; a rarer one has
    its group's, shared out by smoothed counts.  NULL and empty texts are an
    end alone; repeated rows each come back; with nothing to train on, the
    score is the baseline's.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), in_fold(id_col, folds).alias("held_out"))
    training = rows.where("not held_out").select("text")
    counts = settle(word_counts(training))
    group = F.pmod(F.crc32(F.substring("word", 1, 2)), F.lit(GROUPS)).cast("int")
    per_group = counts.withColumn("g", F.when(F.col("word") != END, group).otherwise(-1)) \
        .groupBy("g").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    groups = {r.g: (r.n, r.words) for r in per_group}
    total, distinct = (sum(x) for x in zip(*groups.values())) if groups else (0, 0)
    ends = groups.pop(-1, (0, 0))[0]
    frequent = frequent_words(counts)
    if ends:
        scorer, model = TextScorer.fit(frequent, groups, ends)
        scorer = spark.sparkContext.broadcast(scorer)
        trained = spark.sparkContext.broadcast(train(model, training, scorer, total))
    space = np.log10(total + SMOOTHING * (distinct + 1))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "held_out", "n_tokens", "n_known", "base", "model", "rest"]

    def work(batch):
        for piece in pieces(batch, 1):  # larger pieces: more texts run side by side with a long one
            yield score(piece)

    def score(batch):
        tokens = Tokens(batch.column(1))
        known = scorer.value.counts if ends else {}
        sizes = np.diff(tokens.bounds)
        per_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[tokens.codes])])[tokens.bounds]) if len(x) else np.zeros(len(sizes))
        words = tokens.words.to_pylist()
        seen = np.array([known.get(w, 0) for w in words], float)
        logs = np.where(seen > 0, np.log10(seen + SMOOTHING), 0.0)
        base = per_text(logs) + np.log10(ends + SMOOTHING) - (sizes + 1) * space
        model = base
        if ends:
            texts, group = scorer.value.encode(tokens)
            own = np.where(group >= 0, logs - scorer.value.log_groups[group], 0.0) if len(words) else logs
            model = trained.value.score(texts) / np.log(10) + per_text(own)
        rare = (seen == 0)[tokens.codes] if len(words) else np.zeros(0, bool)
        offsets = np.concatenate([[0], np.cumsum(rare)])[tokens.bounds].astype(np.int32)
        rest = pa.ListArray.from_arrays(pa.array(offsets), tokens.words.take(pa.array(tokens.codes[rare])).cast(pa.string()))
        found = per_text((seen > 0).astype(float)).round().astype(np.int64) + (ends > 0)
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes.astype(np.int64) + 1), pa.array(found),
                                           pa.array(base), pa.array(model), rest], names)

    scored = map_texts(rows, f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, model double, rest array<string>", work)
    scored = settle(scored.withColumn("row", F.monotonically_increasing_id()))
    n = F.coalesce("n", F.lit(0))
    rest = scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left") \
        .groupBy("row").agg(F.sum(F.log10(n + SMOOTHING)).alias("logs"), F.count_if(n > 0).alias("found"))
    logs, found = F.coalesce("logs", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return scored.drop("rest").join(rest, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + found).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("model") + logs).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents."""
    return text_scores(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
