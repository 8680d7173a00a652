"""Toxicity scores from how well two zstandard dictionaries compress a text's words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.llm.common import LETTERS, Tokens, in_fold, map_texts, pieces, read, settle

#: Labelled documents that a model is fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 12_000
#: Common beginnings of words that both dictionaries start with, and the bytes that each class then has for its own.
SHARED_WORDS, OWN_BYTES = 1_000, 4_000
#: Letters of the word beginnings that are counted; a space closes a word, so short words count whole.
BEGINNINGS = range(4, 10)
#: Log-likelihood ratio from which a beginning belongs to one class's dictionary.
SIGNIFICANT = 25.0
#: Savings in bytes are counted up to this many either way; how much each says is learned.
MOST_SAVED = 12
#: Each byte is compressed as itself and a second one that it determines: matches then save
#: enough to show in whole bytes.
SECOND = (np.arange(256) * 167 + 13).astype(np.uint8)


def _widened(text: bytes) -> bytes:
    letters = np.frombuffer(text, np.uint8)
    return np.column_stack([letters, SECOND[letters]]).tobytes()


def beginning_counts(rows: DataFrame) -> DataFrame:
    """For each ``beginning`` of a word, how many toxic and ordinary texts hold it; ``rows`` has text and toxic."""
    def work(batch):
        for part in pieces(batch, 0, 2 << 20):
            tokens, toxic = Tokens(part.column(0), LETTERS), part.column(1).to_numpy(zero_copy_only=False) == 1
            closed = pc.binary_join_element_wise(tokens.words, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
            letters = pc.utf8_length(closed).to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(part)), np.diff(tokens.bounds))
            for n in BEGINNINGS:
                coded = pc.utf8_slice_codeunits(closed, 0, n).dictionary_encode()
                counted = ((letters >= n) | (n == BEGINNINGS[0]))[tokens.codes]
                code, own = coded.indices.to_numpy(zero_copy_only=False)[tokens.codes[counted]], max(1, len(coded.dictionary))
                seen = np.unique(text[counted] * own + code)
                held = [np.bincount(seen[toxic[seen // own] == k] % own, minlength=len(coded.dictionary)) for k in (True, False)]
                found = pa.RecordBatch.from_arrays([coded.dictionary.cast(pa.string()), *map(pa.array, held)], ["beginning", "toxic", "ordinary"])
                yield found.filter(pa.array(held[0] + held[1] > 0))

    return map_texts(rows.select("text", "toxic"), "beginning string, toxic long, ordinary long", work) \
        .groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _leaning(n_toxic: int, n_ordinary: int) -> Column:
    """Log-likelihood ratio of a beginning's counts, negative where ordinary texts hold it more often."""
    toxic, ordinary = F.col("toxic"), F.col("ordinary")
    share = (toxic + ordinary) / F.lit(float(n_toxic + n_ordinary))
    part = lambda n, size: F.when(n > 0, n * F.log(n / F.lit(float(size)) / share)).otherwise(0.0)
    return 2 * (part(toxic, n_toxic) + part(ordinary, n_ordinary)) * F.signum(toxic * n_ordinary - ordinary * n_toxic)


def _longest(found: list[str]) -> list[bytes]:
    """The strings in order, without those that an earlier one begins with."""
    held, kept = set(), []
    for text in found:
        if text not in held:
            kept.append(b" " + text.encode())
            held.update(text[:n] for n in range(1, len(text) + 1))
    return kept


@dataclass
class ToxicityModel:
    """Two dictionaries of the same layout, so that text common to both classes costs the same with either."""

    toxic: bytes
    ordinary: bytes
    closing: bytes
    tells: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(cls, counts: list[tuple[str, int, float]]) -> ToxicityModel:
        """Dictionaries from each beginning's number of texts and leaning; the weights are still to be learned."""
        ranked = lambda rows, key: _longest([r[0] for r in sorted(rows, key=lambda r: (key(r), -len(r[0]), r[0]))])
        common = ranked([r for r in counts if r[2] < SIGNIFICANT], lambda r: -r[1])
        shared = b"".join(reversed(common[:SHARED_WORDS])) + b" "
        special = b"".join(reversed(ranked([r for r in counts if r[2] >= SIGNIFICANT], lambda r: -r[2])))[-OWN_BYTES:]
        usual = b"".join(ranked([r for r in counts if r[2] <= -SIGNIFICANT], lambda r: r[2]) + common[SHARED_WORDS:])
        usual = usual[:len(special)].ljust(len(special))
        closing = shared[-200:-160]
        return cls(shared + special + closing, shared + usual + closing, closing, np.zeros(2 * MOST_SAVED + 1), np.zeros(3))

    def _calibrate(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Ridge logistic regression by Newton steps, each halved until it lowers the loss."""
        x, y = np.column_stack([np.ones(len(features)), features]), toxic.astype(float)
        share = (y.sum() + 0.5) / (len(y) + 1)
        loss = lambda w: (np.logaddexp(0, x @ w) - y * (x @ w)).sum() + 0.05 * (w[1:] ** 2).sum()
        w = np.zeros(x.shape[1])
        w[0] = np.log(share / (1 - share))
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * np.r_[0, w[1:]])
            now = loss(w)
            while loss(w + step) > now and np.abs(step).max() > 1e-9:
                step /= 2
            if np.abs(step).max() < 1e-8:
                break
            w += step
        self.weights = w

    def savings(self, words: list[bytes]) -> np.ndarray:
        """Bytes that each word takes less with the toxic dictionary than with the ordinary one.

        A window is one word closed by a common passage, without which
        zstandard would leave so short an input uncompressed.
        """
        settings = zstandard.ZstdCompressionParameters(window_log=17, hash_log=13, chain_log=13, search_log=4, min_match=6,
                                                       target_length=32, strategy=zstandard.STRATEGY_LAZY2, write_content_size=0)
        if not words:
            return np.zeros(0, np.int64)
        wide, closing = memoryview(_widened(b" " + b" ".join(words) + b" ")), _widened(self.closing)
        ends = 2 * np.cumsum([0, *(len(w) + 1 for w in words)])
        windows = [bytes(wide[a:b + 2]) + closing for a, b in zip(ends[:-1], ends[1:])]
        size = []
        for text in (self.ordinary, self.toxic):
            primer = zstandard.ZstdCompressionDict(_widened(text), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packed = zstandard.ZstdCompressor(compression_params=settings, dict_data=primer).multi_compress_to_buffer(windows, threads=1)
            size.append(np.fromiter(map(len, packed), np.int64, len(windows)))
        return size[0] - size[1]

    def savings_counts(self, texts: pa.Array) -> np.ndarray:
        """For each text, how many of its words save each number of bytes."""
        tokens, levels = Tokens(texts, LETTERS), 2 * MOST_SAVED + 1
        saved = np.clip(self.savings(tokens.words.cast(pa.large_binary()).to_pylist()), -MOST_SAVED, MOST_SAVED) + MOST_SAVED
        text = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))
        return np.bincount(text * levels + (saved[tokens.codes] if len(saved) else 0), minlength=len(texts) * levels).reshape(-1, levels)

    def learn(self, counts: np.ndarray, toxic: np.ndarray) -> None:
        """Learn what each saving tells, then turn the sum over a text into a calibrated probability."""
        share = [(counts[toxic == k].sum(0) + 0.5) / (counts[toxic == k].sum() + 0.5 * counts.shape[1]) for k in (True, False)]
        self.tells = np.log(share[0] / share[1])
        self._calibrate(self.evidence(counts), toxic)

    def evidence(self, counts: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip(counts @ self.tells, -20, 20), np.log1p(counts.sum(1))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        x = self.evidence(self.savings_counts(texts))
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, folds: int = 5, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on up to ``sample_rows`` labelled documents outside the held-out fold.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1;
    rows with NULL in either don't count, the greater of repeated labels does).
    Without labelled documents every score is one half.  Texts stay in the
    tasks: the driver sees only frequent or telling word beginnings, and a few
    numbers for each document of the sample.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold("doc_id", folds)) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", F.col("text").alias("text")).where("text is not null")
    chosen = marked.join(texts.select("doc_id").distinct(), "doc_id", "left_semi") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = settle(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.xxhash64("doc_id", "text").alias("at")))
    size = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_ordinary = size.get(1, 0), size.get(0, 0)
    if not n_toxic + n_ordinary:
        return ToxicityModel.from_counts([])
    counts = beginning_counts(rows).select("beginning", (F.col("toxic") + F.col("ordinary")).alias("n"),
                                           _leaning(max(1, n_toxic), max(1, n_ordinary)).alias("leaning")) \
        .where((F.abs("leaning") >= SIGNIFICANT) | (F.col("n") >= 0.01 * (n_toxic + n_ordinary)))
    model = ToxicityModel.from_counts([tuple(r) for r in counts.collect()])

    def work(batch):
        for part in pieces(batch, 0):
            found = pa.array(list(model.savings_counts(part.column(0))), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([found, part.column(1), part.column(2)], ["savings", "toxic", "at"])

    found = map_texts(rows, f"savings array<long>, toxic {rows.schema['toxic'].dataType.simpleString()}, at long", work) \
        .orderBy("at", "toxic").limit(sample_rows).collect()
    model.learn(np.array([r.savings for r in found]), np.array([r.toxic == 1 for r in found]))
    return model


def scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id`` and ``score`` from 0 to 1; NULL and empty texts score by having no words."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def work(batch):
        for part in pieces(batch, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(part.column(1)))], ["id", "score"])

    return map_texts(rows, f"id {rows.schema['id'].dataType.simpleString()}, score double", work)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay as they are."""
    at = docs.columns.index(text_col)

    def work(batch):
        for part in pieces(batch, at):
            yield part.filter(pa.array(model.score(part.column(at)) < threshold))

    return map_texts(docs, docs.schema, work)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out fifth of the labels."""
    docs = read(spark, folder, "documents")
    found = scores(docs, fit(docs, read(spark, folder, "labels")))
    return found.select(F.col("id").alias("doc_id"), in_fold("id", 5).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
