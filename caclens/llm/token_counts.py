"""Token counts of a unigram tokenizer, without building the tokens."""

from __future__ import annotations

import os
import re
from math import log

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.llm.common import map_texts, read

SPACE = "▁"
#: How far below the lowest score an unknown character ranks.
UNKNOWN_PENALTY = 10.0
#: Piece frequencies fall as 1 / (rank + this).
RANK_OFFSET = 100
#: Distinct words whose counts a task remembers.
REMEMBERED = 500_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, without its control and byte pieces.

    A model made by merges scores a piece by its rank (0, -1, -2 and so on)
    and not by its log-probability.  Its pieces are taken to be as frequent
    as their ranks suggest, which keeps counts within about 1 % of the
    model's own on English text.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if all(score == int(score) for _, score in pieces):
        return [(piece, -log(RANK_OFFSET - score)) for piece, score in pieces]
    return pieces


class UnigramCounter:
    """Counts the pieces of the best-scoring segmentation.

    Of two equal paths to a position, the one whose last piece is longer
    stands.  A character that is no piece by itself may also pass as unknown,
    which counts one token for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        # words can be counted one by one unless a piece goes on into the next
        crossing = any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary)
        self.units = re.compile(".+" if crossing else f"{SPACE}+[^{SPACE}]*", re.S).findall
        self.known: dict[str, int] = {}

    def count_unit(self, text: str) -> int:
        best, count = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        matches = self.pieces.iter(text)
        end, piece = next(matches, (len(text), None))
        for at in range(len(text)):
            score = single = None
            while end == at:  # the longest first
                size, own = piece
                if score is None or best[at + 1 - size] + own > score:
                    score, tokens = best[at + 1 - size] + own, count[at + 1 - size] + 1
                single = single or size == 1
                end, piece = next(matches, (len(text), None))
            if not single and (score is None or best[at] + self.unknown > score):
                score, tokens = best[at] + self.unknown, count[at] + len(text[at].encode("utf-8", "replace"))
            best[at + 1], count[at + 1] = score, tokens
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a text, which gets a space in front if it isn't empty."""
        total, known = 0, self.known
        for unit in self.units(SPACE + text.replace(" ", SPACE)) if text else ():
            if (n := known.get(unit)) is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = self.count_unit(unit)
                if len(unit) < 100:
                    known[unit] = n
            total += n
        return total


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each row's ``id`` and ``n_tokens``; NULL and empty texts have none."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        counter = UnigramCounter(vocabulary)
        for batch in batches:
            counts = [counter.count(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token counts of all documents; ``model`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(read(spark, folder, "documents"), vocabulary).withColumnRenamed("id", "doc_id")
