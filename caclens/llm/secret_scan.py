"""Secrets in texts: known formats, and strings that zstandard cannot compress near a telling word."""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.llm.common import map_texts, read

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words after which a string may be a secret.
_SENSITIVE = re.compile(r"passw|pwd|secret|token|api_?key|access_?key|private_?key|credential|bearer|authori[sz]ation|auth", re.A | re.I)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_RUN_START, _RUN_END = re.compile(r"\A[A-Za-z0-9+/_=-]+"), re.compile(r"[A-Za-z0-9+/_=-]+\Z")
#: Characters before a candidate that must hold a sensitive word, and around it that prime the compressor.
NEAR, AROUND = 48, 400
#: Marginal compressed bytes for each character from which a string counts as random.  Of random strings of 16 or
#: more letters and digits 99 % reach it; names joined from common words mostly take 0.5 to 0.65.
NOVELTY = 0.74

#: Common names in code and settings: what is made of them is no secret.
IDENTIFIERS = """
abstract access account action address admin algorithm allow api app application args array async auth author
authorization await background base backend bearer boolean browser bucket buffer build button bytes cache callback
catch certificate channel char check class client close cloud cluster code collection color column command commit
common component config configuration connection const constructor container content context control controller
cookie copy count create credential current data database date debug default delete deploy description dev directory
disable document domain driver dynamic element email enable encode encryption endpoint engine entity env environment
error event example exception execute expire export extends false field file filter final find float folder font
format frame function generate global group handler hash header height hidden hook host html http https identifier
image import index init input instance int integer interface internal item iterator javascript json key label lambda
language layout length level library limit link list listener load local location log login manager map master
message metadata method middleware mock model module monitor name namespace network node null number object offset
option order output package page param parameter parent parse passwd password path pattern payload permission
placeholder plugin policy port position prefix private process production profile project prompt property protected
protocol provider proxy public query queue random read record redirect refresh region register release remote render
replace request require reset resource response result return role root route row runtime schema scope script search
secret section security select self server service session set setting signature size sort source spec staging start
state static status storage store stream string struct style subject submit switch system table tag target template
test text thread time timeout timestamp title token total trace transaction true type undefined unique update upload
url user username utils uuid valid value variable vector verify version view virtual void warning web width window
worker write your-secret-here changeme 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""


@cache
def _name_dictionary(identifiers: str) -> tuple[bytes, str]:
    """A zstandard dictionary trained on names joined from ``identifiers``, and a few of those names as text.

    Training also fits the cost of single characters, so letters common in names stay cheap.
    """
    draw, words, names = random.Random(0), identifiers.split(), []
    for _ in range(2000):
        some = draw.choices(words, k=draw.randint(2, 5))
        capital = [word.capitalize() for word in some]
        names += [draw.choice("_-/.").join(some), "".join(capital), "".join([some[0], *capital[1:]])]
    return zstandard.train_dictionary(8192, [name.encode() for name in names]).as_bytes(), " ".join(names[:25]) + " "


class Novelty:
    """Bytes that a string adds to the compressed text around it, given a dictionary of common names.

    Other long strings are left out of the surroundings: a secret is no less
    random for being repeated or for standing in a list of secrets.
    """

    def __init__(self, identifiers: str = IDENTIFIERS):
        trained, self.names = _name_dictionary(identifiers)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained),
                                                   write_checksum=False, write_content_size=False)

    def __call__(self, text: str, start: int, end: int) -> int:
        own, first, last = text[start:end], max(0, start - AROUND), min(len(text), end + AROUND)
        before, after = text[first:start], text[end:last]
        if first:
            before = _RUN_START.sub("", before)  # what the edge has cut
        if last < len(text):
            after = _RUN_END.sub("", after)
        around = self.names + _CANDIDATE.sub("", before) + _CANDIDATE.sub("", after)
        size = lambda x: len(self.compressor.compress(x.encode("utf-8", "replace")))
        return size(around + (own.lower() if own.isupper() else own)) - size(around)


def places(text: str, strings: Iterable[str]) -> Iterator[tuple[int, int, str]]:
    """(start, end, string) wherever one of ``strings`` stands in ``text``, found in one pass.

    Places of the same string don't overlap.
    """
    search, done = ahocorasick.Automaton(), {}
    for string in strings:
        search.add_word(string, string)
    if len(search):
        search.make_automaton()
        for last, string in search.iter(text):
            if (start := last + 1 - len(string)) >= done.get(string, 0):
                done[string] = last + 1
                yield start, last + 1, string


def find_secrets(text: str, novelty: Novelty) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, marginal bytes) of every secret, by start and kind.

    Assigned values, access keys and long hexadecimal strings always count.
    Any other string of 16 or more characters, letters among them, counts
    when a sensitive word stands just before it and it hardly compresses;
    all its other places in the text then count too.
    """
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    spans = [(start, kind, end, novelty(text, start, end)) for start, kind, end in found]
    starts = sorted(start for start, _, _ in found)
    reach = list(accumulate((end for _, _, end in sorted(found)), max))
    known = lambda start, end: (before := bisect_left(starts, end)) and reach[before - 1] > start
    done, novel = 0, {}
    for word in _SENSITIVE.finditer(text):
        for m in _CANDIDATE.finditer(text, word.end(), word.end() + NEAR + 4096):
            if m.start() > word.end() + NEAR:
                break
            start, end = m.span()
            if end == word.end() + NEAR + 4096:  # goes on beyond what was searched
                end = _CANDIDATE.match(text, start).end()
            if start < done or known(start, end):
                continue
            done = end
            own = text[start:end]
            if own not in novel and re.search("[A-Za-z]", own) and (extra := novelty(text, start, end)) >= NOVELTY * len(own):
                novel[own] = extra
    spans += [(start, 3, end, novel[own]) for start, end, own in places(text, novel) if not known(start, end)]
    return sorted(spans)


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id`` and its ``spans``: kind, start and end in characters (end exclusive), marginal bytes.

    A NULL or empty text has no spans.  Repeated rows each come back.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("bytes", pa.int64())]))

    def work(batch):
        novelty = Novelty()
        found = [[{"kind": KINDS[k], "start": a, "end": b, "bytes": n} for a, k, b, n in find_secrets(t or "", novelty)]
                 for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], ["id", "spans"])

    return map_texts(rows, f"id {rows.schema['id'].dataType.simpleString()}, "
                           "spans array<struct<kind string, start long, end long, bytes long>>", work)


def redact(text: str, novelty: Novelty, mark: str = "[secret]") -> str:
    """``text`` with every secret replaced by ``mark``; overlapping spans are replaced as one."""
    kept, done, covered = [], 0, -1
    for start, _, end, _ in find_secrets(text, novelty):
        if start >= covered:
            kept += [text[done:start], mark]
        covered = done = max(covered, end)
    return "".join([*kept, text[done:]])


def redacted(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with secrets replaced in the texts and the length column brought up to date; all rows stay."""
    at = docs.columns.index(text_col)

    def work(batch):
        novelty = Novelty()
        texts = [None if t is None else redact(t, novelty) for t in batch.column(at).to_pylist()]
        batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
        if length_col in batch.schema.names:
            i = batch.schema.names.index(length_col)
            batch = batch.set_column(i, batch.schema.field(i), pc.utf8_length(batch.column(at)).cast(batch.schema.field(i).type))
        yield batch

    return map_texts(docs, docs.schema, work)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by known format, all spans, and a digest of the known ones."""
    found = secrets(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    known = F.filter("spans", lambda s: s.kind != "novel")
    return found.select(F.col("id").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(text(known), 256).alias("base_sha256"), text("spans").alias("spans"))
