"""Find credentials in text: by known patterns, and by the formats learnt from them.

Passwords and tokens in assignments, access keys and long hexadecimal numbers
are found by patterns. From labelled examples, made up or from a corpus, an
automaton is inferred for each kind; one for ordinary strings is inferred from
host names, paths and the like, never from the texts, where unknown credentials
may be most of the long strings. Every other long string with letters and digits
is then scored: it is a credential if it fits one of
the credential formats as well as nearly all of the examples do, and better
than it fits ordinary strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.automata import FormatAutomaton
from tidemark.llm.batches import add_columns
from tidemark.llm.ordinary_strings import made_up_credentials, ordinary_strings

#: Kinds of credentials in the order in which spans of one start are listed.
KINDS = ["assign", "access", "hex", "format"]
NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGNMENT = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_NUMBER = re.compile(r"[0-9a-f]{24,}")
#: Strings that may be credentials; all access keys and hexadecimal numbers lie inside such strings.
LONG_STRING = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))
Span = tuple[int, int, int]


def known_credentials(text: str) -> tuple[list[Span], list[tuple[str, str]], list[tuple[int, str]]]:
    """Spans (start, number of the kind, end) by pattern, their values, and all other long strings with their starts."""
    spans, values, others = [], [], []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        for m in ASSIGNMENT.finditer(text):
            if len(m[2]) >= 6:
                spans.append((m.start(), 0, m.end()))
                values.append((KINDS[0], m[2]))
    assigned = list(spans)
    for run in LONG_STRING.finditer(text):
        found = [(1, m) for m in ACCESS_KEY.finditer(run[0])] + [(2, m) for m in HEX_NUMBER.finditer(run[0])]
        for kind, m in found:
            spans.append((run.start() + m.start(), kind, run.start() + m.end()))
            values.append((KINDS[kind], m[0]))
        if not found and _DIGIT.search(run[0]) and _LETTER.search(run[0]) and not any(
                s < run.end() and run.start() < e for s, _, e in assigned):
            others.append((run.start(), run[0]))
    return spans, values, others


@dataclass
class CredentialFormats:
    """Automata of the credential kinds, the bits that nearly all examples of each stay below, and ordinary strings."""

    kinds: list[tuple[FormatAutomaton, float]]
    ordinary: FormatAutomaton | None

    @classmethod
    def learn(cls, examples: dict[str, list[str]]) -> CredentialFormats:
        """From strings by kind; ``ordinary`` ones are no credentials. Kinds of fewer than 20 examples are left out."""
        kinds = []
        for kind, strings in sorted(examples.items()):
            if kind != "ordinary" and len(strings) >= 20:
                # The limit comes from examples that the automaton has not seen.
                automaton = FormatAutomaton(strings[1::2])
                kinds.append((automaton, float(np.quantile([automaton.bits(s) for s in strings[::2]], 0.99))))
        ordinary = examples.get("ordinary") or []
        return cls(kinds, FormatAutomaton(ordinary) if ordinary else None)

    def fits(self, text: str) -> bool:
        bits = min((b for a, most in self.kinds if (b := a.bits(text)) <= most), default=None)
        return bits is not None and (self.ordinary is None or bits < self.ordinary.bits(text))


def known_formats() -> CredentialFormats:
    """Learnt from made-up credentials of every kind, so a text has the same credentials whatever other texts there are."""
    return CredentialFormats.learn(made_up_credentials() | {"ordinary": ordinary_strings()})


def learn_formats(df: DataFrame, text: str = "text", most_examples: int = 500) -> CredentialFormats:
    """Learn the formats of a corpus from the different credentials in all its texts, and from ordinary strings.

    Kinds with few examples are also learnt from made-up ones. At most ``most_examples`` strings of each kind are used: those with the
    lowest hashes, so every run takes the same.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for value in batch.column(0).to_pylist():
                rows.update(known_credentials(value or "")[1])
            kinds, strings = zip(*sorted(rows)) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(strings, pa.string())], ["kind", "value"])

    labelled = df.select(text).mapInArrow(label, "kind string, value string").distinct()
    lowest = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    chosen = labelled.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= most_examples)
    examples = {"ordinary": ordinary_strings()}
    for row in sorted(chosen.collect(), key=lambda r: (r["kind"], r["place"])):
        examples.setdefault(row["kind"], []).append(row["value"])
    for kind, strings in made_up_credentials().items():
        own = examples.setdefault(kind, [])
        own += strings[:max(most_examples // 2 - len(own), 0)]
    return CredentialFormats.learn(examples)


def _find(texts: pa.Array, formats: CredentialFormats) -> list[pa.Array]:
    out = []
    for text in texts.to_pylist():
        spans, _, others = known_credentials(text or "")
        spans += [(start, 3, start + len(s)) for start, s in others if formats.fits(s)]
        out.append([{"kind": KINDS[k], "start": start, "end": end} for start, k, end in sorted(spans)])
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return [pa.array(out, pa.list_(kind))]


def find_credentials(df: DataFrame, formats: CredentialFormats, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``spans``: kind, start and end (exclusive, in characters) of each credential.

    Spans come by start, then in the order of ``KINDS``; spans of different
    kinds may overlap. A null or empty text has none.
    """
    return add_columns(df, text, lambda t: _find(t, formats), [T.StructField("spans", SPANS)], drop)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each known kind, and all spans with those found by format."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_credentials(documents, known_formats(), drop=("text",))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
