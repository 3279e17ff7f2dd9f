"""Find credentials in texts: fixed patterns, and strings that pass a battery of randomness tests.

A token that looks like hexadecimal, base32, base64 or digits with letters of one case is tested for uniform use of its alphabet (chi-squared), for
runs above and below the middle of the alphabet, and for correlation of neighbours. Random tokens have evenly spread
p-values at every length, other tokens crowd near zero; the counts over the whole corpus therefore tell, for each class
of lengths, from which p-value on nearly all tokens are random. Only those are reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # the same matches as whole runs of 32 or more
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
LENGTHS = (24, 32, 48, 64)  # upper ends of the classes of token lengths
BINS = 40
ALPHABETS = {
    "hex": ("0123456789abcdef", r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]+"),
    "upper hex": ("0123456789ABCDEF", r"(?=.*[0-9])(?=.*[A-F])[0-9A-F]+"),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+"),
    "lower": ("0123456789abcdefghijklmnopqrstuvwxyz", r"(?=.*[0-9])(?=.*[a-z])[0-9a-z]+"),
    "upper": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+"),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
               r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+"),
}
_CODES = [(re.compile(shape), {c: i for i, c in enumerate(letters)} | ({"-": 62, "_": 63} if name == "base64" else {}), len(letters))
          for name, (letters, shape) in ALPHABETS.items()]


def _chi2_tail(x: float, freedom: int) -> float:
    """Upper tail of the chi-squared distribution (Wilson and Hilferty's cube-root approximation)."""
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((max(x, 0) / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def randomness(token: str) -> float | None:
    """Combined p-value of the three tests under "the token is random"; None if it has no known encoding."""
    token = token.rstrip("=")
    for shape, codes, size in _CODES:
        if shape.fullmatch(token):
            break
    else:
        return None
    x = np.array([codes[c] for c in token])
    n, cells = len(x), min(16, max(4, len(x) // 5))
    edges = np.bincount(np.arange(size) * cells // size, minlength=cells) * (n / size)
    uniform = _chi2_tail(float(((np.bincount(x * cells // size, minlength=cells) - edges) ** 2 / edges).sum()), cells - 1)
    high = x >= size / 2
    a = int(high.sum())
    b = n - a
    mean = 1 + 2 * a * b / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-12))
    runs = math.erfc(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread / math.sqrt(2)) if a and b else 0.0
    y = x - x.mean()
    serial = math.erfc(abs(float((y[1:] * y[:-1]).sum()) / max(float((y * y).sum()), 1e-12) + 1 / n) * math.sqrt(n / 2))
    return _chi2_tail(-2 * sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial)), 6)


def _tokens(text: str) -> list[tuple[int, int, int, float]]:
    """Start, end, class of length and p-value of every token with a known encoding."""
    out = []
    for m in TOKEN.finditer(text):
        p = randomness(m[0])
        if p is not None:
            out.append((m.start(), m.end(), bisect_right(LENGTHS, m.end() - m.start()), p))
    return out


def spans(text: str, least: list[float]) -> list[tuple[int, int, str, int]]:
    """Start, end, kind and start of the secret value, by start and kind."""
    found = []
    low = text.lower()
    if any(w in low for w in WORDS):
        found += [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text)]
    known = [(s, e) for s, e, _, _ in found]
    found += [(s, e, "random", s) for s, e, length, p in _tokens(text)
              if p > least[length] and not any(s < b and a < e for a, b in known)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def thresholds(docs: DataFrame, text_col: str = "text", false_share: float = 0.05, least_tokens: int = 50) -> list[float]:
    """For each class of lengths, the p-value above which at most ``false_share`` of all tokens are not random.

    Twice the tokens above one half estimate the random ones. A class with fewer than ``least_tokens`` tokens uses
    the counts of all lengths; with too few of those the threshold is ``false_share``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update((length, min(int(p * BINS), BINS - 1)) for _, _, length, p in _tokens(text.as_py() or ""))
        yield pa.RecordBatch.from_pydict({"length": pa.array([k[0] for k in seen], pa.int32()), "bin": pa.array([k[1] for k in seen], pa.int32()),
                                          "n": pa.array(list(seen.values()), pa.int64())})

    counts = np.zeros((len(LENGTHS) + 1, BINS))
    for r in docs.select(text_col).mapInArrow(count, "length int, bin int, n long").groupBy("length", "bin").agg(F.sum("n").alias("n")).collect():
        counts[r["length"], r["bin"]] = r["n"]
    out = []
    for row in counts:
        row = row if row.sum() >= least_tokens else counts.sum(axis=0)
        above = np.cumsum(row[::-1])[::-1]
        random = 2 * above[BINS // 2] * (1 - np.arange(BINS) / BINS)
        right = np.flatnonzero(above - random <= false_share * above)
        out.append(max(float(right[0]) / BINS, false_share) if row.sum() >= least_tokens else false_share)
    return out


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``kind, start, end`` by start, for every row of ``docs``.

    Places count characters; the end is exclusive. Patterns are always reported, random tokens only where no pattern
    matches. Null and empty texts have no spans; repeated rows give repeated results; an empty table gives none.
    """
    least = thresholds(docs, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for s, e, k, _ in spans(t.as_py() or "", least)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], ["doc_id", "spans"])

    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret value replaced by ``mark``; all rows and other columns stay as they are."""
    least = thresholds(docs, text_col)
    at = docs.columns.index(text_col)

    def clean(text: str | None) -> str | None:
        out, done = [], 0
        for start, end in sorted((v, e) for _, e, _, v in spans(text or "", least)):
            if end > done:
                out += [text[done:start], mark] if start >= done else []
                done = end
        return "".join(out) + text[done:] if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([clean(t.as_py()) for t in columns[at]], columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
