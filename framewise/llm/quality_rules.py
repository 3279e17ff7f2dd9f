"""Keep or reject documents by a decision list learned from labelled text statistics.

The statistics and the rules are Spark SQL expressions. The list itself is learned on Spark's driver from
the statistics of a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\u000b\f\r"
SPACES = "[ \\x09-\\x0D]+"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
_POSITION_BITS = 31  # as many as the longest array has places


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per document: ``row``, all its columns as a struct, and the counts named in STATISTICS.

    A word is a run of characters other than space and the controls 0x09 to 0x0D. ``word_chars`` counts
    the characters in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word
    that equal an earlier line, ``n_repeat_words`` the words in runs of three words that the text holds
    twice or more, ``n_upper`` the letters A-Z and ``n_marks`` ASCII punctuation. A null text counts as empty.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    rows = rows.select("row", text.alias("text"), F.btrim(text, F.lit(SPACE)).alias("inner"))
    rows = rows.select("row", "text", F.when(F.col("inner") == "", F.array().cast("array<string>"))
                       .otherwise(F.split("inner", SPACES)).alias("words"))
    rows = rows.select("row", "text", "words", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("lines"),
                       F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("hashes"))
    # A run of three words is known by its hash; the last two hashes stand for fewer words.
    rows = rows.select("row", "text", "words", "lines", F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))).alias("runs"))
    low = (1 << _POSITION_BITS) - 1
    ordered = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform(
        "runs", lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long").bitwiseAND(F.lit(low))))))
    rows = rows.select("row", "text", "words", "lines", "runs", ordered.alias("ordered"))
    # Sorting numbers is fast but keeps only part of each hash, so the runs that agree in it are sorted again by their whole hashes.
    def repeated(column: str, key: Callable[[Column], Column]) -> Column:
        same = lambda x, i: F.coalesce(key(x) == key(F.get(column, i)), F.lit(False))
        return F.filter(column, lambda x, i: same(x, i + 1) | same(x, i - 1))

    place = lambda x: x.bitwiseAND(F.lit(low))
    alike = F.transform(repeated("ordered", lambda x: F.shiftright(x, _POSITION_BITS)),
                        lambda x: F.struct(F.get("runs", place(x).cast("int")).alias("hash"), place(x).alias("place")))
    rows = rows.select("row", "text", "words", "lines", F.sort_array(alike).alias("alike"))
    rows = rows.select("row", "text", "words", "lines", F.sort_array(F.transform(repeated("alike", lambda x: x["hash"]), lambda x: x["place"])).alias("starts"))
    new_words = F.transform("starts", lambda p, i: F.coalesce(F.least(F.get("starts", i + 1) - p, F.lit(3)), F.lit(3)))
    count = lambda pattern: (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))).cast("long")
    rows = rows.select(
        "row", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count("[#*$%&|<>]+").alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(new_words, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        count("[A-Z]+").alias("n_upper"), count("[!-/:-@\\[-`{-~]+").alias("n_marks"))
    # A filter on the statistics must not move below this point, where it would work them out again.
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def _shares() -> dict[str, Column]:
    """What rules test: counts, and shares that do not depend on a text's length."""
    c, words, chars = F.col, F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {"n_words": c("n_words").cast("double"), "word_length": c("word_chars") / words, "symbols_per_word": c("n_symbols") / words,
            "marks_per_word": c("n_marks") / words, "upper_share": c("n_upper") / chars, "repeat_share": c("n_repeat_words") / words,
            "dup_lines_per_word": c("n_dup_lines") / words}


def base_failed() -> Column:
    """Documents that are too short, or of which more than half repeats."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Reject when every (name, is_above, threshold) holds."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([values[n] > t if above else values[n] <= t for n, above, t in self.tests])

    def column(self) -> Column:
        shares, out = _shares(), F.lit(True)
        for name, above, threshold in self.tests:
            out = out & (shares[name] > threshold if above else shares[name] <= threshold)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{n} {'>' if above else '<='} {t:.4g}" for n, above, t in self.tests)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most_tests: int) -> Rule | None:
    """Add the test with most information gain until no good document is covered."""
    tests: list[tuple[str, bool, float]] = []
    inside = np.ones(len(bad), bool)
    while len(tests) < most_tests and (~bad[inside]).any():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, choice = 0.0, None
        for name, v in values.items():
            for t in np.unique(np.quantile(v[inside], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    cover = inside & (v > t if above else v <= t)
                    p1 = (cover & bad).sum()
                    n1 = cover.sum() - p1
                    if p1 and (gain := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > best:
                        best, choice = gain, (name, above, float(t))
        if choice is None:
            break
        name, above, t = choice
        v = values[name][inside]  # the threshold moves to the middle of the gap that it falls in
        choice = (name, above, float((v[v <= t].max() + v[v > t].min()) / 2)) if (v > t).any() and (v <= t).any() else choice
        tests.append(choice)
        inside &= Rule((choice,)).covers(values)
    return Rule(tuple(tests)) if tests else None


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_tests: int = 4,
                least_precision: float = 0.97) -> list[Rule]:
    """An ordered list of rules by sequential covering.

    Two thirds of the rows grow a rule, the others prune it to the leading tests that separate best. A rule
    is taken if it is right on ``least_precision`` of the rows that it covers there; what it covers is then set aside.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    prune = np.arange(len(bad)) % 3 == 2
    pick = lambda rows: ({k: v[rows] for k, v in values.items()}, bad[rows])
    while len(rules) < most_rules and (left & ~prune & bad).any():
        rule = _grow(*pick(left & ~prune), most_tests)
        if rule is None:
            break
        kept, labels = pick(left & prune)
        worth = []
        for n in range(1, len(rule.tests) + 1):
            cover = Rule(rule.tests[:n]).covers(kept)
            hits = (labels & cover).sum()
            worth.append(((2 * hits - cover.sum()) / max(cover.sum(), 1), hits, -n))
        best = max(range(len(worth)), key=worth.__getitem__)
        rule = Rule(rule.tests[: best + 1])
        cover = rule.covers(kept)
        if not cover.any() or (labels & cover).sum() < least_precision * cover.sum():
            break
        rules.append(rule)
        left &= ~rule.covers(values)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = 12_000, id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Learn which documents to reject from ``labels`` (``doc_id, quality``; quality 0 is bad).

    Uses at most ``most_labelled`` labelled documents, chosen by a hash of their id; rows without a label are
    left out. Without labels, or with one kind only, there are no rules.
    """
    known = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("labelled_id"), "quality")
    known = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "quality").limit(most_labelled)
    texts = docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text")).join(F.broadcast(known), "labelled_id")
    stats = with_statistics(texts).where(~base_failed())
    names = list(_shares())
    rows = stats.select(F.col("row.labelled_id"), F.col("row.quality"), *[v.alias(k) for k, v in _shares().items()]).collect()
    rows.sort(key=lambda r: tuple(r))
    table = np.array([[r[n] for n in names] for r in rows], float).reshape(len(rows), len(names))
    order = np.random.default_rng(7).permutation(len(rows))
    bad = np.array([r["quality"] == 0 for r in rows], bool)[order]
    return learn_rules({n: table[order, i] for i, n in enumerate(names)}, bad)


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``with_statistics`` plus ``base_failed``, ``rule`` (number of the first rule that rejects, or null) and ``kept``.

    Every row is judged, repeated ones each for itself; null and empty texts fail the base test. An empty
    table gives no rows.
    """
    rule = F.lit(None).cast("int")
    for i, r in reversed(list(enumerate(rules))):
        rule = F.when(r.column(), F.lit(i)).otherwise(rule)
    out = with_statistics(docs, text_col)
    return out.withColumns({"base_failed": base_failed(), "rule": rule, "kept": ~base_failed() & rule.isNull()})


def keep_good(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no test rejects, with their columns unchanged."""
    return judge(docs, rules, text_col).where("kept").select("row.*")
