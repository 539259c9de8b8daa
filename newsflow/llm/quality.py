"""Quality rules kept as a ledger of failure bits, from which any policy can be read.

Every rule is evaluated once per document.  The ledger stores what was measured and one
bit per failed rule; a policy is a named, versioned set of rules, so changing a policy or
asking what a rule costs needs no second look at the texts.

All work stays in SQL expressions within a row, so a long document or a frequent source
moves no data; only :func:`ablation` groups, and its groups are the distinct bit patterns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8

#: Rules by name, in the order of their bits; append only, so that stored ledgers stay readable.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "many_symbols": lambda: 5 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 5 * F.col("n_lines"),
    "long_words": lambda: F.col("word_chars") > 40 * F.col("n_words"),
}

#: Rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "long_words"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _joined(hashes: str, step: int) -> Column:
    """Hashes of windows twice as long: each hash with the one ``step`` places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the window hashes in text order."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), p - F.get(places, k - 1))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def twice(windows: Column) -> Column:
        same = F.filter(windows, lambda w, k: w.h.eqNullSafe(F.get(windows, k - 1).h) | w.h.eqNullSafe(F.get(windows, k + 1).h))
        return _let(F.sort_array(F.transform(same, lambda w: w.i)), covered)

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ordered, twice))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the measurements that the rules read, as bigint.

    Words are runs without ASCII white space.  ``word_chars`` counts the code points in
    words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines with a word,
    ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the words in
    eight-word windows found twice or more.  A null text has no words.  A column of
    ``docs`` named as a measurement is replaced by it.
    """
    keep = [c for c in docs.columns if c != text and c not in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(
        *(F.col(f"`{c}`") for c in keep),
        F.array_remove(F.split(t, r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        (F.length(t) - F.length(F.regexp_replace(t, r"[#*$%&|<>]", ""))).alias("n_symbols"),
    )
    hashed = split.select(
        *(F.col(f"`{c}`") for c in keep), "n_symbols",
        F.size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    pairs = hashed.withColumn("_hashes", _joined("_hashes", 1))
    fours = pairs.withColumn("_hashes", _joined("_hashes", 2))
    eights = fours.withColumn("_hashes", _joined("_hashes", 4))
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
    windows = eights.withColumn("_windows", F.slice("_hashes", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0))))
    return windows.select(
        *(F.col(f"`{c}`") for c in keep), *(F.col(n).cast("bigint").alias(n) for n in names),
        _repeated_words(F.col("_windows")).cast("bigint").alias("n_repeat_words"),
    )


def mask(policy: str) -> int:
    """Bits of the rules that a policy applies."""
    bits = {name: 1 << i for i, name in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements and ``failed``, a bigint with bit i set if the document fails rule i."""
    bits = [F.when(rule(), F.lit(1 << i)).otherwise(0).cast("bigint") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return measure(docs, text).withColumn("failed", failed)


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``(rule, failures, only_failures)``.

    ``only_failures`` counts the documents that would be kept without the rule.  Ledger
    rows are first counted by bit pattern, so the rules multiply a few rows, not all.
    """
    every = mask(policy)
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(every)).alias("failed")).count()
    names = F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit")) for i, n in enumerate(RULES) if n in POLICIES[policy]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return patterns.withColumn("r", F.explode(names)).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failures"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_failures"),
    )
