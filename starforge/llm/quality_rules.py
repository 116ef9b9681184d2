"""Judge texts by quality rules, kept in a ledger that any policy can be applied to.

``measure_texts`` reads every text once and stores its measurements and one bit
for every rule that it breaks.  A policy is a set of rules, as a bit mask under a
version name; applying one, comparing two, or asking what a rule alone rejects
needs only the ledger, not the texts.

A NULL text counts as a text without words.  Repeated rows are judged each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.expressions import let, words_of

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

# Rules by name: true where a text with measurements ``m`` breaks it.  A rule's place in this list is
# its bit, so new rules go to the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "duplicate_lines": lambda m: (m["n_lines"] >= 10) & (2 * m["n_dup_lines"] > m["n_lines"]),
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"])
    | (m["word_chars"] > 20 * m["n_words"]),
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "echoes": lambda m: 10 * m["n_echoes"] > 3 * m["n_words"],
}
# Versioned policies: the rules that reject a text.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "duplicate_lines", "word_length",
           "capitals", "echoes"),
}


MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines",
                "n_repeat_words", "n_echoes")


def policy_mask_of(rule: str) -> int:
    """A rule's bit."""
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(policy_mask_of(rule) for rule in POLICIES[policy])


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of eight found twice or more in the text, each counted once."""
    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted; their places then give the words they cover.
        ranked = F.array_sort(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        places = let(ranked, lambda r: F.array_sort(F.transform(
            F.filter(r, lambda w, i: F.coalesce(w["hash"] == F.get(r, i + 1)["hash"], F.lit(False))
                     | F.coalesce(w["hash"] == F.get(r, i - 1)["hash"], F.lit(False))),
            lambda w: w["at"])))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda seen, at: F.struct(
            (seen["words"] + at + WINDOW_WORDS - F.greatest(seen["end"], at)).alias("words"),
            (at + WINDOW_WORDS).alias("end")), lambda seen: seen["words"])

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                   .otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(repeated)


def measure_texts(df: DataFrame, text_col: str = "text", name: str = "ledger") -> DataFrame:
    """``df`` with the column ``name``: measurements and ``failures``, a bit for each broken rule.

    An input column of that name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measurements(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_window_words(words),
            "n_echoes": F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in values.items()])

    def judged(m: Column) -> Column:
        bits = [F.when(breaks(m), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                for bit, breaks in enumerate(RULES.values())]
        return F.struct(*[m[name].alias(name) for name in MEASUREMENTS],
                        sum(bits[1:], bits[0]).alias("failures"))

    measured = let(words_of(text), lambda words: let(lines, lambda ls: measurements(words, ls)))
    return df.withColumn(name, let(measured, judged))


def passes(policy: str, failures: Column | None = None) -> Column:
    """Whether a text of the ledger breaks none of the policy's rules."""
    failures = F.col("ledger.failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(policy_mask(policy))) == 0


def apply_rules(df: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text passes the policy, with the same columns."""
    judged = measure_texts(df, text_col, "__ledger")
    return judged.where(passes(policy, F.col("__ledger.failures"))).select(*[f"`{c}`" for c in df.columns])


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy contributes: rule, rejected, rejected_alone.

    ``rejected_alone`` counts the texts that would pass without the rule.  Texts are
    first counted by their failure bits, so at most one row for each combination of
    rules is looked at again.
    """
    mask = policy_mask(policy)
    combinations = (ledger.groupBy(F.col("ledger.failures").bitwiseAND(F.lit(mask)).alias("bits"))
                    .count())
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"),
                                         F.lit(policy_mask_of(rule)).cast("long").alias("bit"))
                                for rule in POLICIES[policy]])).alias("of")
    broken = F.col("bits").bitwiseAND(F.col("of.bit")) != 0
    return (combinations.select("bits", "count", rules).groupBy(F.col("of.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(broken, F.col("count"))), F.lit(0)).alias("rejected"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("count"))), F.lit(0))
                 .alias("rejected_alone")))
