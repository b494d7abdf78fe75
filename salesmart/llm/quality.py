"""Document quality rules kept in a bitmask ledger.

Every rule runs once over each document. The ledger stores the measurements
and one failure bit for each rule, so a policy is only a bit mask: a document
stays when it fails none of the policy's rules. Policies are versioned, can be
changed without reading a text again, and are compared by counting bit sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bind, text_or_empty, words

REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named check; ``fails`` gives its condition from the measurements."""

    name: str
    bit: int
    fails: Callable[[Column], Column]


# Bits are never reused: a retired rule keeps its number.
RULES = (
    Rule("too_few_words", 0, lambda m: m["n_words"] < 50),
    Rule("repeated_windows", 1, lambda m: m["n_repeat_words"] * 100 > m["n_words"] * 50),
    Rule("symbols", 2, lambda m: m["n_symbols"] * 2 > m["n_words"]),
    Rule("repeated_lines", 3,
         lambda m: (m["n_dup_lines"] >= 3) & (m["n_dup_lines"] * 2 > m["n_lines"])),
    Rule("shouting", 4, lambda m: m["n_capitals"] * 10 > m["word_chars"] * 7),
    Rule("word_length", 5, lambda m: m["word_chars"] > m["n_words"] * 40),
)

# Policy versions: the names of the rules that reject a document.
POLICIES = {
    1: ("too_few_words", "repeated_windows"),
    2: ("too_few_words", "repeated_windows", "symbols", "repeated_lines", "shouting",
        "word_length"),
}
BASE_POLICY = 1
CURRENT_POLICY = 2


def policy_mask(version: int, rules: tuple[Rule, ...] = RULES) -> int:
    """The failure bits that reject a document under a policy version."""
    bits = {rule.name: rule.bit for rule in rules}
    return sum(1 << bits[name] for name in POLICIES[version])


def repeated_window_words(tokens: Column, width: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a ``width``-word window found twice or more in the text.

    Windows are compared by a 64-bit hash. Each position where a repeated window
    starts adds the words up to the next such position, ``width`` at most.
    """
    def hashes(tokens: Column) -> Column:
        one_by_one = F.transform(tokens, lambda word: F.xxhash64(word))
        return bind(one_by_one, lambda h: F.slice(F.transform(
            h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, width)))),
            F.lit(1), F.size(h) - (width - 1)))

    def repeated(found: Column) -> Column:
        return bind(F.sort_array(found), lambda s: F.array_distinct(
            F.filter(s, lambda x, k: x == F.get(s, k + 1))))

    def by_lookup(found: Column, twice: Column) -> Column:
        return F.array_compact(F.transform(
            found, lambda x, i: F.when(F.array_contains(twice, x), i)))

    def by_sorting(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(pairs, lambda p: F.sort_array(F.array_compact(F.transform(
            p, lambda x, k: F.when((x["h"] == F.get(p, k - 1)["h"])
                                   | (x["h"] == F.get(p, k + 1)["h"]), x["i"])))))

    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda at, k: F.least(
            F.lit(width), F.coalesce(F.get(positions, k + 1) - at, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def count(found: Column) -> Column:
        # Both ways give the same positions. Looking a window up in a short list
        # is quick; sorting keeps texts with many repeats from taking n * n steps.
        return bind(repeated(found), lambda twice: F.when(F.size(twice) == 0, F.lit(0).cast("long"))
                    .when(F.size(twice) <= 50, bind(by_lookup(found, twice), covered))
                    .otherwise(bind(by_sorting(found), covered)))

    return F.when(F.size(tokens) <= width, F.lit(0).cast("long")
                  ).otherwise(bind(hashes(tokens), count))


def _measurements(text: Column) -> Column:
    """All measurements of one text as a struct."""
    def of_words(tokens: Column) -> Column:
        return F.struct(F.size(tokens).cast("long").alias("n_words"),
                        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                        repeated_window_words(tokens).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
                        .alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = F.struct(bind(words(text), of_words).alias("words"), bind(lines, of_lines).alias("lines"),
                     F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                     F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"))
    return bind(parts, lambda p: F.struct(
        *(p["words"][name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words")),
        *(p["lines"][name].alias(name) for name in ("n_lines", "n_dup_lines")),
        p["n_symbols"].alias("n_symbols"), p["n_capitals"].alias("n_capitals")))


def quality_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return ``docs`` with ``ledger``: the measurements and ``failed_bits``.

    ``docs`` needs a ``text`` column; all its columns stay, null ids and
    repeated rows included. A null text counts as an empty one. A column of
    ``docs`` that is already called ``ledger`` is replaced.
    """
    def with_bits(m: Column) -> Column:
        bits = F.lit(0).cast("long")
        for rule in rules:
            bits = bits.bitwiseOR(F.when(rule.fails(m), F.lit(1 << rule.bit).cast("long"))
                                  .otherwise(F.lit(0).cast("long")))
        return F.struct(m.alias("measures"), bits.alias("failed_bits"))

    return docs.withColumn("ledger", bind(_measurements(text_or_empty()), with_bits))


def passes(failed_bits: Column, version: int = CURRENT_POLICY) -> Column:
    """Whether a document with these failure bits stays under a policy version."""
    return failed_bits.bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def apply_policy(docs: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Return the documents that a policy version keeps, with their columns as they were."""
    ledger = quality_ledger(docs.withColumn("_doc", F.struct(*(F.col(f"`{c}`") for c in docs.columns))
                                            ).select("_doc", F.col("_doc.text").alias("text")))
    return ledger.where(passes(F.col("ledger.failed_bits"), version)).select("_doc.*")


def ablation(ledger: DataFrame, version: int = CURRENT_POLICY,
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and that fail it alone.

    The second number is what the policy would keep in addition without the
    rule. Documents are first counted by bit set, so the report itself works on
    at most one row for each combination of rules.
    """
    mask = policy_mask(version, rules)
    sets = (ledger.groupBy(F.col("ledger.failed_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
            .agg(F.count(F.lit(1)).alias("n")))
    in_policy = [rule for rule in rules if mask >> rule.bit & 1]
    named = F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"),
                                         F.lit(1 << r.bit).cast("long").alias("bit"))
                                for r in in_policy)))
    each = sets.select("bits", "n", named.alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"))
