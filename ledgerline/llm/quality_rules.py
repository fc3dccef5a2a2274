"""Rule ledger: every quality rule is evaluated once per document and kept as one bit.

``rule_ledger`` stores the measurements and the bits of the failed rules. A policy names
the rules that reject, so a new policy version, or the question what a rule costs, is a
bitwise test on the ledger and never reads the texts again.

A null or empty text has no words: its measurements are 0 and it fails ``few_words``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import WORD, let, window_hashes, words

WINDOW = 8

#: Rule name -> condition that fails a document, over the measured columns. The bit of a
#: rule is its place in this table: append new rules, never reorder.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}

#: Policy version -> the rules that reject a document under it. v2 leaves repeated lines to
#: line deduplication, which repairs such documents instead of losing them.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
    "v2": ("few_words", "repeated_windows", "symbols", "word_length", "capitals"),
}


def mask_of(rules: Iterable[str]) -> int:
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def _repeated_words(tokens: Column) -> Column:
    """Words inside windows of 8 words that occur at least twice in the text.

    Most texts repeat no window, which one hash-set pass finds out. Only the others sort
    their windows to find the places of the repeated ones.
    """
    def places(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    return let(window_hashes(tokens, 3), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(covered(places(h))))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed_rules``, one bit for each rule of ``RULES``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words(text).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    measured = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << place).cast("long")).otherwise(F.lit(0).cast("long"))
            for place, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row has no failed rule that the policy rejects for."""
    return F.col(failed_rules).bitwiseAND(F.lit(mask_of(POLICIES[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policies: Iterable[str] = tuple(POLICIES)) -> DataFrame:
    """Per policy and rule: documents it fails, and those that only this rule rejects.

    The ledger is first counted per distinct bit pattern, so the policies are compared
    over at most 2^rules rows. ``only_reason`` is what dropping the rule would readmit.
    """
    patterns = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    cases = F.explode(F.array(*[
        F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(mask_of([r])).cast("long").alias("bit"),
                 F.lit(mask_of(POLICIES[p])).cast("long").alias("mask"))
        for p in policies for r in POLICIES[p]])).alias("c")
    hit = F.col("failed_rules").bitwiseAND(F.col("c.mask"))
    return patterns.select("failed_rules", "n", cases).groupBy("c.policy", "c.rule").agg(
        F.sum("n").alias("documents"),
        F.sum(F.when(hit.bitwiseAND(F.col("c.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(hit == F.col("c.bit"), F.col("n")).otherwise(0)).alias("only_reason"))


def accepted(docs: DataFrame, policy: str) -> DataFrame:
    """The documents that pass a policy, with their columns. Rows without doc_id are judged too."""
    # The ledger carries its key along unread, so the whole row can be the key: no join back.
    ledger = rule_ledger(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"))
    return ledger.where(passes(policy)).select("doc_id.*")
