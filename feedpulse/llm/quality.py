"""Judge documents by a ledger of quality rules.

Each text is measured once. Every rule's failure is one bit, so a policy is a
set of bits: changing it, or asking what a rule costs, rereads the ledger and
never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedpulse.llm.store import every_column
from feedpulse.llm.words import WordCodes, window_codes
from feedpulse.session import use_small_batches

REPEAT_WINDOW = 8
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marked_words",
    "n_stutters",
)
#: Bit k of the ledger is set when rule k fails. New rules go to the end, so that stored ledgers stay valid.
RULES: Mapping[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 14 * n_words",
    "capitals": "2 * n_upper > word_chars",
    "shouting": "10 * n_marked_words > 3 * n_words",
    "stutter": "10 * n_stutters > 3 * n_words",
}
#: Which rules a version of the policy applies. Versions are never changed, only added.
POLICIES: Mapping[str, Sequence[str]] = {
    "v1": ("few_words", "repeated_windows"),
    "v2": tuple(RULES),
}


def measure_text(body: bytes, codes: WordCodes) -> tuple[int, ...]:
    """``MEASURES`` of one UTF-8 text."""
    words = body.split()
    text = body.decode()
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in body.split(b"\n") if line.strip()]
    order = codes.of(words)
    stutters = int(np.count_nonzero(order[1:] == order[:-1]))
    repeated = 0
    if len(words) > REPEAT_WINDOW:
        windows = window_codes(order, REPEAT_WINDOW)
        ordered = np.sort(windows)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(again):
            steps = np.zeros(len(words) + 1, np.int64)
            starts = np.flatnonzero(np.isin(windows, again))
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + REPEAT_WINDOW, -1)
            repeated = int(np.count_nonzero(np.cumsum(steps)))
    upper = sum(map(body.count, (b"%c" % c for c in range(65, 91))))
    return (
        len(words), len(text) - blanks, sum(map(body.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))),
        len(lines) - len(set(lines)), repeated, len(lines), upper, sum(map(body.count, (b"!!", b"??"))), stutters,
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(bodies: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    codes = WordCodes()
    for batch in bodies:
        yield pd.DataFrame([measure_text(body, codes) for body in batch], columns=list(MEASURES), dtype="int64")


def failure_bits(rules: Mapping[str, str] = RULES) -> Column:
    """One bit for each failed rule, over columns named as the measures."""
    bits = F.lit(0).cast("long")
    for k, condition in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << k)).otherwise(0).cast("long"))
    return bits


def policy_mask(policy: str | Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules that a policy applies."""
    names = list(rules)
    return sum(1 << names.index(rule) for rule in (POLICIES[policy] if isinstance(policy, str) else policy))


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, all measures and ``failed`` rule bits of every document.

    A null text is measured as an empty one, which fails ``few_words``. Rows
    with equal or null keys get a row each.
    """
    use_small_batches(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return (
        docs.select(F.col(key).alias("key"), _measures(body).alias("measured"))
        .select("key", "measured.*")
        .withColumn("failed", failure_bits())
        .withColumnRenamed("key", key)
    )


def passes(failed: Column, policy: str | Sequence[str] = "v2") -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_passing(docs: DataFrame, text: str = "text", policy: str = "v2") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their columns as they are."""
    use_small_batches(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    judged = docs.select(F.struct(*every_column(docs)).alias("row"), _measures(body).alias("measured"))
    judged = judged.select("row", "measured.*").withColumn("failed", failure_bits())
    return judged.where(passes(F.col("failed"), policy)).select("row.*")


def ablations(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that only it rejects.

    Returns ``rule``, ``fails`` and ``rejects_alone`` for every rule of the
    policy. Documents are first counted per pattern of failed bits.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    names = list(RULES)
    sums = []
    for rule in POLICIES[policy]:
        bit = F.lit(1 << names.index(rule))
        fails = F.sum(F.when(F.col("failed").bitwiseAND(bit) != 0, F.col("count")).otherwise(0))
        alone = F.sum(F.when(F.col("failed") == bit, F.col("count")).otherwise(0))
        sums.append(F.struct(F.lit(rule).alias("rule"), fails.alias("fails"), alone.alias("rejects_alone")))
    return patterns.agg(F.array(*sums).alias("rules")).select(F.explode("rules").alias("r")).select(
        "r.rule", F.coalesce("r.fails", F.lit(0)).alias("fails"), F.coalesce("r.rejects_alone", F.lit(0)).alias("rejects_alone")
    )
