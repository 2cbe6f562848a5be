"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy is only a bit mask: a new version of a
policy, or the question of what one rule alone removes, needs no second look at
the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit.llm.common import corpus_table, stored, words_of

#: Rule name and the condition under which a document fails it.  The position is the bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Enforced rules of each policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "2": ("few_words", "repeated_windows", "symbols", "repeated_lines", "word_length"),
}
WINDOW = 5


def policy_mask(policy: str) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def _windows(words: str) -> str:
    """Hash of each five-word window of the array ``words``."""
    parts = ", ".join(f"element_at({words}, i + {n})" for n in range(WINDOW))
    return (f"if(size({words}) < {WINDOW}, array(), "
            f"transform(sequence(1, greatest(size({words}) - {WINDOW - 1}, 1)), i -> xxhash64({parts})))")


def measure(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every document, all on whole texts."""
    text = F.coalesce("text", F.lit(""))
    step = docs.select("doc_id", words_of(F.col("text")).alias("words"),
                       F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    step = step.select("doc_id", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                       F.size("lines").cast("bigint").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                       F.expr(_windows("words")).alias("windows"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # Sorting (window, position) pairs brings equal windows together; most texts have none and skip this.
    step = step.select(*counts, F.expr(
        "if(size(array_distinct(windows)) = size(windows), cast(array() as array<struct<w: bigint, i: int>>), "
        "sort_array(transform(windows, (w, i) -> struct(w, i))))").alias("sorted"))
    step = step.select(*counts, F.expr(
        "sort_array(transform(filter(sorted, (p, k) -> p.w <=> get(sorted, k - 1).w or p.w <=> get(sorted, k + 1).w),"
        " p -> p.i))").alias("starts"))
    # A window adds the words up to the start of the next one, at most its own length.
    return step.select(*counts, F.expr(
        f"aggregate(transform(starts, (s, k) -> least({WINDOW}, coalesce(get(starts, k + 1) - s, {WINDOW}))),"
        " 0L, (total, n) -> total + n)").alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failures``, the bit mask of failed rules, per row of ``docs``.

    NULL and blank texts have no words and fail ``few_words``.  Repeated rows
    stay repeated and other columns are ignored; an empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures)


def passes(policy: str) -> Column:
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per enforced rule: documents that fail it, and documents that only it removes.

    Reads the ledger alone.  Rows are first counted per failure mask, so at
    most two to the number of rules are compared with the rules.
    """
    masks = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("mask")).agg(F.count(F.lit(1)).alias("rows"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).alias("bit"))
                      for bit, rule in enumerate(RULES) if rule in POLICIES[policy]])
    each = masks.select("mask", "rows", F.explode(rules).alias("r")).select("mask", "rows", "r.*")
    return (each.groupBy("rule").agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("rows")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("rows")).otherwise(0)).alias("removed_alone")))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements of every document, the base policy's verdict, and the current policy's.

    ``rule_effects`` is the same in every row: what each rule of the current policy
    removes from the whole table, read from the stored ledger.
    """
    entries = stored(ledger(corpus_table(spark, tables, "documents")), "quality-ledger")
    effects = ablation(entries, "2").agg(F.sort_array(F.collect_list(F.struct("rule", "failed", "removed_alone"))).alias("rule_effects"))
    return entries.crossJoin(F.broadcast(effects)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("2").alias("kept"), "failures", "rule_effects")
