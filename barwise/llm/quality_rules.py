"""Quality rules as a ledger: every rule is evaluated once, policies read stored bits.

``rule_ledger`` measures each text and stores one failure bit per rule.  A
policy is a named set of rules; applying one, comparing versions or asking
what each rule removes alone then needs only bitwise operations on the bits.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.storage import saved
from barwise.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rules in bit order: name and the condition, on the measurements, under which a text fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "10 * n_upper > 3 * word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "echoed_words": "5 * n_echoes > n_words",
}

#: Versioned policies: the rules whose failure rejects a text.
POLICIES = {
    "v1": ("few_words", "repeated_passages"),
    "v2": tuple(rule for rule in RULES if rule != "repeated_lines"),
}


def _count(text: Column, characters: str) -> Column:
    """Characters of ``text`` that are in a regex class; runs of others are skipped at once."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("bigint")


def _pairs(hashes: str, step: int) -> Column:
    """Hashes of windows twice as long, from those of windows of ``step`` words."""
    return F.expr(
        f"if(size({hashes}) <= {step}, array(), zip_with(slice({hashes}, 1, size({hashes}) - {step}), slice({hashes}, {step + 1}, size({hashes}) - {step}), (a, b) -> xxhash64(a, b)))"
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements that the rules read to ``docs`` (column ``text``; null counts as empty).

    ``n_words`` words between ASCII white space, ``word_chars`` their code
    points, ``n_symbols`` characters of ``#*$%&|<>``, ``n_lines`` lines with
    a word, ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words``
    words inside windows of eight that occur twice or more in the text,
    ``n_echoes`` words equal to the word before, ``n_upper`` capital letters.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.withColumn("_words", F.array_remove(F.split(text, f"{WHITE}+"), ""))
    df = df.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = df.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": _count(text, SYMBOLS),
            "n_echoes": F.expr("size(filter(_words, (w, i) -> w = get(_words, i - 1)))").cast("bigint"),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_upper": _count(text, r"\p{Lu}"),
            "_one": F.expr("transform(_words, w -> xxhash64(w))"),
        }
    ).drop("_words", "_lines")
    # A window of eight can only occur twice if one of four does, which few texts have.
    df = df.withColumn("_two", _pairs("_one", 1)).drop("_one").withColumn("_four", _pairs("_two", 2)).drop("_two")
    df = df.withColumn("_eight", F.when(F.size(F.array_distinct("_four")) < F.size("_four"), _pairs("_four", 4))).drop("_four")
    # Sorted by hash, equal windows are neighbours.
    df = df.withColumn("_sorted", F.expr("if(size(array_distinct(_eight)) < size(_eight), array_sort(transform(_eight, (h, i) -> struct(h as h, i as i))), null)")).drop("_eight")
    df = df.withColumn("_starts", F.expr("array_sort(transform(filter(_sorted, (x, i) -> coalesce(x.h = get(_sorted, i - 1).h, false) or coalesce(x.h = get(_sorted, i + 1).h, false)), x -> x.i))")).drop("_sorted")
    covered = F.expr(f"coalesce(aggregate(transform(_starts, (p, i) -> least({WINDOW}, coalesce(get(_starts, i + 1) - p, {WINDOW}))), 0L, (total, n) -> total + n), 0L)")
    return df.withColumn("n_repeat_words", covered).drop("_starts")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Add all measurements and ``failed_rules``, a bitmask with one bit per failed rule.

    Null, empty and wordless texts count no words and fail ``few_words``.
    Repeated rows are judged alike.  Columns of ``docs`` named like a
    measurement are replaced.
    """
    bits = [F.when(F.coalesce(F.expr(f"({condition})"), F.lit(False)), F.lit(1 << i)).otherwise(0) for i, condition in enumerate(RULES.values())]
    return measure(docs).withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("int"))


def policy_mask(version: str) -> int:
    """Bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def passes(version: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row breaks no rule of the policy."""
    return F.col(failed_rules).bitwiseAND(policy_mask(version)) == 0


def accepted(docs: DataFrame, version: str) -> DataFrame:
    """Rows of ``docs`` that pass a policy, columns as given.

    The ledger is stored first: a filter on its bits would otherwise repeat
    the measurements for every rule that reads them.
    """
    ledger = saved(rule_ledger(docs.withColumns({f"_own_{c}": F.col(f"`{c}`") for c in docs.columns})).select(*[F.col(f"`_own_{c}`").alias(c) for c in docs.columns], F.col("failed_rules").alias("_failed_rules")), "rule-ledger")
    return ledger.where(passes(version, "_failed_rules")).drop("_failed_rules")


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy removes: ``rule, n_failed, n_only`` (texts that no other rule removes).

    The ledger is first counted by bitmask, so the report reads a handful of
    rows whatever the size of the corpus.
    """
    mask = policy_mask(version)
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).alias("bit")) for i, r in enumerate(RULES) if r in POLICIES[version]]))
    rows = counts.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and verdict of the current policy for every document."""
    ledger = rule_ledger(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("v1")).alias("base_failed"), passes("v2").alias("kept"), "failed_rules"
    )
