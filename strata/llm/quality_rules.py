"""Quality rules whose cutoffs carry a statistical guarantee.

Fixed base rules drop very short and very repetitive texts. Further rules
limit some shares (symbols, repeated lines and so on), and their cutoffs come
from labelled documents: in each stratum, a cutoff is admissible if an exact
binomial test shows that it rejects at most a permitted share of good
documents. The permitted share and the error probability are divided among the
rules, so all rules together stay within the bound in a stratum with the stated
confidence. The cutoffs of one rule share its error probability: they are tested
in a fixed order, loosest first, up to the first that fails. (A stricter cutoff
never rejects fewer documents, so all after that one fail too.) Of the
admissible cutoffs, the one that parts bad from good documents best is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import let, text_words
from strata.llm.store import saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Cutoffs that may be chosen, per share; a document above its cutoff is rejected.
CUTOFFS = {
    "symbol_share": (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5),
    "capital_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
    "repeated_line_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7),
    "repeated_word_share": (0.05, 0.1, 0.2, 0.3, 0.4),
    "word_length": (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0),
}
#: Share of a stratum's good documents that the rules may reject, and the probability that they reject more.
MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.05


def repeated_window_words(words: Column) -> Column:
    """Words in runs of three that the text holds twice or more.

    Each run's hash keeps its upper bits and gets its position in the lower
    ones; after sorting, equal runs are neighbours.
    """
    bits = F.length(F.bin(F.size(words)))
    shift = lambda name, x: F.call_function(name, x, bits)
    run = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    keyed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.coalesce(shift("shiftleft", run(i)).bitwiseOR(i.cast("bigint")), F.lit(0).cast("bigint")))

    def repeated(keys: Column) -> Column:
        same = lambda x, i: shift("shiftrightunsigned", x) == shift("shiftrightunsigned", F.get(keys, i))
        return F.filter(keys, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))

    def covered(keys: Column) -> Column:
        mask = shift("shiftleft", F.lit(1).cast("bigint")) - 1
        return F.size(F.array_distinct(F.flatten(F.transform(keys, lambda x: let(x.bitwiseAND(mask), lambda p: F.array(p, p + 1, p + 2))))))

    return F.when(F.size(words) < 4, 0).otherwise(let(let(F.sort_array(keyed), repeated), covered))


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Per row its id, stratum, counts and shares; a NULL text has no words, a NULL stratum is the stratum ''."""
    text = F.coalesce(docs[text_col], F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select(
        docs[id_col].alias("id"),
        F.coalesce(docs[stratum_col].cast("string"), F.lit("")).alias("stratum"),
        let(text_words(text), lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_window_words(w).alias("n_repeat_words"))).alias("w"),
        without(r"[#*$%&|<>]").alias("n_symbols"),
        without(r"\p{Lu}").alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
    ).select("id", "stratum", *(F.col(c).cast("bigint").alias(c.split(".")[-1]) for c in ("w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "n_capitals", "l.n_lines")))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return counts.select(
        "*",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("word_chars", "n_words").alias("word_length"),
    )


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X of n trials with probability p, exact below the mean; 1 from there on (where no test passes)."""
    odds, start = math.log(p / (1 - p)), n * math.log(1 - p)
    pair = lambda log, total: F.struct(log.cast("double").alias("log"), total.cast("double").alias("total"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k.cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    add = lambda x, i: let(x["log"] + F.log((n - i + 1) / i) + odds, lambda log: pair(log, x["total"] + F.exp(log)))
    return F.when(k >= n * p, 1.0).otherwise(F.aggregate(steps, pair(start, F.exp(start)), add, lambda x: x["total"]))


def choose_cutoffs(
    labelled: DataFrame, cutoffs: dict[str, tuple[float, ...]] = CUTOFFS, max_false_rejection: float = MAX_FALSE_REJECTION, error_probability: float = ERROR_PROBABILITY
) -> DataFrame:
    """Cutoffs (``stratum``, ``limits`` by rule) from rows with ``stratum``, the shares, and ``good`` (boolean)."""
    passed = lambda rule: F.aggregate(F.array(*(F.lit(c) for c in cutoffs[rule])), F.lit(0), lambda n, c: n + (F.col(rule) > c).cast("int"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), passed(r).alias("above")) for r in cutoffs)))
    counts = (
        labelled.select("stratum", "good", rules.alias("r"))
        .groupBy("stratum", "r.rule", "r.above")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    rule = Window.partitionBy("stratum", "rule")
    strictest_first = rule.orderBy(F.desc("above"))
    tried = counts.select(
        "stratum", "rule", "above",
        F.sum("good").over(strictest_first).alias("lost"), F.sum("bad").over(strictest_first).alias("caught"),
        F.sum("good").over(rule).alias("all_good"), F.sum("bad").over(rule).alias("all_bad"),
    ).where("above > 0")
    chance = binomial_tail(F.col("all_good"), F.col("lost"), max_false_rejection / len(cutoffs))
    value = F.lit(None).cast("double")
    for name, values in cutoffs.items():
        value = F.when(F.col("rule") == name, F.get(F.array(*map(F.lit, values)), F.col("above") - 1)).otherwise(value)
    gain = F.try_divide("caught", "all_bad") - F.col("lost") / F.col("all_good")
    return (
        tried.where(chance <= error_probability / len(cutoffs))
        .select("stratum", "rule", value.alias("cutoff"), gain.alias("gain"))
        .where("gain > 0")
        .groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff"))
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    )


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", label_col: str = "quality"
) -> DataFrame:
    """Judge every document by the base rules and by the cutoffs learnt for its stratum.

    ``labels`` marks good documents with 1 and bad ones with 0. Returns one
    row per input row: the id, all counts and shares, ``base_failed``,
    ``failed_rules`` and ``kept``.

    A NULL text is empty and fails the base rules; a NULL stratum is a stratum
    of its own. Rows with NULL or repeated ids are judged each; labels that
    are NULL or match no document are ignored. A stratum with too few labels
    for a guarantee has no cutoffs. Empty tables give no rows.
    """
    measured = saved(measure_texts(docs, id_col, text_col, stratum_col), "measures")
    marks = labels.where(labels[label_col].isNotNull()).groupBy(labels[id_col].alias("id")).agg((F.max(label_col) == 1).alias("good"))
    limits = saved(choose_cutoffs(measured.join(marks, "id")), "cutoffs")
    failed = F.array_compact(F.array(*(F.when(F.col(rule) > F.col("limits")[rule], F.lit(rule)) for rule in CUTOFFS)))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.join(limits, "stratum", "left")
        .withColumns({"base_failed": base_failed, "failed_rules": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("limits")
        .withColumnRenamed("id", id_col)
    )
