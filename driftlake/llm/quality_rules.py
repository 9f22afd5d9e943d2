"""Quality rules whose cutoffs are proven on labelled text.

A rule rejects texts beyond a cutoff of one measure. For each language, the
strictest cutoff is taken for which labelled good texts prove, by an exact
binomial bound, that few good texts are rejected. The error of all bounds
together is kept below one level by dividing it among rules and languages.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.session import read_table, scratch_dir

#: Largest share of good texts that all rules together may reject in a language.
FALSE_REJECTIONS = 0.02
#: Chance that any of the bounds is wrong.
ERROR = 0.05
#: Measures and their cutoffs from lenient to strict; a text at or beyond its cutoff is rejected.
RULES = {
    "symbol_share": (2.0, 1.0, 0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01),
    "repeated_lines": (0.5, 0.3, 0.2, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01),
    "repeated_words": (0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01),
    "long_words": (50.0, 30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0),
}
SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a window of ``WINDOW`` words found twice or more.

    Windows are compared by hash. Sorting them with their positions puts equal ones
    side by side; the positions of repeated ones, sorted again, give the words they
    cover: each reaches to the next one's start, or its own end if that comes first.
    """
    n = F.size(words)
    starts = F.when(n >= WINDOW, F.sequence(F.lit(1), n - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(WINDOW)]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.when(i == 0, WINDOW).otherwise(F.least(p - F.get(at, i - 1), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(pairs, lambda s: F.filter(s, lambda x, k: (
            (F.get(s, k - 1)["h"] == x["h"]) & (k > 0)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        return let(F.sort_array(F.transform(repeated, lambda x: x["i"])), covered)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(count(h)))


def measure(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null or empty text has 0 of each. Other columns and repeated rows are kept.
    A column named like an added one gives way.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    kept = [c for c in docs.columns if c != "text"]
    return docs.select(
        *kept, let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"),
            repeated_window_words(w).alias("again"))).alias("_w"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(*kept, F.col("_w.n").alias("n_words"), F.col("_w.chars").alias("word_chars"), "n_symbols", "n_dup_lines", F.col("_w.again").alias("n_repeat_words"))


def measures() -> dict[str, Column]:
    """The rules' measures from the counts; 0 for a text without words."""
    words = F.greatest("n_words", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "repeated_lines": F.col("n_dup_lines") / words,
            "repeated_words": F.col("n_repeat_words") / words, "long_words": F.col("word_chars") / words}


def log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series ten places further up."""
    z = n + 11.0
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * F.pow(z, F.lit(5.0)))
    below = F.lit(0.0)
    for i in range(1, 11):
        below = below + F.log(n + float(i))
    return series - below


def binomial_tail(rejected: Column, n: Column, share: float) -> Column:
    """Chance of at most ``rejected`` among ``n`` when each is rejected with chance ``share``.

    Sums from the largest term down; it stops after terms that can't change a
    double any more. Above the expected number the chance counts as 1, which
    never proves a bound.
    """
    top = (log_factorial(n) - log_factorial(rejected) - log_factorial(n - rejected)
           + rejected * math.log(share) + (n - rejected) * math.log(1 - share))
    terms = F.least(rejected, F.ceil(40 * F.sqrt(n * share) + 50)).cast("int")
    down = F.aggregate(
        F.sequence(F.lit(0), terms), F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda a, i: F.struct((a["sum"] + a["term"]).alias("sum"),
                              (a["term"] * (rejected - i) * (1 - share) / ((n - rejected + i + 1) * share)).alias("term")),
        lambda a: a["sum"])
    return F.when(rejected >= n * share, 1.0).otherwise(F.exp(top) * down)


def proven_cutoffs(labelled: DataFrame, stratum: str, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """Per ``stratum`` and rule the strictest proven ``cutoff``, from good texts with their counts.

    Cutoffs are tested from lenient to strict until one fails, which needs no
    further correction within a rule. Rules and strata share ``error`` equally, and
    rules share ``false_rejections``. A rule without a proven cutoff has no row.
    """
    grid = [(rule, i, c) for rule, cutoffs in RULES.items() for i, c in enumerate(cutoffs)]
    counts = labelled.groupBy(stratum).agg(F.count("*").alias("n"), *[
        F.count_if(measures()[rule] >= c).alias(f"r{k}") for k, (rule, _, c) in enumerate(grid)])
    strata = counts.agg(F.count("*").alias("strata"))
    tested = counts.join(F.broadcast(strata)).select(stratum, "n", "strata", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(c).alias("cutoff"), F.col(f"r{k}").alias("rejected"))
        for k, (rule, i, c) in enumerate(grid)])).alias("t")).select(stratum, "n", "strata", "t.*")
    tail = binomial_tail(F.col("rejected").cast("double"), F.col("n").cast("double"), false_rejections / len(RULES))
    proven = tested.withColumn("proven", tail <= error / (len(RULES) * F.col("strata")))
    failed = F.coalesce(F.min(F.when(~F.col("proven"), F.col("step"))), F.lit(1_000))
    return (proven.groupBy(stratum, "rule").agg(failed.alias("failed"), F.collect_list(F.struct("step", "cutoff")).alias("steps"))
            .select(stratum, "rule", F.array_min(F.transform(F.filter("steps", lambda s: s["step"] < F.col("failed")), lambda s: s["cutoff"])).alias("cutoff"))
            .where("cutoff is not null"))


def apply_rules(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``passed``: whether a text stays below all cutoffs of its stratum. Strata without cutoffs pass."""
    limits = cutoffs.groupBy(stratum).pivot("rule", list(RULES)).agg(F.first("cutoff"))
    limits = limits.select(F.col(stratum).alias("_stratum"), *[F.col(r).alias(f"_{r}") for r in RULES])
    below = F.lit(True)
    for rule, value in measures().items():
        below &= F.coalesce(value < F.col(f"_{rule}"), F.lit(True))
    return (counted.join(F.broadcast(limits), F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("passed", below).select(*counted.columns, "passed"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes the fixed limits and the proven rules."""
    path = scratch_dir(spark, "text-counts")
    measure(read_table(spark, folder, "documents").select("doc_id", "lang", "text")).write.parquet(path)
    counted = spark.read.parquet(path)
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    cutoffs = proven_cutoffs(counted.where(~failed).join(good, "doc_id"), "lang")
    return apply_rules(counted, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))
