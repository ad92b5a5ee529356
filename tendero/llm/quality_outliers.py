"""Quality rules: plain text limits, then robust multivariate outliers per language and source.

Every document gets counts of its words, symbols, repeated lines and repeated
three-word windows. Documents under the word minimum or made mostly of repeated
windows fail outright. The rest are judged against their own kind: for each
language and source, the centre and covariance of a few transformed rates are
estimated from the most central part of the documents (minimum covariance
determinant), and documents too far from that centre are rejected. A source has its own
centre at any size. Few documents tell little of their covariance, so it is blended with
that of the language, and the language's with that of all documents.

Everything is built from DataFrame functions. Texts are never shuffled: the estimates
come from a narrow table of counts, and what is joined to the documents holds one row
per language and source.

Defined results for odd input: a null or empty text has no words, so it fails the word
minimum. Null languages and sources are groups of their own. Repeated rows are judged
alike. An empty table gives an empty result. Extra columns, whatever their names, are
returned untouched by ``keep_good`` and ignored by ``judge``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = r"[^#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Share of a group's documents that its centre and covariance are estimated from: just over half,
# so that any minority of odd documents stays out of them.
CENTRAL_SHARE = 0.51
# Mahalanobis distance beyond which a document is rejected. Regular documents mostly stay
# under 4, but short ones have long tails, and only clear outliers should go.
REJECT_BEYOND = 9.0
# Concentration steps after the median start; each lowers the determinant or leaves it.
STEPS = 4
# The wider group's covariance counts as much as this many central documents of the group itself.
BORROWED = 10

# The judged rates, and the least deviation to assume for each: in a clean group most
# rates are exactly zero, and the first symbol or repeated line must not be an outlier.
LEAST_DEVIATION = {"word_length": 0.05, "symbols": 0.05, "repeated_lines": 0.06, "repeated_words": 0.05}
RATES = list(LEAST_DEVIATION)


def _with_counts(df: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts; ``df`` has no other column with a name used here.

    The counts are plain columns, not one struct: Spark would work out a struct's fields
    anew wherever one of them is used.
    """
    carried = [c for c in df.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    split = df.select(
        *carried,
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"),
        F.length(F.regexp_replace(text, NOT_SYMBOL, "")).alias("n_symbols"),
    )
    n = F.size("words")
    window = lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at")
    )
    windows = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window)))
    split = split.withColumn("windows", windows)
    # Sorted by hash, equal windows are neighbours.
    same = lambda w, i: F.coalesce(F.get("windows", i)["h"] == w["h"], F.lit(False))
    repeated = F.filter("windows", lambda w, i: same(w, i - 1) | same(w, i + 1))
    split = split.withColumn("starts", F.transform(repeated, lambda w: w["at"]))
    covered = F.concat("starts", F.transform("starts", lambda i: i + 1), F.transform("starts", lambda i: i + 2))
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(n >= 3, F.size(F.array_distinct(covered))).otherwise(0),
    }
    return split.select(*carried, *[v.cast("long").alias(k) for k, v in counts.items()])


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _rates() -> dict[str, Column]:
    """Rates on scales where regular documents spread about evenly."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "word_length": F.log(F.greatest(per("word_chars", "n_words"), F.lit(1.0))),
        "symbols": F.sqrt(per("n_symbols", "n_words")),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
    }


def _chi2_cdf(x: float, freedom: int) -> float:
    """Chi-squared distribution for an even number of degrees of freedom."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(freedom // 2))


def _chi2_quantile(p: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_cdf(mid, freedom) < p else (low, mid)
    return high


def _squared_distance() -> Column:
    """Mahalanobis distance, by forward substitution in the group's triangular factor."""
    solved: list[Column] = []
    for i, rate in enumerate(RATES):
        rest = F.col(rate) - F.col(f"mid_{i}")
        for j in range(i):
            rest = rest - F.col(f"tri_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"tri_{i}_{i}"))
    total = F.lit(0.0)
    for z in solved:
        total = total + z * z
    return total


def _factored(moments: DataFrame) -> DataFrame:
    """Replace covariances ``cov_i_j`` by their triangular (Cholesky) factor ``tri_i_j``."""
    df = moments
    for i, rate in enumerate(RATES):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"tri_{i}_{k}") * F.col(f"tri_{j}_{k}")
            # The least variance on the diagonal keeps the matrix positive definite.
            least = LEAST_DEVIATION[rate] ** 2
            df = df.withColumn(
                f"tri_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(least))) if i == j else rest / F.col(f"tri_{j}_{j}")
            )
    return df.drop(*[f"cov_{i}_{j}" for i in range(len(RATES)) for j in range(i + 1)])


def _same_pair(left: DataFrame, right: DataFrame) -> Column:
    return left["lang"].eqNullSafe(right["lang"]) & left["source"].eqNullSafe(right["source"])


def _with_fit(df: DataFrame, fitted: DataFrame) -> DataFrame:
    """Add to each row what ``fitted`` has for its language and source, or nulls."""
    return df.join(fitted, _same_pair(df, fitted), "left").drop(fitted["lang"], fitted["source"])


def _blended(moments: DataFrame) -> DataFrame:
    """Turn sums of products ``sum_i_j`` over ``free`` degrees of freedom into covariances ``cov_i_j``.

    Each source borrows from its language, and each language from all documents.
    """
    cells = [f"{i}_{j}" for i in range(len(RATES)) for j in range(i + 1)]
    totals = lambda name: [F.sum("free").alias(f"{name}_free"), *[F.sum(f"sum_{c}").alias(f"{name}_{c}") for c in cells]]
    languages = moments.groupBy(F.col("lang").alias("of_lang")).agg(*totals("lang"))
    everything = moments.agg(*totals("all"))
    df = moments.join(F.broadcast(languages), F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(everything))
    covariances = []
    for c in cells:
        whole = F.col(f"all_{c}") / F.greatest("all_free", F.lit(1))
        language = (F.col(f"lang_{c}") + BORROWED * whole) / (F.col("lang_free") + BORROWED)
        covariances.append(((F.col(f"sum_{c}") + BORROWED * language) / (F.col("free") + BORROWED)).alias(f"cov_{c}"))
    return df.select("lang", "source", *[f"mid_{i}" for i in range(len(RATES))], *covariances)


def estimate_groups(counts: DataFrame) -> DataFrame:
    """Centre, factored covariance and reach per (lang, source), from a table with lang, source and the counts.

    Starts from medians and median deviations. Each concentration step then keeps the
    ``CENTRAL_SHARE`` of every group nearest to its centre and estimates anew from those.
    The reach is the squared distance within which that share lies.
    """
    rates = stored(
        counts.where(~_base_failed()).select("lang", "source", *[c.alias(k) for k, c in _rates().items()]), "quality_rates"
    )
    p = len(RATES)
    cells = [(i, j) for i in range(p) for j in range(i + 1)]
    medians = rates.groupBy("lang", "source").agg(*[F.percentile_approx(r, 0.5).alias(f"mid_{i}") for i, r in enumerate(RATES)])
    medians = stored(medians, "quality_medians")
    # 1.4826 turns a median deviation into a standard deviation.
    deviation = lambda i: 1.4826 * F.percentile_approx(F.abs(F.col(RATES[i]) - F.col(f"mid_{i}")), 0.5)
    free = F.count("*") - 1
    spread = _with_fit(rates, medians).groupBy("lang", "source").agg(
        *[F.first(f"mid_{i}").alias(f"mid_{i}") for i in range(p)],
        free.alias("free"),
        *[(F.pow(deviation(i), 2) * free if i == j else F.lit(0.0)).alias(f"sum_{i}_{j}") for i, j in cells],
    )
    fitted = stored(_factored(_blended(stored(spread, "quality_moments"))), "quality_fit")
    # The central part alone understates the covariance by this known factor.
    correction = CENTRAL_SHARE / _chi2_cdf(_chi2_quantile(CENTRAL_SHARE, p), p + 2)
    for step in range(STEPS + 1):
        measured = _with_fit(rates, fitted).select("lang", "source", *RATES, _squared_distance().alias("distance"))
        reach = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", CENTRAL_SHARE).alias("reach"))
        # Read back from a small file, it is broadcast, so a large group is not gathered in one task.
        reach = stored(reach, "quality_reach")
        if step == STEPS:
            return stored(_with_fit(fitted, reach), "quality_estimates")
        central = _with_fit(measured, reach).where(F.col("distance") <= F.col("reach"))
        # In a tiny group even the central part can hold an outlier, which must not widen what others borrow.
        regular = F.col("distance") <= REJECT_BEYOND**2
        n = F.count(F.when(regular, 1))
        product = lambda i, j: F.covar_pop(F.when(regular, F.col(RATES[i])), F.when(regular, F.col(RATES[j])))
        moments = central.groupBy("lang", "source").agg(
            *[F.avg(r).alias(f"mid_{i}") for i, r in enumerate(RATES)],
            F.greatest(n - 1, F.lit(0)).alias("free"),
            *[F.coalesce(product(i, j) * n * correction, F.lit(0.0)).alias(f"sum_{i}_{j}") for i, j in cells],
        )
        fitted = stored(_factored(_blended(stored(moments, "quality_moments"))), "quality_fit")


def _with_verdict(df: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, ``base_failed`` and ``kept`` to rows that have lang, source and the counts."""
    # The documents that a centre was estimated from are no outliers, however far apart the few of a tiny group lie.
    limit = F.greatest(F.lit(REJECT_BEYOND), F.sqrt("reach") * (1 + 1e-9))
    return (
        _with_fit(df, estimates)
        .withColumns(_rates())
        .withColumn("distance", F.sqrt(_squared_distance()))
        .withColumn("base_failed", _base_failed())
        .withColumn(
            "kept",
            # One expression, so that no part of it is filtered on, and worked out, ahead of the join.
            F.when(F.col("base_failed"), False).otherwise(F.coalesce(F.col("distance") <= limit, F.lit(True))),
        )
    )


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the plain limits failed, its distance and the verdict."""
    counts = stored(_with_counts(docs.select("doc_id", "lang", "source", "text")), "quality_counts")
    return _with_verdict(counts, estimate_groups(counts)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (lang, source, text, any others) that pass, unchanged.

    Texts are counted once for the estimates and once more for the verdict: a second scan
    costs less than shuffling or storing every text.
    """
    counts = stored(_with_counts(docs.select("lang", "source", "text")), "quality_counts")
    estimates = estimate_groups(counts)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    counted = _with_counts(rows.select("row", "row.lang", "row.source", "row.text"))
    return _with_verdict(counted, estimates).where("kept").select("row.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
