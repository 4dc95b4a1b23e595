"""Quality rules whose cutoffs are proven not to reject much good text.

A text's badness is the largest of a few measures, each in units of what rules of thumb allow.
Labelled documents say which cutoffs of it are safe: the exact binomial test must rule
out that more than a set share of good documents in a stratum (a language) lies beyond the
cutoff.  Cutoffs are tested from the loosest on, up to the first that fails, and strata share
the allowed error, so all promises hold together.  Of the safe cutoffs, the one that best
parts bad from good is used.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.arrow_tasks import filtered
from cohortlens.operators.joins import sized_broadcast
from cohortlens.session import materialize
from cohortlens.sources.tables import table_path

#: Share of a stratum's good documents that its cutoff may reject.
FALSE_REJECTIONS = 0.04
#: Chance that any of the promises fails.
ERROR = 0.05
#: Bad documents that a cutoff must catch for each good one that it costs.
WORTH = 10
LEAST_WORDS = 50
#: Cutoffs of the badness, loosest first.
CUTOFFS = [4 * 0.9 ** i for i in range(38)]
#: 1 where a text has a symbol in 10 words, 30 % of lines (of 10 words each) repeated, 20 % of words repeated, or 10 letters a word.
BADNESS = "greatest(n_symbols / n_words / 0.1, 10 * n_dup_lines / n_words / 0.3, n_repeat_words / n_words / 0.2, word_chars / n_words / 10)"
_SPACE = "\t\n\x0b\x0c\r "


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated(own: Column) -> Column:
    """Words that lie in a window of three that occurs twice or more."""
    def covered(places: Column) -> Column:  # windows' first words, ascending
        gaps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1), p + 3) - p))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def again(found: Column) -> Column:  # windows by hash and place
        twice = F.filter(found, lambda w, i: (w["h"] == F.get(found, i - 1)["h"]) | (w["h"] == F.get(found, i + 1)["h"]))
        return _bind(F.sort_array(F.transform(twice, lambda w: w["i"])), covered)

    windows = F.transform(F.slice(own, 1, F.greatest(F.size(own) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2)).alias("h"), i.alias("i")))
    return _bind(F.sort_array(windows), again)


def with_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    Words are runs of anything but white space; a null text has none.  Columns of these
    names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\t-\r ]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACE, "") != "")
    counts = _bind(words, lambda own: F.struct(
        F.size(own).cast("bigint").alias("n_words"), F.length(F.translate(text, _SPACE, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(_repeated(own), F.lit(0)).cast("bigint").alias("n_repeat_words")))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    # inline() computes the counts once; as plain columns they would be computed again in each later expression.
    return docs.select(*[c for c in docs.columns if c.lower() not in names], F.inline(F.array(counts))) \
        .withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > 50 * n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of ``k`` or fewer of ``n`` at ``p`` each, exactly."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(k + 1)]
    return min(1.0, sum(map(math.exp, logs)))


def safe_cutoffs(labelled: DataFrame, stratum: str = "lang", allowed: float = FALSE_REJECTIONS,
                 error: float = ERROR) -> dict[str | None, float]:
    """The cutoff of each stratum; none where the labels can't prove one safe or it catches nothing.

    ``labelled`` has the columns of ``with_measures``, ``quality`` (1 good, 0 bad) and ``stratum``, of few values.
    """
    beyond = sum((F.when(F.expr(f"double({BADNESS})") > c, 1).otherwise(0) for c in CUTOFFS), F.lit(0))  # cutoffs that reject it
    counted = labelled.where("NOT base_failed AND quality IN (0, 1)") \
        .groupBy(F.col(stratum).alias("stratum"), "quality", beyond.alias("beyond")).count().collect()  # counts for each cutoff
    table = defaultdict(lambda: [[0] * (len(CUTOFFS) + 1), [0] * (len(CUTOFFS) + 1)])
    for r in counted:
        table[r.stratum][r.quality][r.beyond] += r["count"]
    chance, out = error / max(1, len(table)), {}
    for key, (bad, good) in table.items():
        best = 0.0
        for i, cutoff in enumerate(CUTOFFS):
            lost, caught = sum(good[len(CUTOFFS) - i:]), sum(bad[len(CUTOFFS) - i:])
            if not sum(good) or binomial_tail(lost, sum(good), allowed) > chance:
                break
            if caught - WORTH * lost > best:
                best, out[key] = caught - WORTH * lost, cutoff
    return out


def judged(measured: DataFrame, cutoffs: dict[str | None, float], stratum: str = "lang") -> DataFrame:
    """Add ``kept``: the basic rules pass and the text isn't beyond its stratum's cutoff; a stratum without one has the basic rules only."""
    beyond = F.lit(False)
    for value, cutoff in sorted(cutoffs.items(), key=repr):
        beyond = beyond | (F.col(stratum).eqNullSafe(F.lit(value)) & F.expr(f"double({BADNESS}) > {cutoff!r}"))
    return measured.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~beyond))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What every document measures, and whether the rules keep it."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    measured = materialize(with_measures(docs).drop("text"), "text_measures")
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "quality")
    return judged(measured, safe_cutoffs(measured.join(labels, "doc_id"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def of_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject; ``labels`` (doc_id, quality) covers some of them.

    Null, empty and very short texts are rejected.  Repeated rows are judged alike.  A null language
    is a stratum of its own; one without labels has the basic rules only.  An empty table stays empty.
    """
    labelled = docs.select("doc_id", "text", "lang").join(sized_broadcast(labels.select("doc_id", "quality")), "doc_id")
    cutoffs = safe_cutoffs(with_measures(labelled))
    return filtered(docs, lambda d: judged(with_measures(d), cutoffs).where("kept"), ("text", "lang"))
