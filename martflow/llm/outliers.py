"""Quality rules: fixed limits, and a robust test for documents unlike the others of their kind.

Every document is described by a vector of transformed text statistics. For
each language and source a minimum-covariance-determinant estimate finds the
centre and spread of the most compact three quarters of the documents, so junk
cannot widen the limits that should reject it. Documents too far from that
centre by Mahalanobis distance are rejected. The fewer documents an estimate
rests on, the more its distances are shrunk, so small groups are judged mildly
and never by the limits of another group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.common import SPACES, WORD, join_side, let, row_mark, stored

SYMBOLS = "#*$%&|<>"
# Smallest spread of each part of the vector that counts: statistics that are
# zero in nearly all documents would else reject every document where they aren't.
LEAST_SPREAD = {"word_length": 0.12, "symbols": 0.055, "dup_lines": 0.2, "repeats": 0.2}
# Share of a group's documents that the estimate rests on.
CORE = 0.75


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty.

    n_words; word_chars: code points in words; n_symbols: characters of
    ``SYMBOLS``; n_lines; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words within three-word windows that occur at least twice.
    """
    text = F.coalesce(text, F.lit(""))

    def repeat_words(words: Column) -> Column:
        def windows(hashes: Column) -> Column:
            heads = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
            return F.transform(heads, lambda h, i: F.xxhash64(h, hashes[i + 1], hashes[i + 2]))

        def covered(marks: Column) -> Column:
            ordered = F.sort_array(F.transform(marks, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
            again = let(ordered, lambda o: F.filter(o, lambda m, i: (
                (m["h"] == F.get(o, i + 1)["h"]) | (m["h"] == F.get(o, i - 1)["h"]))))
            places = F.sort_array(F.transform(again, lambda m: m["i"]))
            start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
            return F.aggregate(places, start, lambda a, i: F.struct(
                i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])

        return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows),
                   lambda marks: F.when(F.size(F.array_distinct(marks)) == F.size(marks), 0).otherwise(covered(marks)))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        repeat_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        worded = F.filter(lines, lambda line: F.length(F.ltrim(line, F.lit(SPACES))) > 0)
        return F.struct(F.size(lines).alias("n_lines"),
                        let(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).alias("n_dup_lines"))

    n_symbols = F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))
    return F.struct(let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words).alias("words"),
                    let(F.split(text, "\n"), of_lines).alias("lines"), n_symbols.alias("n_symbols"))


def features() -> dict[str, Column]:
    """The vector: each statistic as a share or mean, transformed to a steadier spread."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log1p(F.col("word_chars") / words),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _moments(names: Sequence[str]) -> list[Column]:
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    return ([F.count(F.lit(1)).alias("core_rows")] + [F.avg(n).alias(f"mean_{n}") for n in names]
            + [F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs])


def _with_distance(rows: DataFrame, estimates: DataFrame, names: Sequence[str]) -> DataFrame:
    """Adds d2, the squared Mahalanobis distance, by forward substitution through the Cholesky factor.

    With m documents behind an estimate of p statistics, d2 is shrunk by m / (m + p).
    """
    factor: dict[tuple[str, str], str] = {}
    side = estimates
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"cov_{a}_{b}")
            for c in names[:j]:
                rest = rest - F.col(factor[a, c]) * F.col(factor[b, c])
            least = F.lit(LEAST_SPREAD[a] ** 2)
            factor[a, b] = f"l_{a}_{b}"
            side = side.withColumn(factor[a, b], F.sqrt(F.greatest(rest, F.lit(0.0)) + least) if a == b
                                   else rest / F.col(factor[b, b]))
    kept = ["kind", "core_rows", *[f"mean_{n}" for n in names], *factor.values()]
    joined = rows.join(join_side(stored(side.select(*kept), "estimates")), "kind")
    solved: list[str] = []
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b, z in zip(names[:i], solved):
            rest = rest - F.col(factor[a, b]) * F.col(z)
        solved.append(f"z_{a}")
        joined = joined.withColumn(f"z_{a}", rest / F.col(factor[a, a]))
    shrunk = F.col("core_rows") / (F.col("core_rows") + len(names))
    return joined.withColumn("d2", shrunk * sum((F.col(z) * F.col(z) for z in solved), F.lit(0.0))).select(*rows.columns, "d2")


def robust_distances(rows: DataFrame, names: Sequence[str], steps: int = 3) -> DataFrame:
    """``rows`` (with a column kind) plus d2 by the kind's minimum-covariance-determinant estimate.

    The first core is the documents nearest the median, each part scaled by its
    own spread. Every step estimates centre and covariance from the core, then takes
    the nearest documents as the new core, which never raises the determinant.
    """
    middle = rows.groupBy("kind").agg(*[F.percentile_approx(n, F.lit(0.5), F.lit(1000)).alias(f"mid_{n}") for n in names])
    near = sum((F.pow((F.col(n) - F.col(f"mid_{n}")) / LEAST_SPREAD[n], 2) for n in names), F.lit(0.0))
    ranked = rows.join(join_side(stored(middle, "middles")), "kind").select(*rows.columns, near.alias("d2"))
    for _ in range(steps):
        limits = stored(ranked.groupBy("kind").agg(F.percentile_approx("d2", F.lit(CORE), F.lit(1000)).alias("limit")), "limits")
        core = ranked.join(join_side(limits), "kind").where(F.col("d2") <= F.col("limit"))
        ranked = _with_distance(rows, core.groupBy("kind").agg(*_moments(names)), names)
    return ranked


def _kind(rows: DataFrame) -> DataFrame:
    """Adds kind: language and source, each of which may be null."""
    text = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    return rows.withColumn("kind", F.concat_ws("\n", text("lang"), text("source")))


def judge(docs: DataFrame, cutoff: float = 21.0, min_words: int = 50, max_repeat_percent: int = 50,
          id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, lang, source, statistics, base_failed, distance and kept.

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` % of them in repeated three-word windows. Of the
    others, those whose squared distance exceeds ``cutoff`` are rejected; only they
    shape the estimates. Null texts count as empty; null languages and sources are
    groups of their own; repeated rows are judged each.
    """
    stats = docs.select(F.col(id_column).alias("doc_id"), F.col("lang").alias("lang"), F.col("source").alias("source"),
                        text_statistics(F.col("text")).alias("s"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stats.select("doc_id", "lang", "source", *[F.col(f"s.{c}").cast("long").alias(c.split(".")[-1]) for c in (
        "words.n_words", "words.word_chars", "n_symbols", "lines.n_lines", "lines.n_dup_lines", "words.n_repeat_words")])
    measured = stored(measured.withColumn("base_failed", failed), "statistics")
    vector = features()
    passed = stored(_kind(measured.where(~F.col("base_failed")).withColumns(vector)), "vectors")
    judged = robust_distances(passed, list(vector)).select(*measured.columns, F.sqrt("d2").alias("distance"),
                                                           (F.col("d2") <= cutoff).alias("kept"))
    rejected = measured.where("base_failed").select("*", F.lit(None).cast("double").alias("distance"),
                                                    F.lit(False).alias("kept"))
    return judged.unionByName(rejected)


def keep_good(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns. Rows with a null or repeated id are judged each."""
    mark = row_mark(id_column, "lang", "source", "text")
    verdicts = judge(docs.select(mark.alias("doc_id"), "lang", "source", "text"), **options)
    bad = join_side(stored(verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("_rejected")).distinct(), "rejected"))
    return docs.join(bad, mark == bad["_rejected"], "left_anti")
