"""Filter pages by their address: listed rules first, a model of what addresses look like for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm._common import ascii_lower, let, read_table, stored

#: Rules as host and path, which hold for subdomains and longer paths too.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Bound of the training sample, in addresses.
SAMPLE_URLS = 20_000
#: So many addresses of each verdict are in it at least, or all if there are fewer.
LEAST_OF_VERDICT = 1_000
TREES, DEPTH = 15, 3
#: Suffixes of fewer than one in ``2 ** RAREST`` sites count as equally rare, so at most that many are told apart.
RAREST = 12
#: An address is blocked from the score on at which so large a share of sample addresses, unseen by the model, were rightly blocked.
LEAST_PRECISION = 0.85


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty for null and for text without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, null if none does."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def with_features(pages: DataFrame) -> DataFrame:
    """``pages(url, host, path)`` with what can be counted in the address alone."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda mark: (F.length(url) - F.length(F.replace(url, mark, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, mark: total - let(share(mark), lambda s: F.when(s > 0, s * F.log2(s)).otherwise(0.0)))
    count = lambda text, marks: F.length(text) - F.length(F.regexp_replace(text, marks, ""))
    return pages.withColumns({
        "url_chars": F.length(url).cast("double"), "host_chars": F.length("host").cast("double"), "host_parts": count(F.col("host"), "[.]").cast("double"),
        "depth": count(F.col("path"), "/").cast("double"), "digit_share": count(url, "[0-9]") / size, "hyphens": count(F.col("host"), "-").cast("double"),
        "parameters": count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "=").cast("double"), "entropy": entropy, "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
    })


FEATURES = ["url_chars", "host_chars", "host_parts", "depth", "digit_share", "hyphens", "parameters", "entropy", "suffix_chars", "suffix_rarity"]


def suffix_rarity(hosts: DataFrame) -> DataFrame:
    """``(suffix, suffix_rarity)``: how many times the sites of a suffix must be doubled to make up all sites of ``hosts``.

    A site is the last two parts of a host. The figure is a whole number, the same for suffixes of like spread, and says
    nothing of verdicts, so the model can't learn a suffix's verdict by heart. Suffixes of ``RAREST`` and more are left out.
    """
    sites = hosts.select(F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"), F.regexp_extract("host", r"([^.]*[.]?[^.]*)$", 1).alias("site")).distinct()
    counts = stored(hosts.sparkSession, sites.groupBy("suffix").count(), "suffixes")
    total = counts.agg(F.sum("count")).first()[0] or 0
    doublings = F.floor(F.log2(F.lit(total) / F.col("count"))).cast("double")
    return counts.select("suffix", doublings.alias("suffix_rarity")).where(F.col("suffix_rarity") < RAREST)


def blocking_score(judged: DataFrame) -> float:
    """The lowest score from which on ``LEAST_PRECISION`` of the addresses in ``(score, label)`` are blocked ones; above 1 if there is none.

    One more address that isn't is added, so that a handful of them proves nothing.
    """
    found, blocked, count = 2.0, 0, 0
    scores = judged.groupBy("score").agg(F.sum("label").alias("blocked"), F.count("*").alias("count")).collect()  # no more than the sample
    for row in sorted(scores, reverse=True):
        blocked, count = blocked + row.blocked, count + row["count"]
        if blocked >= LEAST_PRECISION * (count + 1):
            found = row.score
    return found


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` per row: the rule's verdict where one fits, else that of the model.

    The model is a set of gradient-boosted trees over features of the address. It learns from a sample of about
    ``SAMPLE_URLS`` distinct addresses that the rules judge. Halves of the sample are judged by a model of the other
    half first, which shows from what score on blocking is right; if the addresses don't tell, all others are allowed.
    Null addresses have an empty host and path and are judged by the model like any other.
    """
    host, path = host_and_path(F.col(url_column))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    listed = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules), F.lit(None).cast("string")) if rules else F.lit(None).cast("string")
    rows = rows.withColumn("listed", listed)
    judged = stored(spark, rows.where("listed IS NOT NULL").select("url", "host", "path", "listed").distinct(), "judged-urls")
    drawn = lambda of, n: of.orderBy(F.xxhash64("url"), "url").limit(n)
    chosen = drawn(judged, SAMPLE_URLS)
    for verdict in ("allow", "block"):
        chosen = chosen.union(drawn(judged.where(F.col("listed") == verdict), LEAST_OF_VERDICT))
    sample = with_features(chosen.distinct().orderBy(F.xxhash64("url"), "url")).withColumn("label", (F.col("listed") == "block").cast("double"))
    sample = stored(spark, sample.coalesce(1), "labelled-urls")
    if sample.select("label").distinct().count() < 2:
        return _result(rows.withColumn("guess", F.lit("allow")), id_column)
    known = suffix_rarity(rows)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def encoded(data: DataFrame) -> DataFrame:
        found = data.join(F.broadcast(known), "suffix", "left").fillna(RAREST, ["suffix_rarity"])  # at most 2 ** RAREST rows
        return assembler.transform(found.withColumn("suffix_chars", F.length("suffix").cast("double")))

    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1)
    scored = lambda model, data: model.transform(data).withColumn("score", vector_to_array("probability")[1])
    labelled = encoded(sample).select("features", "label", F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2)).alias("half")).cache()
    halves = [scored(trees.fit(labelled.where(F.col("half") != half)), labelled.where(F.col("half") == half)).select("score", "label") for half in (0, 1)]
    least = blocking_score(halves[0].union(halves[1]))
    model = trees.fit(labelled)
    labelled.unpersist()
    return _result(scored(model, encoded(with_features(rows))).withColumn("guess", F.when(F.col("score") >= least, "block").otherwise("allow")), id_column)


def _result(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("listed", "guess").alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(spark, read_table(spark, tables_dir, "pages"))
