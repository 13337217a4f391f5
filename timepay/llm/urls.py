"""URL filter: fixed rules for hosts and paths, and a logistic regression for the URLs that no rule covers.

The regression works on hashed character n-grams of host and path.  It learns from a small table of labelled
URLs.  A URL without "://" and a null one have an empty host and path and are judged like any other.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.llm.storage import sample_by_hash

ALLOW, BLOCK = "allow", "block"
#: A rule fits its host and all subdomains where the path starts with the rule's; the longest one counts.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
NGRAM = 4
FEATURES = 1 << 14
#: Labelled URLs used for training, at most about so many.
TRAINING_ROWS = 5_000

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_parts(pages: DataFrame) -> DataFrame:
    """Rows (page_id, host, path): what follows the first "://", the host in lower case, without query and fragment."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.select("page_id", F.translate(part(1), LETTERS, LETTERS.lower()).alias("host"), part(2).alias("path"))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        on_host = (host == rule_host) | host.endswith(f".{rule_host}")
        fits.append(F.when(on_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _ngrams(parts: DataFrame) -> DataFrame:
    """Add the n-grams of host and path; digits count alike."""
    address = F.concat(F.lit("^"), "host", F.regexp_replace("path", "[0-9]", "0"), F.lit("$")).alias("address")
    starts = F.sequence(F.lit(1), F.greatest(F.length("address") - NGRAM + 1, F.lit(1)))
    return parts.select("*", address).withColumn("ngrams", F.transform(starts, lambda i: F.substring("address", i, F.lit(NGRAM))))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Per page: page_id, host, path, rule and verdict.

    ``labelled`` has url and verdict.  If all its verdicts are alike, URLs without a rule get that one; if it is empty, they are allowed.
    """
    hashed = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True)
    rules = RULES if rules is None else rules
    sample = sample_by_hash(labelled.where(F.col("verdict").isin(ALLOW, BLOCK)), "url", TRAINING_ROWS)
    parts = with_parts(pages)
    parts = parts.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    known = [row.verdict for row in sample.select("verdict").distinct().collect()]
    if len(known) < 2:
        guessed = parts.withColumn("guess", F.lit(known[0] if known else ALLOW))
    else:
        table = hashed.transform(_ngrams(with_parts(sample.select(F.col("verdict").alias("page_id"), "url"))))
        table = table.select("features", (F.col("page_id") == BLOCK).cast("double").alias("label"))
        model = LogisticRegression(maxIter=30, regParam=0.01).fit(table)
        scored = model.transform(hashed.transform(_ngrams(parts)))
        guessed = scored.withColumn("guess", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW))
    decided = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.col("guess"))
    return guessed.select("page_id", "host", "path", "rule", decided.alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URLs of a folder's ``pages``; those that a rule decides serve as the labelled table."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    ruled = with_parts(pages.select(F.col("url").alias("page_id"), "url")).select(
        F.col("page_id").alias("url"), rule_of(F.col("host"), F.col("path"), RULES).alias("rule"))
    verdict = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in RULES.items()))
    return judge_urls(pages, ruled.select("url", verdict.alias("verdict")))
