"""URL filter: rules for hosts and paths, and boosted trees where no rule fits.

The trees see only the spelling of a URL: its length and depth, the shares of
digits and marks, the entropy of its characters, the number of parameters, and
how often its top-level domain occurs and how often rules block it. They learn
from URLs that a rule has judged.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

# Host and path prefix with their verdict.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
SAMPLE_ROWS = 20_000
SUFFIX_BUCKETS = 1024
FEATURES = ["length", "host_length", "depth", "labels", "digits", "marks", "entropy", "parameters", "suffix_seen", "suffix_blocked"]


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), capitals, capitals.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` or a parent domain and begins ``path``, with its verdict."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        own = (F.col("host") == domain) | F.col("host").endswith("." + domain)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(own & F.col("path").startswith(slash + rest), found))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(rows: DataFrame) -> DataFrame:
    """``rows`` with the features of ``url``, ``host`` and ``path`` that need no statistics."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda letter: (F.length(url) - F.length(F.replace(url, letter, F.lit("")))) / size
    count = lambda text, letters: F.length(text) - F.length(F.translate(text, letters, ""))
    parts = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.when(F.length(c) > 0, share(c)).otherwise(1.0))
    return rows.withColumns(
        {
            "length": F.length(url),
            "host_length": F.length("host"),
            "depth": count(F.col("path"), "/"),
            "labels": count(F.col("host"), "."),
            "digits": count(url, "0123456789") / size,
            "marks": count(url, "-_%~+") / size,
            "entropy": F.aggregate(parts, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
            "parameters": count(url, "=&"),
            "suffix": F.pmod(F.hash(F.substring_index("host", ".", -1)), F.lit(SUFFIX_BUCKETS)),
        }
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, sample: int = SAMPLE_ROWS) -> DataFrame:
    """Verdict for every row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the ``score`` for blocking.

    ``rule`` is null where none fits; the trees then decide, and block from a
    score of 0.5. They are fitted on at most ``sample`` URLs that a rule has
    judged, picked by a hash. If those all have the same verdict, it holds for
    the rest too; without any the rest is allowed. Null and malformed URLs
    have an empty host and path. Other columns are ignored.
    """
    host, path = url_parts()
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"))
    rows = rows.withColumns({"host": host, "path": path}).withColumn("match", matching_rule(rules))
    rows = lexical_features(rows)

    rows = rows.withColumn("blocked", F.when(F.col("match").isNotNull(), (F.col("match.verdict") == "block").cast("double")))
    counts = rows.groupBy("suffix").agg(F.count("*").alias("n"), F.count("blocked").alias("judged"), F.sum("blocked").alias("blocked")).collect()
    usual = sum(row["blocked"] or 0 for row in counts) / max(sum(row["judged"] for row in counts), 1)
    seen, share = [0.0] * SUFFIX_BUCKETS, [usual] * SUFFIX_BUCKETS
    for row in counts:
        seen[row["suffix"]] = row["n"] ** 0.5
        share[row["suffix"]] = ((row["blocked"] or 0) + 2 * usual) / (row["judged"] + 2)
    table = pages.sparkSession.createDataFrame([(seen, share)], "seen array<double>, share array<double>")
    of_suffix = lambda column: F.get(table.select(column).scalar(), F.col("suffix"))
    rows = rows.withColumns({"suffix_seen": of_suffix("seen"), "suffix_blocked": of_suffix("share")})

    known = stored(rows.where("match is not null").orderBy(F.xxhash64("url"), "page_id").limit(sample).drop("match"), "labelled_urls")
    verdicts = [row["blocked"] for row in known.select("blocked").distinct().collect()]
    if len(verdicts) < 2:
        scored = rows.withColumn("score", F.lit(verdicts[0] if verdicts else 0.0))
    else:
        gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(labelCol="blocked", maxIter=15, maxDepth=4, seed=7)
        # Half of the URLs hide their suffix, as those of suffixes without a rule do.
        hidden = F.when(F.pmod(F.xxhash64("url", F.lit("hide")), F.lit(2)) == 0, usual).otherwise(F.col("suffix_blocked"))
        train = gather.transform(known.withColumn("suffix_blocked", hidden)).select("features", "blocked").coalesce(4)
        model = trees.fit(train)
        scored = model.transform(gather.transform(rows))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    own = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", own).alias("verdict"), "score"
    )
