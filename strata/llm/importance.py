"""Quality rules: word statistics and the likeness of a text to trusted ones.

The words and word pairs of a text are hashed into buckets. One multinomial
over the buckets describes the trusted documents, another the whole corpus.
The mean log-likelihood ratio of a text's n-grams tells which of the two it
resembles, whatever its length; the same threshold decides on every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.keyfilter import key_filter
from strata.llm.storage import stored

BUCKETS = 1 << 14
TRUST_BITS = 1 << 24
LEAST_RATIO = -0.25
LEAST_WORDS = 50
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, "[ \\t-\\r]+"), "")


def tokens_of(text: Column) -> Column:
    """Words and marks of a text in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit("[\\p{L}\\p{N}]+|[^\\s\\p{L}\\p{N}]+"), F.lit(0))


def token_buckets(tokens: str, token: Column, i: Column) -> tuple[Column, Column]:
    """Buckets of a token and of the pair that it begins."""
    bucket = lambda *words: F.hash(*words).bitwiseAND(BUCKETS - 1)
    return bucket(token), bucket(token, F.get(tokens, i + 1))


def hashed_ngrams(tokens: str) -> Column:
    """Buckets of the tokens and of neighbouring pairs."""
    return F.concat(*(F.transform(tokens, lambda token, i: token_buckets(tokens, token, i)[n]) for n in (0, 1)))


def total_weight(tokens: str, weights: Column) -> Column:
    """Sum of the weights of a text's n-grams."""

    def weight(token: Column, i: Column) -> Column:
        own, pair = token_buckets(tokens, token, i)
        return F.get(weights, own) + F.get(weights, pair)

    return F.aggregate(F.transform(tokens, weight), F.lit(0.0), lambda total, value: total + value)


def trust_mark(documents: DataFrame, trusted: DataFrame) -> Column:
    """Whether a row's ``doc_id`` is in ``trusted``; null for the few ids that only a join can tell.

    One filter holds the trusted ids, a second one the other ids that pass the
    first. An id in only one of the two groups needs no join, so its text can
    stay where it is. Both filters keep their size however many ids there are.
    """
    may_be_trusted = key_filter(trusted, "doc_id", TRUST_BITS)("doc_id")
    others = documents.select("doc_id").where(may_be_trusted).join(trusted, "doc_id", "left_anti")
    may_be_other = key_filter(others, "doc_id", TRUST_BITS)("doc_id")
    return F.when(F.col("doc_id").isNull() | ~may_be_trusted, False).when(~may_be_other, True)


def bucket_weights(documents: DataFrame, labels: DataFrame) -> Column:
    """The log-likelihood ratio of every bucket, in their order, as a constant.

    All documents count for the corpus, and all that ``labels`` calls good for
    the trusted side. Without any of these, every ratio is zero.
    """
    good_id = F.col("doc_id").try_cast(documents.schema["doc_id"].dataType).alias("doc_id")  # equal ids need equal hashes
    trusted = stored(labels.where("quality = 1").select(good_id).where("doc_id is not null").distinct(), "trusted_documents")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), trust_mark(documents, trusted).alias("trusted"))
    unsure = rows.where("trusted is null").drop("trusted").join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
    counts = (
        rows.where("trusted is not null")
        .unionByName(unsure)
        .select("trusted", tokens_of(F.col("text")).alias("tokens"))
        .select("trusted", F.explode(hashed_ngrams("tokens")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("seen"), F.count_if("trusted").alias("trusted"))
    )
    buckets = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = buckets.join(counts, "bucket", "left").fillna(0)
    total = F.struct(F.sum("seen").alias("seen"), F.sum("trusted").alias("trusted")).alias("total")
    table = F.sort_array(F.collect_list(F.struct("bucket", "seen", "trusted"))).alias("buckets")

    def ratio(row: Column) -> Column:
        good = (row["trusted"] + 1) / (F.col("total.trusted") + BUCKETS)
        known = F.log(good) - F.log((row["seen"] + 1) / (F.col("total.seen") + BUCKETS))
        return F.when(F.col("total.trusted") > 0, known).otherwise(0.0)

    weights = filled.agg(total, table).select(F.transform("buckets", ratio).alias("weights")).first()["weights"]
    return F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")


def quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Word statistics and verdict for every row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in three-word windows that occur twice or more),
    ``base_failed`` (under 50 words, or more than half of them in repeated
    windows), ``kept`` and the mean log-likelihood ``ratio``. A null text has
    no words and fails. Without trusted documents the ratio rejects nothing.
    Other columns are ignored.
    """
    weights = bucket_weights(documents, labels)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"))
    rows = rows.select("doc_id", "text", words_of(F.col("text")).alias("words"), tokens_of(F.col("text")).alias("tokens"))

    hashed = F.transform("words", lambda word: F.xxhash64(word))
    rows = rows.withColumn("hashes", hashed)
    places = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    window = F.transform(places, lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)))
    rows = rows.withColumn("hashes", window)
    # Most texts repeat no window; only the others are sorted to find where.
    placed = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    some = F.size(F.array_distinct("hashes")) < F.size("hashes")
    rows = rows.withColumn("windows", F.when(some, F.sort_array(placed)).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>")))
    twice = lambda w, i: F.when((w["hash"] == F.get("windows", i - 1)["hash"]) | (w["hash"] == F.get("windows", i + 1)["hash"]), w["at"])
    rows = rows.withColumn("repeats", F.sort_array(F.array_compact(F.transform("windows", twice))))
    covered = F.transform("repeats", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - at, F.lit(3))))

    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    rows = rows.withColumn("lines", lines)
    add = lambda total, value: total + value
    measured = rows.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), add).cast("bigint").alias("n_repeat_words"),
        (total_weight("tokens", weights) / F.greatest(2 * F.size("tokens"), F.lit(1))).alias("ratio"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("ratio") >= LEAST_RATIO)).alias("kept"), "ratio",
    )
