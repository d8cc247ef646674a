"""A multinomial naive Bayes spam filter kept as tables.

Texts become long (doc, token, n) tables; the model is one row per
vocabulary token plus one row (token NULL) holding the class priors.
Classification joins a document's term counts to the model and sums
n * log p per class, so no document-term matrix or dictionary is ever held
in one place, and the vocabulary is never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word tokens: maximal runs of Unicode letters, Unicode digits and underscores.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"

SPAM, HAM = "spam", "ham"
TIE = "needs human classification"


def tokens(text) -> Column:
    """Lower-cased word tokens of a text, in order, repeats kept (empty array for none)."""
    col = F.col(text) if isinstance(text, str) else text
    # A capital sigma at the end of a word would become a final one; each character is lowered by itself.
    return F.regexp_extract_all(F.lower(F.replace(col, F.lit("Σ"), F.lit("σ"))), F.lit(TOKEN_PATTERN), 0)


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per msg_id (repeats are exact copies)."""
    return messages.dropDuplicates(["msg_id"])


def message_tokens(messages: DataFrame) -> DataFrame:
    return unique_messages(messages).select("msg_id", tokens("text").alias("tokens"))


def term_counts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(msg_id, [keep...], token, n): occurrences of each token in each document."""
    keep = keep or []
    exploded = docs.select("msg_id", *keep, F.explode(tokens("text")).alias("token"))
    return exploded.groupBy("msg_id", *keep, "token").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode(tokens("text")).alias("token")).distinct()


def labelled(messages: DataFrame) -> DataFrame:
    return unique_messages(messages).where(F.col("label").isin(SPAM, HAM))


def fit(train: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Model table: (token, p_spam, p_ham) per vocabulary token, and the priors under token NULL.

    Likelihoods are (count in class + alpha) / (class token total + alpha * |V|);
    priors are unsmoothed document shares.  Only the class totals, the
    vocabulary size and the two class document counts reach the driver.
    """
    spark = train.sparkSession
    terms = term_counts(train, ["label"])
    per_token = terms.groupBy("token").agg(
        F.sum(F.when(F.col("label") == SPAM, F.col("n")).otherwise(0)).alias("c_spam"),
        F.sum(F.when(F.col("label") == HAM, F.col("n")).otherwise(0)).alias("c_ham"),
    )
    totals = per_token.agg(
        F.sum("c_spam").alias("n_spam"), F.sum("c_ham").alias("n_ham"), F.count(F.lit(1)).alias("v")
    ).first()
    n_spam, n_ham, v = (totals["n_spam"] or 0), (totals["n_ham"] or 0), totals["v"]
    docs = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_docs = sum(docs.values())
    likelihoods = per_token.select(
        "token",
        ((F.col("c_spam") + alpha) / F.lit(n_spam + alpha * v)).alias("p_spam"),
        ((F.col("c_ham") + alpha) / F.lit(n_ham + alpha * v)).alias("p_ham"),
    )
    priors = spark.createDataFrame(
        [(None, docs.get(SPAM, 0) / n_docs if n_docs else None, docs.get(HAM, 0) / n_docs if n_docs else None)],
        "token string, p_spam double, p_ham double",
    )
    return likelihoods.unionByName(priors)


def classify(docs: DataFrame, model: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """(msg_id, predicted): 'spam', 'ham', or a tie flag when log scores differ by at most ``tolerance``.

    Scores are log prior + sum of n * log p over known tokens; unknown tokens
    are skipped and documents with no known token keep the priors.  The term
    table is aggregated per (document, token) before the join, so a very
    frequent token costs one row per document; Spark broadcasts the model
    when its size allows and otherwise splits skewed token partitions with
    adaptive skew-join handling.
    """
    prior = model.where(F.col("token").isNull()).first()
    log_prior_spam = math.log(prior["p_spam"]) if prior and prior["p_spam"] else float("-inf")
    log_prior_ham = math.log(prior["p_ham"]) if prior and prior["p_ham"] else float("-inf")
    words = model.where(F.col("token").isNotNull()).select(
        "token", F.log("p_spam").alias("l_spam"), F.log("p_ham").alias("l_ham")
    )
    scored = (
        term_counts(docs)
        .join(words, "token")
        .groupBy("msg_id")
        .agg(F.sum(F.col("n") * F.col("l_spam")).alias("s_spam"), F.sum(F.col("n") * F.col("l_ham")).alias("s_ham"))
    )
    every = docs.select("msg_id").join(scored, "msg_id", "left")
    s_spam = F.lit(log_prior_spam) + F.coalesce("s_spam", F.lit(0.0))
    s_ham = F.lit(log_prior_ham) + F.coalesce("s_ham", F.lit(0.0))
    predicted = (
        F.when(F.abs(s_spam - s_ham) <= tolerance, F.lit(TIE))
        .when(s_spam > s_ham, F.lit(SPAM))
        .otherwise(F.lit(HAM))
    )
    return every.select("msg_id", predicted.alias("predicted"))


def class_balance(docs: DataFrame, group: str | None = None) -> DataFrame:
    """Messages and spam share, overall or per value of ``group``."""
    keys = [group] if group else []
    return docs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.avg(F.when(F.col("label") == SPAM, 1.0).otherwise(0.0)).alias("spam_share"),
    )
