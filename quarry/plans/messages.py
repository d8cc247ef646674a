"""Text-message jobs: tokens, vocabulary, the naive Bayes spam filter and a TSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import naive_bayes as nb
from quarry.operators import splits
from quarry.session import cut_lineage, load, run_path
from quarry.sources import delimited


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sms_messages")


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each message."""
    return nb.message_tokens(messages(spark, data_dir))


def message_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens of the labelled corpus."""
    return nb.vocabulary(nb.labelled(messages(spark, data_dir)))


def message_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token in each message."""
    return nb.term_counts(nb.unique_messages(messages(spark, data_dir)))


def naive_bayes_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """The spam filter model over all labelled messages: priors and smoothed likelihoods."""
    return nb.fit(nb.labelled(messages(spark, data_dir)), alpha)


def naive_bayes_classify(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Every distinct message classified by the model fitted on all labelled messages."""
    msgs = messages(spark, data_dir)
    model = cut_lineage(nb.fit(nb.labelled(msgs), alpha))
    return nb.classify(nb.unique_messages(msgs), model)


def spam_filter_train_eval(
    spark: SparkSession, data_dir: str, ratio: float = 0.8, seed: int = 1, report: str | None = None
) -> DataFrame:
    """Exact seeded 80/20 split, training on the larger part; class balance and test accuracy.

    The class balance of the whole corpus is written next to the per-split report.
    """
    docs = nb.labelled(messages(spark, data_dir))
    split = cut_lineage(splits.exact_split(docs, ["msg_id"], ratio, seed))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = cut_lineage(nb.fit(train))
    predicted = nb.classify(test, model)
    accuracy = (
        test.select("msg_id", "label")
        .join(predicted, "msg_id")
        .agg(F.avg(F.when(F.col("label") == F.col("predicted"), 1.0).otherwise(0.0)).alias("accuracy"))
        .select(F.lit("test").alias("split"), "accuracy")
    )
    balance = nb.class_balance(split, "split")
    result = balance.join(accuracy, "split", "left").select("split", "n_messages", "spam_share", "accuracy")
    report = report or run_path(spark, data_dir, "reports", "spam_filter_balance")
    nb.class_balance(docs).select(F.lit("all").alias("split"), "n_messages", "spam_share").unionByName(
        balance.select("split", "n_messages", "spam_share")
    ).write.mode("overwrite").parquet(report)
    return result


def sms_tsv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write 'label TAB text' lines without a header and read them back with quoting off."""
    path = path or run_path(spark, data_dir, "exports", "sms_tsv")
    delimited.write_tsv(messages(spark, data_dir).select("label", "text"), path)
    return delimited.read_tsv(spark, path, "label string, text string")


# DuckDB statements stating what the text queries return.
_MSGS = "(SELECT DISTINCT * FROM sms_messages)"
_TOKENS = f"SELECT msg_id, label, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}_]+') AS tokens FROM {_MSGS}"

MESSAGE_TOKENS_SQL = f"SELECT msg_id, tokens FROM ({_TOKENS})"

MESSAGE_VOCABULARY_SQL = f"""
SELECT DISTINCT unnest(tokens) AS token FROM ({_TOKENS}) WHERE label IN ('ham', 'spam')
"""

MESSAGE_TERM_COUNTS_SQL = f"""
WITH e AS (SELECT msg_id, unnest(tokens) AS token FROM ({_TOKENS}))
SELECT msg_id, token, COUNT(*) AS n FROM e GROUP BY 1, 2
"""

NAIVE_BAYES_FIT_SQL = f"""
WITH d AS (SELECT * FROM ({_TOKENS}) WHERE label IN ('ham', 'spam')),
e AS (SELECT label, unnest(tokens) AS token FROM d),
c AS (SELECT token, COUNT(*) FILTER (WHERE label = 'spam') AS cs, COUNT(*) FILTER (WHERE label = 'ham') AS ch
      FROM e GROUP BY 1),
t AS (SELECT SUM(cs) AS ns, SUM(ch) AS nh, COUNT(*) AS v FROM c)
SELECT token, (cs + 1) / (ns + v) AS p_spam, (ch + 1) / (nh + v) AS p_ham FROM c, t
UNION ALL
SELECT NULL, COUNT(*) FILTER (WHERE label = 'spam') / COUNT(*), COUNT(*) FILTER (WHERE label = 'ham') / COUNT(*) FROM d
"""

NAIVE_BAYES_CLASSIFY_SQL = f"""
WITH m AS ({NAIVE_BAYES_FIT_SQL}),
p AS (SELECT ln(p_spam) AS ls, ln(p_ham) AS lh FROM m WHERE token IS NULL),
d AS (SELECT msg_id, tokens FROM ({_TOKENS})),
e AS (SELECT msg_id, unnest(tokens) AS token FROM d),
s AS (SELECT e.msg_id, SUM(ln(m.p_spam)) AS ss, SUM(ln(m.p_ham)) AS sh FROM e JOIN m ON m.token = e.token GROUP BY 1),
f AS (SELECT d.msg_id, p.ls + COALESCE(s.ss, 0) AS a, p.lh + COALESCE(s.sh, 0) AS b FROM d CROSS JOIN p LEFT JOIN s USING (msg_id))
SELECT msg_id, CASE WHEN abs(a - b) <= 1e-9 THEN 'needs human classification' WHEN a > b THEN 'spam' ELSE 'ham' END
  AS predicted
FROM f
"""

SMS_TSV_ROUND_TRIP_SQL = "SELECT label, text FROM sms_messages"
