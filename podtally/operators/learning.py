"""Learned labels for agents the catalog does not match.

Agents are turned into token features on Spark (lower-cased alphanumeric
words plus the product name before the first ``/``), hashed into a sparse
vector, and fed to Spark ML models trained on the agents the catalog does
label.  Training and scoring run on the distinct-agent table, which is far
smaller than the request log, and both are distributed Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import UNKNOWN
from ..functions.text import is_blank
from ..session import stored_copy
from .agents import AgentCatalog, agent_counts

FEATURES = 1 << 18
TRAIN_PERCENT = 80
SEED = 42


def agent_tokens(ua: Column) -> Column:
    """Token list of an agent: alphanumeric words (lower-cased) and the
    product name before the first ``/`` marked with ``p:``."""
    words = F.filter(F.split(F.lower(ua), "[^a-z0-9]+"), lambda w: F.length(w) > 0)
    product = F.concat(F.lit("p:"), F.lower(F.substring_index(ua, "/", 1)))
    return F.array_union(words, F.array(product))


def _labelled_agents(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    agents = agent_counts(events).withColumn("_agent", F.col("user_agent"))
    with_match = agents.withColumn("_priority", catalog.first_match())
    labelled = catalog.with_labels(with_match).withColumn("tokens", agent_tokens(F.col("user_agent")))
    return stored_copy(labelled.drop("_agent"), "labelled-agents")  # read by every fit and by the scoring


def _held_out(ua: Column) -> Column:
    """Deterministic pseudo-random 20% of agents, by hash of the text."""
    return F.pmod(F.xxhash64(ua, F.lit(SEED)), F.lit(100)) >= TRAIN_PERCENT


def bot_agent_classifier(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """Bot probability for held-out labelled agents (``held_out`` true) and
    for every agent no pattern matches (``held_out`` false).

    Labelled agents are non-blank agents some pattern matches, labelled by
    the catalog's bot flag; 80% of them train a logistic regression."""
    agents = _labelled_agents(events, catalog)
    matched = agents.where(F.col("_priority").isNotNull() & ~is_blank(F.col("user_agent")))
    labelled = matched.withColumn("label", F.col("bot").cast("double")).withColumn("_test", _held_out(F.col("user_agent")))
    train = labelled.where(~F.col("_test"))
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)
    model = Pipeline(
        stages=[hashing, LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0)]
    ).fit(train)
    to_score = labelled.where("_test").select("user_agent", "tokens", F.lit(True).alias("held_out")).unionByName(
        agents.where(F.col("_priority").isNull()).select("user_agent", "tokens", F.lit(False).alias("held_out"))
    )
    scored = model.transform(to_score)
    return scored.select(
        "user_agent", "held_out", vector_to_array("probability").getItem(1).alias("bot_probability")
    )


ATTRIBUTES = ("app", "device", "os")


def app_guess_for_unknown_agents(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """Guessed app, device and OS (with the model's confidence) for agents
    the catalog does not recognise (not a bot, app and OS unknown), learned
    by naive Bayes from the agents whose attribute the catalog knows."""
    agents = _labelled_agents(events, catalog)
    unknown = agents.where(~F.col("bot") & (F.col("app") == UNKNOWN) & (F.col("os") == UNKNOWN))
    known = agents.where(~F.col("bot"))
    guesses = unknown.select("user_agent", "events", "tokens")
    for attr in ATTRIBUTES:
        train = known.where(F.col(attr) != UNKNOWN).select("tokens", F.col(attr).alias("_target"))
        indexer = StringIndexer(inputCol="_target", outputCol="label", handleInvalid="skip").fit(train)
        hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)
        bayes = NaiveBayes(modelType="multinomial", smoothing=0.1)
        model = Pipeline(stages=[hashing, bayes]).fit(indexer.transform(train))
        to_label = IndexToString(inputCol="prediction", outputCol=f"{attr}_guess", labels=indexer.labelsArray[0])
        scored = to_label.transform(model.transform(guesses))
        guesses = scored.select(
            *guesses.columns,
            f"{attr}_guess",
            F.array_max(vector_to_array("probability")).alias(f"{attr}_confidence"),
        )
    return guesses.select(
        "user_agent", "events",
        *[c for attr in ATTRIBUTES for c in (f"{attr}_guess", f"{attr}_confidence")],
    )
