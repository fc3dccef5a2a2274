"""Quality classifier learned from overlapping heuristics instead of hand labels.

Each heuristic labeller votes good (true), bad (false) or abstains (null).
Expectation-maximisation estimates from their agreement how often each labeller votes which
way on good and on bad documents, and how common good ones are. It needs only the number of
documents per vote pattern, at most 3 ** labellers rows. The posterior of a document's votes
is its weak label. On a bounded sample of documents these labels train a linear scorer over
hashed word shapes, which then judges every document by its whole text. Each sampled document
counts as good and as bad, weighted by its posterior, so doubtful ones teach little.

A word's shape has one ``A``, ``a`` or ``0`` for each run of capitals, small letters or
digits; a word said several times in a row becomes ``=``. A null or empty text has no shapes
and gets the score of the intercept alone. If no sampled document is more likely good than bad, or
none bad than good, the weak label itself is the score.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import let, staged, with_ids, words

#: Labeller -> SQL over the measurements: true votes good, false votes bad, null abstains.
LABELLERS = {
    "length": "case when n_words < 3 then false when n_words >= 100 then true end",
    "symbols": "case when 10 * n_symbols > n_words then false when 50 * n_symbols < n_words then true end",
    "variety": "case when n_words < 20 then null when 4 * n_distinct < n_words then false when 2 * n_distinct > n_words then true end",
    "stutter": "case when n_words < 20 then null when 10 * n_stuttered > n_words then false when 50 * n_stuttered < n_words then true end",
    "capitals": "case when 2 * n_capitals > n_letters then false when 10 * n_capitals < n_letters then true end",
    "letters": "case when n_words < 3 then null when 5 * n_lettered < 4 * n_words then false when 20 * n_lettered > 19 * n_words then true end",
    "marked_words": "case when n_words < 3 then null when 10 * n_marked > n_words then false when 50 * n_marked < n_words then true end",
    "sentences": "case when n_words < 20 then null when 200 * n_ends < n_words then false when 50 * n_ends > n_words then true end",
}
SAMPLE = 5_000
FEATURES = 1 << 16
States = dict[str, dict[bool | None, float]]


def votes(docs: DataFrame) -> DataFrame:
    """doc_id and one vote column per labeller."""
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", text.alias("text"), words(text).alias("words")).select(
        "doc_id", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.size(F.filter("words", lambda word: word.rlike(r"\p{L}"))).alias("n_lettered"),
        F.size(F.filter(F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next")), lambda pair: pair["words"] == pair["next"])).alias("n_stuttered"),
        F.size(F.filter("words", lambda word: word.rlike(r"[^\p{L}\p{M}\p{N}]{3}|^[^\p{L}\p{M}\p{N}]+$"))).alias("n_marked"),
        F.length(F.array_join("words", "")).alias("n_letters"),
        F.regexp_count("text", F.lit(r"[.?]")).alias("n_ends"))
    return measured.select("doc_id", *[F.expr(rule).alias(name) for name, rule in LABELLERS.items()])


def vote_weights(patterns: list[tuple[tuple[bool | None, ...], int]], rounds: int = 50) -> tuple[float, States]:
    """The log odds of a good document, and what each labeller's vote adds to them.

    Starts from the guess that a document with a bad vote is bad. Counts are smoothed, so a
    labeller that never votes one way adds a finite weight.
    """
    chances = {pattern: 0.01 if False in pattern else 0.99 for pattern, _ in patterns}
    for _ in range(rounds):
        good = 1 + sum(n * chances[p] for p, n in patterns)
        bad = 1 + sum(n * (1 - chances[p]) for p, n in patterns)
        weights: States = {name: {None: 0.0} for name in LABELLERS}  # an abstention says nothing
        for k, name in enumerate(LABELLERS):
            seen = {(vote, kind): 1 + sum(n * abs(1 - kind - chances[p]) for p, n in patterns if p[k] is vote)
                    for vote in (True, False) for kind in (0, 1)}
            for vote in (True, False):
                share = [seen[vote, kind] / (seen[True, kind] + seen[False, kind]) for kind in (0, 1)]
                weights[name][vote] = math.log(share[1] / share[0])
        prior = math.log(good / bad)
        for pattern in chances:
            odds = prior + sum(weights[name][vote] for name, vote in zip(LABELLERS, pattern))
            chances[pattern] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return prior, weights


def weak_label(prior: float, weights: States) -> Column:
    """The posterior probability of good text as a column over the votes."""
    odds = F.lit(prior)
    for name, of_vote in weights.items():
        odds = odds + F.when(F.col(name), of_vote[True]).when(~F.col(name), of_vote[False]).otherwise(of_vote[None])
    return 1 / (1 + F.exp(-odds))


def shapes(docs: DataFrame, features: int) -> DataFrame:
    """doc_id and the hashed set of word shapes."""
    text = F.array_join(let(words(F.col("text")), lambda said: F.transform(said, lambda word, i: F.when(
        (word == F.get(said, i - 1)) | (word == F.get(said, i + 1)), "=").otherwise(word))), " ")
    for letters, mark in ((r"\p{Lu}+", "A"), (r"[\p{L}&&[^\p{Lu}]]+", "a"), (r"\p{N}+", "0")):
        text = F.regexp_replace(text, letters, mark)
    split = docs.select("doc_id", F.array_distinct(words(text)).alias("shapes"))
    return HashingTF(numFeatures=features, binary=True, inputCol="shapes", outputCol="features").transform(split)


def fit_scorer(docs: DataFrame, labels: DataFrame, sample: int, features: int) -> LogisticRegressionModel | None:
    """A linear scorer fitted on the ``sample`` documents that come first by the hash of their id."""
    chosen = staged(labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id")).limit(sample)
                    .select("doc_id", "weak_label"), "weak-labels")
    if chosen.select(F.col("weak_label") > 0.5).distinct().count() < 2:
        return None
    texts = with_ids(docs.select("doc_id", "text"), chosen)
    both = F.inline(F.array(F.struct(F.lit(1.0).alias("label"), F.col("weak_label").alias("weight")),
                            F.struct(F.lit(0.0).alias("label"), (1 - F.col("weak_label")).alias("weight"))))
    training = staged(shapes(texts, features).join(chosen, "doc_id").select("features", both), "training-set")
    return LogisticRegression(maxIter=20, regParam=0.001, weightCol="weight").fit(training)


def classify(docs: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> DataFrame:
    """doc_id, score (probability of good text) and kept (score of at least 0.5)."""
    voted = staged(votes(docs), "votes")
    counted = voted.groupBy(*LABELLERS).count().collect()
    label = weak_label(*vote_weights([(tuple(row)[:-1], row["count"]) for row in counted]))
    model = fit_scorer(docs, voted.select("doc_id", label.alias("weak_label")), sample, features)
    if model is None:
        scored = voted.select("doc_id", label.alias("score"))
    else:
        scored = model.transform(shapes(docs, features)).select("doc_id", vector_to_array("probability")[1].alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)
