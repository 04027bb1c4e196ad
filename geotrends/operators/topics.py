"""Topic mixes of location clusters, from an LDA model over post words."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.functions import text


# Words are told apart by a hash with so many values, which bounds the model however many words there are.
WORD_GROUPS = 1 << 18


def word_group(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_GROUPS)).cast("string")


def cluster_topic_mix(clustered: DataFrame, stop_words: list[str], topics: int = 8, seed: int = 1,
                      max_iter: int = 10, top_terms: int = 5) -> DataFrame:
    """Per (cluster, topic): the mean topic weight of the cluster's posts and the topic's
    top terms.

    Posts become bags of non-stop words, none of which is left out; the online LDA optimizer
    fits ``topics`` topics in distributed mini-batches. Rare words may share a group, which the
    most used of them names.
    """
    words = F.filter(text.cleaned_words("tweet_text"), lambda w: text.not_stop_word(w, stop_words))
    words = F.coalesce(words, F.array().cast("array<string>"))
    docs = clustered.select("cluster", words.alias("words")).where(F.size("words") > 0)
    grouped = docs.select("cluster", F.transform("words", word_group).alias("groups"))
    vectorizer = CountVectorizer(inputCol="groups", outputCol="tf", vocabSize=WORD_GROUPS).fit(grouped)
    tf = vectorizer.transform(grouped)
    model = LDA(k=topics, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="tf").fit(tf)
    mix = model.transform(tf).select("cluster", vector_to_array("topicDistribution").alias("mix"))
    weights = (mix.select("cluster", F.posexplode("mix").alias("topic", "w"))
               .groupBy("cluster", "topic").agg(F.avg("w").alias("weight")))
    described = [(int(r.topic), [vectorizer.vocabulary[i] for i in r.termIndices])
                 for r in model.describeTopics(top_terms).collect()]
    wanted = sorted({group for _, groups in described for group in groups})
    counts = (docs.select(F.explode("words").alias("word")).withColumn("group", word_group("word"))
              .where(F.col("group").isin(wanted)).groupBy("group", "word").agg(F.count(F.lit(1)).alias("n")))
    names = {r.group: r.word for r in counts.groupBy("group").agg(F.max_by("word", F.struct("n", "word")).alias("word")).collect()}
    described = [(topic, [names[group] for group in groups]) for topic, groups in described]
    terms = clustered.sparkSession.createDataFrame(described, "topic int, top_terms array<string>")
    return (weights.join(F.broadcast(terms), "topic")
            .select("cluster", F.col("topic").cast("int").alias("topic"), "weight", "top_terms"))
