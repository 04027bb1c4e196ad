"""Regional jobs: posts labelled with a centre, each region's top words, legends,
maps, summaries, fitted centres and topic mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends import session
from geotrends.functions import geo, text
from geotrends.operators import clustering, features, inference, ingest, terms
from geotrends.operators import topics as topic_ops
from geotrends.plans.common import Tables, bounded_rows, write_parquet

RESULT_COLUMNS = ["tweet_id", "tweet_date", "tweet_text", "tweet_user_name", "lon", "lat",
                  "hashtag_count", "keyword_count", "cluster", "word", "max_count"]

# Posts ordered together when texts are joined in id order.
POSTS_PER_RANGE = 2_000_000


def clustered_posts(t: Tables, centres: list[tuple[int, float, float]]) -> DataFrame:
    """Archived posts with both coordinates, labelled with their nearest centre."""
    feats = features.archive_features(t.post_archive)
    return clustering.assign_clusters(clustering.located(feats), centres)


def cluster_counts(clustered: DataFrame, stop_words: list[str]) -> DataFrame:
    return terms.word_counts(terms.post_words(clustered, stop_words))


def _top_word_posts(spark: SparkSession, clustered: DataFrame, stop_words: list[str], out: str) -> DataFrame:
    """Write the top-word table, then attach it to every post and write the result
    partitioned by cluster; returns the result read back."""
    tops = write_parquet(terms.top_words(cluster_counts(clustered, stop_words)), out + "/top_words")
    joined = terms.attach_top_words(clustered, tops, bounded_rows(tops))
    extra = [c for c in joined.columns if c.startswith("centre_")]
    return write_parquet(joined.select(*RESULT_COLUMNS, *extra), out + "/posts", partition_by=["cluster"])


def regional_top_words_supplied(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived post with its nearest supplied centre and that cluster's top words."""
    t = Tables(spark, folder)
    out = session.run_folder(spark, "regional_top_words")
    return _top_word_posts(spark, clustered_posts(t, t.centres()), t.stop_words(), out)


def regional_top_words(spark: SparkSession, folder: str, k: int = 16, seed: int = 1) -> DataFrame:
    """Fit k location clusters, keep the model and centres, then label posts with the
    nearest fitted centre and attach that cluster's top words and centre."""
    t = Tables(spark, folder)
    out = session.run_folder(spark, "regional_top_words_fitted")
    feats = clustering.located(features.archive_features(t.post_archive))
    model = clustering.fit_kmeans(feats, k=k, seed=seed)
    model.write().save(out + "/model")
    centres = clustering.model_centres(model)
    centre_table = write_parquet(
        clustering.centres_frame(spark, centres).select(
            "cluster", F.col("lon").alias("centre_lon"), F.col("lat").alias("centre_lat")),
        out + "/centres")
    clustered = clustering.assign_clusters(feats, centres).join(F.broadcast(centre_table), "cluster")
    return _top_word_posts(spark, clustered, t.stop_words(), out)


def cluster_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return terms.ranked_word_counts(cluster_counts(clustered_posts(t, t.centres()), t.stop_words()))


def cluster_legend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    clustered = clustered_posts(t, t.centres())
    tops = terms.top_words(cluster_counts(clustered, t.stop_words()))
    posts = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("posts"))
    return terms.legend(tops, posts)


def regional_word_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map markers: position, hover label, cluster and the colour range ``[0, cmax]``."""
    t = Tables(spark, folder)
    out = session.run_folder(spark, "regional_word_map")
    posts = _top_word_posts(spark, clustered_posts(t, t.centres()), t.stop_words(), out)
    cmax = spark.read.parquet(out + "/top_words").agg(F.max("cluster")).first()[0]
    markers = posts.select("lon", "lat", terms.hover_label(posts).alias("label"), "cluster",
                           F.lit(0).alias("cmin"), F.lit(cmax).cast("int").alias("cmax"))
    return write_parquet(markers, out + "/markers")


def regional_daily_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per (cluster, day of the post's date): the words reaching the day's maximum."""
    t = Tables(spark, folder)
    clustered = clustered_posts(t, t.centres())
    date_ok = F.col("tweet_date").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    day = F.to_date(F.when(date_ok, F.try_to_timestamp("tweet_date", F.lit("yyyy-MM-dd HH:mm:ss"))))
    dated = clustered.withColumn("day", day).where(F.col("day").isNotNull())
    counts = terms.word_counts(terms.post_words(dated, t.stop_words(), ["cluster", "day"]), ["cluster", "day"])
    return terms.top_words(counts, ["cluster", "day"]).select(
        "cluster", "day", "word", F.col("max_count").alias("word_count"))


def cluster_distinctive_words(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    out = session.run_folder(spark, "cluster_distinctive_words")
    # Written once: the cluster count and the scores both read it.
    counts = write_parquet(cluster_counts(clustered_posts(t, t.centres()), t.stop_words()), out + "/word_counts")
    return terms.distinctive_words(counts, terms.clusters_with_words(counts), k)


def regional_top_words_fused(spark: SparkSession, folder: str) -> DataFrame:
    """Top words per cluster from the comma-joined document of its texts."""
    t = Tables(spark, folder)
    clustered = clustered_posts(t, t.centres()).where(F.col("tweet_text").isNotNull())
    texts = clustered.select("cluster", "tweet_id", "tweet_text")
    ranges = max(spark.sparkContext.defaultParallelism, texts.count() // POSTS_PER_RANGE + 1)
    stored = write_parquet(terms.with_id_ranges(texts, ranges),
                           session.run_folder(spark, "regional_top_words_fused") + "/texts")
    words = terms.fused_document_words(stored)
    words = words.where(text.not_stop_word("word", t.stop_words()))
    return terms.top_words(terms.word_counts(words))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return clustering.cluster_summary(clustered_posts(t, t.centres()))


def nearest_centre_outliers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return clustering.centre_outliers(clustered_posts(t, t.centres()))


def fit_region_centres(spark: SparkSession, folder: str, k: int = 16, seed: int = 1) -> DataFrame:
    """Fit k location clusters, save the model, and list centres, sizes and cost."""
    t = Tables(spark, folder)
    out = session.run_folder(spark, "fit_region_centres")
    points = clustering.located(features.archive_features(t.post_archive)).select("lon", "lat")
    model = clustering.fit_kmeans(points, k=k, seed=seed)
    model.write().save(out + "/model")
    return clustering.cluster_sizes(points, clustering.model_centres(model), spark)


def label_new_posts(spark: SparkSession, folder: str, model: str | None = None, k: int = 16, seed: int = 1) -> DataFrame:
    """Accepted posts with their region in the cluster model saved at ``model``.

    Without a saved model, one is fitted on the archive and saved first.
    """
    t = Tables(spark, folder)
    if model is None:
        model = session.run_folder(spark, "label_new_posts") + "/model"
        points = clustering.located(features.archive_features(t.post_archive))
        clustering.fit_kmeans(points, k=k, seed=seed).write().save(model)
    lon, lat = geo.split_point("tweet_location")
    posts = ingest.accept_posts(t.raw_statuses, t.terms("default")).select(
        "tweet_id", "tweet_date", "tweet_text", "tweet_user_name", lon.alias("lon"), lat.alias("lat"))
    return clustering.label_with_model(posts, model)


def choose_cluster_count(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(2, 17))) -> DataFrame:
    """The k-means cost for each k, with the relative gain over the previous k."""
    t = Tables(spark, folder)
    points = clustering.located(features.archive_features(t.post_archive)).select("lon", "lat")
    return clustering.cost_curve(points, list(ks), spark=spark)


def cluster_topics(spark: SparkSession, folder: str, topics: int = 8, k: int = 16, seed: int = 1) -> DataFrame:
    """Each fitted location cluster described by its mean topic mix."""
    t = Tables(spark, folder)
    feats = clustering.located(features.archive_features(t.post_archive))
    model = clustering.fit_kmeans(feats, k=k, seed=seed)
    clustered = clustering.assign_clusters(feats, clustering.model_centres(model))
    return topic_ops.cluster_topic_mix(clustered, t.stop_words(), topics=topics, seed=seed)


def infer_cluster_unlocated(spark: SparkSession, folder: str, legend_rank: int = 10) -> DataFrame:
    """English unlocated statuses placed in the cluster whose legend words they share most."""
    t = Tables(spark, folder)
    stop_words = t.stop_words()
    ranked = terms.ranked_word_counts(cluster_counts(clustered_posts(t, t.centres()), stop_words))
    # Written once, so measuring its size and joining it do not both recount the archive.
    legend_words = write_parquet(ranked.where(F.col("word_rank") <= legend_rank).select("cluster", "word"),
                                 session.run_folder(spark, "infer_cluster_unlocated") + "/legend")
    candidates = (ingest.with_location(ingest.with_full_text(t.raw_statuses))
                  .where(ingest.language_is("en") & ingest.not_retweeted()
                         & (F.col("lon").isNull() | F.col("lat").isNull())))
    return inference.best_cluster(candidates, legend_words, stop_words)
