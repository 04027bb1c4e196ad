"""The map job run live: accepted posts with their region, and each region's current top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.functions import geo, text
from geotrends.operators import ingest, terms
from geotrends.operators.clustering import assign_clusters
from geotrends.plans.common import Tables
from geotrends.sources import sinks
from geotrends.sources.schemas import POST_COLUMNS
from geotrends.sources.tables import stream_table
from geotrends.streaming.runner import StreamFolders, per_batch, read_output, run

REGION_POST = ("tweet_id bigint, tweet_date string, tweet_text string, tweet_user_name string, "
               "tweet_location array<double>, cluster int")
LEGEND = "cluster int, top_words array<string>, max_count bigint, posts bigint"


def start_region_posts(status_stream: DataFrame, keywords: list[str], centres: list[tuple[int, float, float]],
                       folders: StreamFolders, available_now: bool = True):
    """Append accepted posts with their nearest centre to ``posts``, each delivery once."""
    lon, lat = geo.split_point("tweet_location")
    posts = ingest.accept_posts(status_stream, keywords).withColumn("lon", lon).withColumn("lat", lat)
    writer = (assign_clusters(posts, centres).select(*POST_COLUMNS, "cluster").writeStream
              .format("parquet").outputMode("append").option("path", folders.out("posts")))
    return run(writer, folders.checkpoint + "/posts", available_now)


def running_word_counts(posts: DataFrame, stop_words: list[str]) -> DataFrame:
    """``(cluster, word, n)`` over all posts so far; the null word counts the posts themselves."""
    words = F.filter(text.cleaned_words(text.clean_text("tweet_text")), lambda w: text.not_stop_word(w, stop_words))
    no_words = F.array().cast("array<string>")
    marked = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(words, no_words))
    return (posts.select("cluster", F.explode(marked).alias("word"))
            .groupBy("cluster", "word").agg(F.count(F.lit(1)).alias("n")))


def merged_legend(changed: DataFrame, previous: DataFrame) -> DataFrame:
    """The legend after a batch, from the counts it changed and the legend before it.

    Counts never decrease: the larger of two counts is the newer one, and a word that neither
    changed nor was at the top before cannot be at the top now.
    """
    counted = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("word"), F.col("posts").alias("n"))),
                       F.transform("top_words", lambda w: F.struct(w.alias("word"), F.col("max_count").alias("n"))))
    known = previous.select("cluster", F.inline(counted))
    newest = changed.unionByName(known).groupBy("cluster", "word").agg(F.max("n").alias("word_count"))
    posts = newest.where(F.col("word").isNull()).select("cluster", F.col("word_count").alias("posts"))
    return terms.legend(terms.top_words(newest.where(F.col("word").isNotNull())), posts)


def start_legend(post_stream: DataFrame, stop_words: list[str], folders: StreamFolders, available_now: bool = True):
    """After each micro-batch, replace the published ``legend``.

    The legend of every batch is kept under its batch id and the next one starts from it, so a
    batch that runs again gives the same legend.
    """
    legends, published = folders.out("legends"), folders.out("legend")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = (spark.read.schema(LEGEND).parquet(f"{legends}/batch_id={batch_id - 1}") if batch_id
                    else spark.createDataFrame([], LEGEND))
        sinks.write_batch_parquet(merged_legend(batch, previous), legends, batch_id)
        sinks.overwrite_snapshot(spark.read.schema(LEGEND).parquet(f"{legends}/batch_id={batch_id}"), published)

    writer = (running_word_counts(post_stream, stop_words).writeStream.outputMode("update")
              .foreachBatch(per_batch(publish)))
    return run(writer, folders.checkpoint + "/legend", available_now)


def live_region_legend(spark: SparkSession, folder: str, set_name: str = "default",
                       target: str | None = None) -> DataFrame:
    """Each region's most used words and number of posts, kept current over a stream of statuses.

    Accepted posts are stored with their region first; the legend then follows the stored posts.
    Called again with the same ``target``, both continue with what came since.
    """
    t = Tables(spark, folder)
    folders = StreamFolders(spark, "live_region_legend", target)
    start_region_posts(stream_table(spark, folder, "raw_statuses"), t.terms(set_name), t.centres(), folders)
    posts = spark.readStream.schema(REGION_POST).parquet(folders.out("posts"))
    start_legend(posts, t.stop_words(), folders)
    return read_output(spark, folders.out("legend"), LEGEND)
