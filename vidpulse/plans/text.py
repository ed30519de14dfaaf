"""Text jobs over comments and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import text as TX
from vidpulse.operators.clean import current_videos, distinct_comments, drop_comment_headers
from vidpulse.plans.features import build_model_table
from vidpulse.sources.tables import load_table


def score_comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon-rule sentiment of every distinct comment's text."""
    comments = distinct_comments(drop_comment_headers(load_table(spark, root, "comments")), ["video_id", "text"])
    lex = load_table(spark, root, "sentiment_lexicon")
    # (cid, fetched_at) identifies a row, so video_id rides along as a key instead of a join back
    return TX.score_sentiment(comments, ["cid", "fetched_at", "video_id"], "text", lex)


def score_description_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon-rule sentiment of each current video's description; blank
    text is neutral; rows without a valid id are skipped."""
    cur = current_videos(load_table(spark, root, "videos"), ["video_id", "description"])
    lex = load_table(spark, root, "sentiment_lexicon")
    return TX.score_sentiment(cur, ["video_id"], "description", lex, blank_neutral=True)


def language_profiles(spark: SparkSession, root: str) -> DataFrame:
    return TX.fit_language_profiles(load_table(spark, root, "lang_samples"))


def detect_description_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each current video's description, from profiles fitted on
    the labelled samples; null for blank descriptions."""
    cur = current_videos(load_table(spark, root, "videos"), ["video_id", "description"])
    return TX.detect_language(cur, "video_id", "description", language_profiles(spark, root))


def english_model_table(spark: SparkSession, root: str) -> DataFrame:
    """Model-table rows of videos whose description is detected as English."""
    en = detect_description_language(spark, root).filter(F.col("desc_lang") == "en").select("video_id")
    return build_model_table(spark, root).join(en, "video_id", "left_semi")


def classify_comment_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct comment classified negative, neutral or positive with
    probabilities by a bag-of-words model whose weights are the lexicon's
    word valences; blank text is labelled empty. The text column is dropped."""
    from vidpulse.operators.classify import classify_text, lexicon_model_factory
    lex = load_table(spark, root, "sentiment_lexicon").filter(F.col("kind") == "word")
    TX.small_lexicon_rows(lex)  # its words become the model's weights on every task
    valences = {r["token"]: r["valence"] for r in lex.select("token", "valence").collect()}
    comments = distinct_comments(drop_comment_headers(load_table(spark, root, "comments")), ["video_id", "text"])
    return classify_text(comments.select("cid", "fetched_at", "video_id", "text"), "text",
                         lexicon_model_factory(valences), ["negative", "neutral", "positive"])
