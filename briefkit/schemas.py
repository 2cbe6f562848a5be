"""Declared schemas of the landed tables.

Every reader passes one of these to ``spark.read.schema(...)`` so that a
change in the files surfaces as an error instead of a silently different
inferred type.  All timestamps are instants (``TimestampType``); jobs compute
UTC calendar dates from them explicitly and never rely on the session zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StructType([
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
    ])),
])

WEB_EVENTS = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("geo", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ])),
    T.StructField("traffic_source", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("source", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("url_to_image", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

NEWS_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# One element of a search response's "articles" array, as sent by the API.
# publishedAt stays text here and is converted explicitly, so that a bad
# value becomes NULL instead of failing the whole response.
RESPONSE_ARTICLE = T.StructType([
    T.StructField("source", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("content", T.StringType()),
])

RESPONSE_PAYLOAD = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("totalResults", T.LongType()),
    T.StructField("articles", T.ArrayType(RESPONSE_ARTICLE)),
])

ARTICLE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

JUDGED_ARTICLES = T.StructType([
    T.StructField("judged_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("seen", T.BooleanType()),
    T.StructField("raw", T.BinaryType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("recipients", T.ArrayType(T.StringType())),
    T.StructField("frequency", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ALLOWED_SENDERS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

TOPIC_TERMS = T.StructType([T.StructField("term", T.StringType())])

OUTLET_DOMAINS = T.StructType([T.StructField("domain", T.StringType())])

TABLES = {
    "web_events": WEB_EVENTS,
    "articles": ARTICLES,
    "news_responses": NEWS_RESPONSES,
    "article_replies": ARTICLE_REPLIES,
    "judged_articles": JUDGED_ARTICLES,
    "messages": MESSAGES,
    "subscriptions": SUBSCRIPTIONS,
    "allowed_senders": ALLOWED_SENDERS,
    "topic_terms": TOPIC_TERMS,
    "outlet_domains": OUTLET_DOMAINS,
}
