"""Labels of web pages as spam or not, from what the page itself shows.

A page is spam if its text is made of a few words over and over, or if most of it is link text. It is clean if it has
running text with neither trait. Pages between the two, or with little text, get no label. The labels are meant for
learning which addresses lead to spam, where a wrong label costs more than a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.text import ascii_lower, words
from civicfeed.sources.tables import read_table

MIN_WORDS = 50
# Distinct words, in hundredths of those expected: all of a short text's words, 10 * sqrt(n) of n words in longer ones.
STUFFED_BELOW = 30
VARIED_FROM = 60
# Words inside links, in hundredths of all words.
LINKS_FROM = 50
LINKS_BELOW = 25
HIDDEN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
LINK_TEXT = r"(?is)<a\b[^<>]*>(.*?)(?:</a>|\z)"


def visible_words(html: Column) -> Column:
    return words(ascii_lower(F.regexp_replace(html, "<[^<>]*>", " ")))


def label_pages(pages: DataFrame) -> DataFrame:
    """For every row of ``pages`` (page_id, html): n_words, n_distinct, n_link_words and ``spam``.

    ``spam`` is true, false, or null where the page does not tell. A null or empty page has no words and no label.
    Tags that never close count as text.
    """
    shown = pages.select("page_id", F.regexp_replace(F.coalesce("html", F.lit("")), HIDDEN, " ").alias("shown"))
    links = F.array_join(F.regexp_extract_all("shown", F.lit(LINK_TEXT), F.lit(1)), " ")
    counted = shown.select("page_id", visible_words(F.col("shown")).alias("words"), F.size(visible_words(links)).alias("n_link_words")).select(
        "page_id", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"), "n_link_words")
    variety = 100 * F.col("n_distinct") / F.least(F.col("n_words"), 10 * F.sqrt("n_words"))
    linked = 100 * F.col("n_link_words") / F.col("n_words")
    return counted.withColumn("spam", F.when(F.col("n_words") < MIN_WORDS, None)
                              .when((variety < STUFFED_BELOW) | (linked >= LINKS_FROM), True)
                              .when((variety >= VARIED_FROM) & (linked < LINKS_BELOW), False))


def page_labels_query(spark: SparkSession, base: str) -> DataFrame:
    """Every page's label with the counts behind it."""
    return label_pages(read_table(spark, base, "pages", "page_id", "html"))
