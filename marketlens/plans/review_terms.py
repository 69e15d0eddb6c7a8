"""Words that mark one-star reviews, per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import translate_category
from marketlens.sources.raw import read_raw_tables

WORD = "[\\p{L}\\p{M}]+"
# Chi-squared with one degree of freedom exceeds this with a probability of 5%.
SIGNIFICANT = 3.841


def log_likelihood_ratio(a: Column, b: Column, n1: Column, n2: Column) -> Column:
    """Dunning's statistic for a word that ``a`` of ``n1`` and ``b`` of ``n2`` texts have; empty cells add 0."""
    n, having = n1 + n2, a + b
    cells = [(a, n1 * having), (b, n2 * having), (n1 - a, n1 * (n - having)), (n2 - b, n2 * (n - having))]
    parts = [F.when(seen > 0, seen * F.log(seen * n / expected)).otherwise(0.0) for seen, expected in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


def marking_words(texts: DataFrame) -> DataFrame:
    """Words that are significantly more frequent in the bad texts of a category than in its other ones.

    ``texts`` has category, bad (boolean) and words (distinct per text). The words of a category are ranked
    by their log-likelihood ratio. A category needs both bad and other texts.
    """
    groups = texts.groupBy("category").agg(F.count_if("bad").alias("n1"), F.count_if(~F.col("bad")).alias("n2"))
    words = texts.select("category", "bad", F.explode("words").alias("word")).groupBy("category", "word")
    words = words.agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("other_reviews"))
    found = words.where("bad_reviews > 0").join(groups.where("n1 > 0 AND n2 > 0"), "category")
    ratio = log_likelihood_ratio(*[F.col(c) for c in ("bad_reviews", "other_reviews", "n1", "n2")])
    found = found.withColumn("log_likelihood", ratio).where("bad_reviews * n2 > other_reviews * n1")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("log_likelihood"), "word")).cast("bigint")
    found = found.where(F.col("log_likelihood") > SIGNIFICANT).withColumn("rank", rank)
    return found.select("category", "word", "bad_reviews", "other_reviews", "log_likelihood", "rank")


def bad_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that mark one-star reviews in each category."""
    raw = read_raw_tables(spark, data_dir, ("order_reviews", "order_items", "products", "category_translation"))
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    reviews = raw["order_reviews"].select(
        "review_id", "order_id", (F.col("review_score") == 1).alias("bad"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(f"({WORD})"))).alias("words"),
    ).where("size(words) > 0").dropDuplicates(["review_id", "order_id"])
    sold = raw["order_items"].select("order_id", "product_id").distinct().join(raw["products"], "product_id", "left")
    sold = translate_category(sold, raw["category_translation"], target_col="category").select("order_id", "category").distinct()
    return marking_words(reviews.join(sold, "order_id"))


BAD_REVIEW_TERMS_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, order_id, review_score = 1 AS bad, list_distinct(regexp_extract_all(
             lower(concat_ws(' ', review_comment_title, review_comment_message)), '[\p{L}\p{M}]+')) AS words
           FROM order_reviews),
c AS (SELECT DISTINCT order_id, coalesce(product_category_name_english, p.product_category_name, 'Unknown') AS category
      FROM order_items LEFT JOIN products p USING (product_id)
      LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
x AS (SELECT category, bad, words FROM (SELECT DISTINCT ON (review_id, order_id) * FROM r WHERE len(words) > 0) JOIN c USING (order_id)),
n AS (SELECT category, count(*) FILTER (WHERE bad) AS n1, count(*) FILTER (WHERE NOT bad) AS n2 FROM x GROUP BY 1),
w AS (SELECT category, word, count(*) FILTER (WHERE bad) AS a, count(*) FILTER (WHERE NOT bad) AS b
      FROM (SELECT category, bad, unnest(words) AS word FROM x) GROUP BY 1, 2),
cells AS (SELECT category, word, a, b, n1, n2, unnest([
            {'o': a, 'e': n1 * (a + b) / (n1 + n2)}, {'o': b, 'e': n2 * (a + b) / (n1 + n2)},
            {'o': n1 - a, 'e': n1 * (n1 + n2 - a - b) / (n1 + n2)}, {'o': n2 - b, 'e': n2 * (n1 + n2 - a - b) / (n1 + n2)}]) AS cell
          FROM w JOIN n USING (category) WHERE n1 > 0 AND n2 > 0 AND a / n1 > b / n2),
g AS (SELECT category, word, a, b, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS ll
      FROM cells GROUP BY ALL HAVING ll > 3.841)
SELECT category, word, a AS bad_reviews, b AS other_reviews, ll AS log_likelihood,
       row_number() OVER (PARTITION BY category ORDER BY round(ll, 9) DESC, word) AS rank FROM g
"""
