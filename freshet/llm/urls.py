"""URL filters: rules for hosts and paths, and a classifier for the addresses that no rule covers.

The classifier is a logistic regression on hashed character n-grams. Its weights fit into one array
of fixed size, so that scoring a URL is a column expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.storage import bound, table

#: Rules: whose verdict, and a host with the beginning of a path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Labelled addresses to learn from, made up for this purpose: gambling, adult content, pills,
#: trackers and link farms on one side, ordinary sites on the other.
BLOCKED_URLS = """
casino-royal.example.org/play/101  poker-night.example.net/en/20  slots-win.example.org/bonus
bets-today.example.net/free/7  sports-bets.example.org/en/311  lucky-casino.example.com/de/18
jackpot-win.example.net/es/77  free-spins.example.org/fr/912  bingo-bets.example.com/en/5
adult-video.example.org/en/44  adult-chat.example.net/de/9  xxx-cams.example.org/live
hot-adult.example.com/fr/310  porn-tube.example.net/v/881  sex-dates.example.org/en/4
cheap-pills.example.com/buy/3  pills-online.example.org/en/60  cheap-meds.example.net/de/71
diet-pills.example.com/es/15  no-prescription.example.org/pharmacy/2  cheap-viagra.example.net/en/8
ads-server.example.org/click/55  click-track.example.net/r/910  ad-track.example.com/en/12
pixel-track.example.org/fr/3  banner-ads.example.net/show/19  track-ads.example.com/de/40
spam-links.example.net/en/6  link-farm.example.org/page/88  seo-farm.example.com/es/52
content-farm.example.net/fr/73  free-money.example.org/win  free-followers.example.com/en/30
spam-blog.example.org/fr/2  like-farm.example.net/en/90  spam-offers.example.com/de/7
crack-keygen.example.net/download/1  warez-free.example.org/de/14  payday-loans.example.com/en/21
"""
ALLOWED_URLS = """
library.example.org/en/101  www.university.example.net/courses/20  museum.example.org/exhibits
city-news.example.net/local/7  www.weather.example.org/en/311  blog.gardens.example.com/de/18
cooking.example.net/es/77  m.recipes.example.org/fr/912  www.history.example.com/en/5
science.example.org/en/44  archive.example.net/de/9  m.trains.example.org/live
www.schools.example.com/fr/310  music.example.net/v/881  blog.travel.example.org/en/4
hardware.example.com/buy/3  www.physics.example.org/en/60  m.mountains.example.net/de/71
health.example.com/es/15  hospital.example.org/departments/2  blog.books.example.net/en/8
www.council.example.org/meetings/55  m.football.example.net/r/910  theatre.example.com/en/12
blog.painting.example.org/fr/3  www.software.example.net/docs/19  nature.example.com/de/40
www.radio.example.net/en/6  m.astronomy.example.org/page/88  blog.kitchen.example.com/es/52
the-times.example.net/fr/73  www.forum.example.org/threads  m.photos.example.com/en/30
maps.example.net/download/1  blog.languages.example.org/de/14  www.bakery.example.com/en/21
"""

#: Probability from which the classifier blocks; what it doesn't know stays near a half.
LEAST_BLOCKED = 0.75

#: Buckets of hashed n-grams, and the lengths of the n-grams.
BUCKETS, GRAMS = 4096, (3, 4, 5)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty without `://`."""
    pattern = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule whose host is the URL's or a parent of it, and whose path begins the URL's; else null."""
    cases = []
    for _, rule in sorted(rules, key=lambda x: -len(x[1])):
        domain, slash, start = rule.partition("/")
        cases.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), rule))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def gram_buckets(host: Column, path: Column) -> Column:
    """The distinct buckets of the n-grams of host and path, which count apart."""

    def grams(mark: str, text: Column, n: int) -> Column:
        def of(characters: Column) -> Column:
            starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(characters) - n))
            gram = lambda i: F.concat(*(F.coalesce(F.get(characters, i + k), F.lit("")) for k in range(n)))
            return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(mark), gram(i)), F.lit(BUCKETS)).cast("int"))

        return bound(F.split(text, ""), of)

    sides = [grams(mark, F.concat(F.lit(mark), text), n) for mark, text in (("^", host), ("/", path)) for n in GRAMS]
    return F.array_distinct(F.concat(*sides))


def train(labelled: DataFrame, penalty: float = 0.01) -> tuple[list[float], float]:
    """Weights by bucket and intercept, from a small table of url and label (1: block)."""
    buckets = gram_buckets(*host_and_path(F.col("url")))
    dense = bound(buckets, lambda found: F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: F.array_contains(found, i).cast("double")))
    rows = labelled.select(array_to_vector(dense).alias("features"), F.col("label").cast("double").alias("label"))
    model = LogisticRegression(regParam=penalty, standardization=False).fit(rows)
    return model.coefficients.toArray().tolist(), model.intercept


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled addresses: url, label."""
    rows = [("http://" + x, label) for label, text in ((1, BLOCKED_URLS), (0, ALLOWED_URLS)) for x in text.split()]
    urls = F.array(*(F.struct(F.lit(url).alias("url"), F.lit(label).alias("label")) for url, label in rows))
    return spark.range(1, numPartitions=1).select(F.inline(urls))


def judged_urls(pages: DataFrame, weights: list[float], intercept: float, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Per page: page_id, host, path, rule (or null), verdict (allow or block) and score.

    `score` is the classifier's probability of a block, which decides where no rule fits. A null
    URL, or one without `://`, has an empty host and path and is judged on those.
    """
    host, path = host_and_path(F.col("url"))
    table_of_weights = F.lit(np.array(weights))
    total = F.aggregate(gram_buckets(F.col("host"), F.col("path")), F.lit(float(intercept)), lambda s, i: s + F.get(table_of_weights, i))
    verdicts = F.create_map(*(F.lit(x) for verdict, rule in rules for x in (rule, verdict))) if rules else F.create_map(F.lit(""), F.lit(""))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("rule"), (1 / (1 + F.exp(-total))).alias("score"))
    return pages.select("page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], F.when(F.col("score") >= LEAST_BLOCKED, "block").otherwise("allow")).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judged_urls(table(spark, root, "pages"), *train(labelled_urls(spark)))
