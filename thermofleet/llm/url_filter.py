"""Allow or block pages by URL, using rules first and multinomial naive Bayes as the fallback.

The classifier tokenizes a URL into the words of its segmented host and its path. Crawls are rarely
labeled, so by default it is weakly supervised on the crawl itself: hosts that contain a *seed word*
are labeled as blocked, and the model learns the other words that such sites use.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.frames import as_text
from thermofleet.llm.host_words import learn_lexicon, letter_runs, segment_hosts
from thermofleet.plans.joins import lookup_join, salted_join
from thermofleet.plans.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Words found in the hostnames of gambling, adult, drug, advertising, fraud and piracy sites.
SEED_WORDS = (
    *(
        "casino",
        "casinos",
        "poker",
        "bets",
        "betting",
        "gambling",
        "roulette",
        "jackpot",
        "slots",
    ),
    *("adult", "porn", "xxx", "escort", "nude", "erotic"),
    *("pills", "viagra", "cialis", "steroids"),
    *("ads", "adserver", "popunder", "clickbait"),
    *("spam", "scam", "phishing", "malware", "payday"),
    *("warez", "keygen", "torrent"),
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The prior log-odds of being blocked, and the ``weight`` of each ``word_hash``."""

    prior: float
    weights: DataFrame


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seed_words: Sequence[str] = SEED_WORDS,
    model: UrlModel | None = None,
) -> DataFrame:
    """Classify each page by ``url``; ``html`` is only used to learn the host segmentation lexicon.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict``, the
    URL's ``words`` and the classifier's log-odds as ``block_odds``. If no rule matches, pages with
    positive log-odds are blocked. Ties between equally long rules go to the first.

    A URL that is null or has no ``://`` gets an empty host and path, and is scored with the prior.
    Every row is classified, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns an empty result.
    """
    urls = materialize(
        extract_url_words(pages, learn_lexicon(pages, seed_words)).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    if model is None:
        seeds = F.lit(list(seed_words)).cast("array<string>")
        model = train_url_model(
            urls.withColumn("blocked", F.arrays_overlap("host_words", seeds))
        )
    words = urls.select("row", F.explode("words").alias("word"))
    word_hashes = words.select("row", F.xxhash64("word").alias("word_hash"))
    weight_sums = (
        lookup_join(word_hashes, model.weights, "word_hash")
        .groupBy("row")
        .agg(F.sum("weight").alias("evidence"))
    )
    log_odds = model.prior + F.zeroifnull("evidence")
    rule = _longest_matching_rule(rules)
    verdict = F.coalesce(rule["verdict"], F.when(log_odds > 0, BLOCK).otherwise(ALLOW))
    return urls.join(weight_sums, "row", "left").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "words",
        log_odds.alias("block_odds"),
    )


def extract_url_words(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokenize URLs, returning ``page_id``, ``host``, ``path``, ``host_words`` and ``words``."""
    url = F.coalesce(as_text("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    segmented_hosts = materialize(segment_hosts(urls, lexicon))
    host_words = F.coalesce("words", F.array())
    return salted_join(urls, segmented_hosts, ["host"], "left").select(
        *urls.columns,
        host_words.alias("host_words"),
        F.concat(host_words, letter_runs(F.lower("path"))).alias("words"),
    )


def train_url_model(examples: DataFrame, smoothing: float = 0.1) -> UrlModel:
    """Train naive Bayes on the ``words`` of the examples with a non-null ``blocked`` label.

    Each class is smoothed in proportion to its size. Otherwise every rare word would favour the
    minority class, and a word seen only on allowed pages could get a page blocked.
    """
    per_class = examples.groupBy("blocked").agg(F.count("*"), F.sum(F.size("words")))
    sizes = {
        blocked: (n_urls, n_words) for blocked, n_urls, n_words in per_class.collect()
    }
    (pos_urls, pos_words), (neg_urls, neg_words) = (
        sizes.get(b, (0, 0)) for b in (True, False)
    )
    floor = smoothing / max(pos_words + neg_words, 1)
    pos_likelihood = F.count_if("blocked") / max(pos_words, 1) + floor
    neg_likelihood = F.count_if(~F.col("blocked")) / max(neg_words, 1) + floor
    weights = (
        examples.select("blocked", F.explode("words").alias("word"))
        .groupBy(F.xxhash64("word").alias("word_hash"))
        .agg(F.log(pos_likelihood / neg_likelihood).alias("weight"))
    )
    return UrlModel(math.log((pos_urls + 1) / (neg_urls + 1)), materialize(weights))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        matches = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        outcome = F.struct(
            F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
        )
        cases.append(F.when(matches, outcome))
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))
