"""Default rules and synthetic labelled URLs for bootstrapping the URL filter.

Prefer real labels when available. A model trained on these examples learns only the listed words.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    left,
    lit,
    pmod,
    when,
    xxhash64,
)

from roadflow.llm import corpus
from roadflow.llm.urls import ALLOW, BLOCK, Rule

RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Hostname keywords for gambling, pharma spam, adult and scam sites, and for benign sites.
_UNWANTED_SITES = """
    adult bets betting bonus casino cheap escort free jackpot loans lottery pharma pills poker
    porn replica slots viagra win xxx
""".split()
_ORDINARY_SITES = """
    archive books council garden health history journal kitchen library museum music nature
    news research school science station theatre travel weather
""".split()
# Path segments that indicate phishing, piracy or injected ads on any host, and benign segments.
_UNWANTED_FOLDERS = """
    buy-followers claim-prize confirm-password crack-serial escort-girls free-spins keygen
    no-prescription payday-loan unlock-wallet verify-account warez
""".split()
_ORDINARY_FOLDERS = """
    about-us annual-report article calendar category contact-details customer-service docs
    getting-started help-centre latest-stories opening-hours photo-gallery press-releases
    privacy-policy product-reviews recipes search-results upcoming-events wiki
""".split()
# Random names use fragments of all these keywords, so a substring alone does not get a URL blocked.
_WORD_FRAGMENTS = sorted(
    {
        word[start : start + length]
        for word in _UNWANTED_SITES
        + _ORDINARY_SITES
        + _UNWANTED_FOLDERS
        + _ORDINARY_FOLDERS
        for length in range(2, min(len(word) - 1, 5))
        for start in range(len(word) - length + 1)
    }
)


def generate_synthetic_examples(spark: SparkSession, n_rows: int = 9000) -> DataFrame:
    """Generate ``url`` and ``blocked`` rows, with a sixth blocked by host and a sixth by path.

    Subdomains, TLDs, languages, numbers and random names have the same distribution for both
    labels, and vary enough in length that URL length does not leak the label.
    """

    def hash_bucket(salt: str, n_buckets: int) -> Column:
        return pmod(xxhash64("id", lit(salt)), n_buckets)

    def random_choice(choices: list[str], salt: str) -> Column:
        return corpus.nested_literal(choices, "array<string>")[
            hash_bucket(salt, len(choices))
        ]

    def random_name(salt: str) -> Column:
        fragments = concat(
            *(random_choice(_WORD_FRAGMENTS, f"{salt} {i}") for i in range(6))
        )
        return left(fragments, 4 + hash_bucket(f"{salt} length", 13))

    def sample_word(
        is_blocked: Column, unwanted: list[str], benign: list[str], salt: str
    ) -> Column:
        benign_word = when(
            hash_bucket(f"known {salt}", 2) == 0, random_choice(benign, salt)
        )
        return coalesce(
            when(is_blocked, random_choice(unwanted, salt)),
            benign_word,
            random_name(salt),
        )

    host_blocked = col("id") % 6 == 0
    path_blocked = col("id") % 6 == 1
    site = sample_word(host_blocked, _UNWANTED_SITES, _ORDINARY_SITES, "site")
    affix = random_name("other")
    url = format_string(
        "https://%s%s.example.%s/%s%s/%d",
        random_choice(["", "", "www.", "www.", "m.", "blog."], "subdomain"),
        array(site, concat_ws("-", site, affix), concat_ws("-", affix, site))[
            hash_bucket("form", 3)
        ],
        random_choice(["com", "org", "net"], "ending"),
        random_choice(["", "en/", "de/", "fr/", "es/"], "language"),
        sample_word(path_blocked, _UNWANTED_FOLDERS, _ORDINARY_FOLDERS, "folder"),
        hash_bucket("number", 100_000),
    )
    return spark.range(n_rows).select(
        url.alias("url"), (host_blocked | path_blocked).alias("blocked")
    )
