"""URL filtering with an inverted index of rules, using native Spark expressions.

Each rule is compiled to a regular expression and indexed by whichever of its literal tokens is
least frequent in the URLs. URLs are joined to the index by token, so only a few candidate rules are
evaluated per URL, regardless of the size of the rule list.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.corpus import stored, unwrap_source, wrap_source
from cartwheel.operators.skew import lookup

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as advertising, gambling, adult content or spam.
BLOCKED_HOST_WORDS = (
    *("ads", "adserver", "tracker"),
    *("casino", "poker", "bets", "betting"),
    *("adult", "porn", "xxx", "escort"),
    *("spam", "pills", "viagra", "warez"),
)
# Patterns for pages with no original text content, by category.
BLOCKED_PAGE_PATTERNS = {
    "account": ("/wp-login.php^", "/wp-admin/", "/user/login^", "/oauth/authorize^"),
    "shopping": (
        "/checkout/cart^",
        "^add-to-cart=",
        "/wishlist/add^",
        "/product/compare^",
    ),
    "search": ("/search^*q=", "/tag/*/page/", "/category/*/page/", "/author/*/page/"),
    "endless": ("/calendar/*^month=", "^replytocom=", "^jsessionid=", "^sort=*&order="),
    "wiki": ("^action=edit^", "^action=history^", "^diff=*&oldid=", "/wiki/special:"),
    "redirect": ("/redirect^*url=", "/out.php^", "/aff/click^", "/adclick^"),
    "advert": ("/ads/banner^", "/ad/frame^", "/pagead/", "/pixel.gif^", "/track/open^"),
    "machine": (
        "/xmlrpc.php^",
        "/wp-json/",
        "/feed/rss^",
        "/sitemap.xml^",
        "/cdn-cgi/",
    ),
    "spam": (
        "^buy-*-online^",
        "^cheap-*-pills^",
        "^free-download-*-crack^",
        "^payday-loans^",
    ),
}
# Allowlist for false positives of the blocklists above.
ALLOWED_PAGE_PATTERNS = (
    "||adult-education^",
    "||adult-learning^",
    "/docs/*/wp-json/",
    "/docs/*/oauth/",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_TOKEN = "[a-z0-9]+"
# A pattern token is guaranteed to be a complete URL token only between two literal separators.
_REQUIRED_TOKEN = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``host``, ``path`` and ``verdict``.

    A site rule matches its host and all subdomains when the URL path starts with the rule's path.
    Site rules take precedence over pattern rules, and the longest one wins. Rules without a host
    or verdict are ignored.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    path_regex = F.when(path == "", F.lit(r"(?=[/?#]|\z)")).otherwise(
        _escape_regex(path)
    )
    return sites.filter(F.col("host") != "").select(
        F.concat(host, path).alias("rule"),
        F.lit(True).alias("is_site"),
        "verdict",
        F.concat(F.lit(r"\A(?:[^/?#]*\.)?"), _escape_regex(host), path_regex).alias(
            "regex"
        ),
        F.concat(
            _tokens(host, _TOKEN), _tokens(_ascii_lower(path), _REQUIRED_TOKEN)
        ).alias("tokens"),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile Adblock-style rules from rows of ``pattern`` and ``verdict``.

    A pattern can match anywhere in the URL after ``://``, ignoring ASCII case. ``*`` matches any
    text, and ``^`` matches a non-alphanumeric character or the end of the URL. A leading ``||``
    anchors the pattern to the start of a word in the host. Among patterns, allow takes precedence
    over block, then the longest wins. Rules without a pattern or verdict are ignored.
    """
    pattern = _ascii_lower(F.col("pattern"))
    is_host_anchored = pattern.startswith("||")
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|\|", ""))
    body = F.replace(body, F.lit(r"\*"), F.lit(".*"))
    body = F.replace(body, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\z)"))
    prefix = F.when(is_host_anchored, F.lit(r"(?is)\A(?:[^/?#]*[._-])?")).otherwise(
        F.lit("(?is)")
    )
    return patterns.filter(F.col("pattern") != "").select(
        F.col("pattern").alias("rule"),
        F.lit(False).alias("is_site"),
        "verdict",
        F.concat(prefix, body).alias("regex"),
        _tokens(pattern, _REQUIRED_TOKEN).alias("tokens"),
    )


def default_rules(spark: SparkSession) -> DataFrame:
    """Return the default pattern rules, which block unwanted hosts and non-content pages."""
    blocked = chain(
        (f"||{word}^" for word in BLOCKED_HOST_WORDS), *BLOCKED_PAGE_PATTERNS.values()
    )
    verdicts = {
        **dict.fromkeys(blocked, BLOCK),
        **dict.fromkeys(ALLOWED_PAGE_PATTERNS, ALLOW),
    }
    verdict_map = F.map_from_arrays(
        F.lit(list(verdicts)), F.lit(list(verdicts.values()))
    )
    return compile_pattern_rules(
        spark.range(1).select(F.explode(verdict_map).alias("pattern", "verdict"))
    )


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``verdict`` and the highest-priority matching rule to each page.

    ``rules`` is a union of compiled rules. The match is reported in ``rule`` for a site rule and in
    ``pattern`` otherwise. Unmatched URLs are allowed, and block wins a tie in priority. A null URL,
    or one without ``://``, has an empty host and path and matches no rule. The output has exactly
    one row per input row, but duplicate URLs are evaluated only once. URLs are never truncated.
    Other columns pass through unless a result column has the same name.

    A rule with no required token, such as ``popup``, cannot be indexed and runs on every URL.
    """
    url = F.coalesce(F.col("source.url"), F.lit(""))
    url_regex = r"(?s)://([^/?#]*)([^?#]*)(.*)"
    parsed = wrap_source(pages).select(
        "source",
        _ascii_lower(F.regexp_extract(url, url_regex, 1)).alias("host"),
        F.regexp_extract(url, url_regex, 2).alias("path"),
        F.regexp_extract(url, url_regex, 3).alias("rest"),
    )
    parsed = parsed.withColumn("address", F.concat("host", "path", "rest"))

    # The empty token is the join key for rules that have no required token.
    tokens = F.array_union(
        _tokens(_ascii_lower(F.col("address")), _TOKEN), F.array(F.lit(""))
    )
    addresses = stored(
        parsed.filter(F.col("address") != "").select("address").distinct()
    )
    url_tokens = addresses.select("address", F.explode(tokens).alias("token"))
    matches = lookup(
        url_tokens, index_rules(rules, url_tokens), ["token"], "inner"
    ).filter(F.regexp_like("address", "regex"))

    is_allow_pattern = ~F.col("is_site") & (F.col("verdict") == ALLOW)
    priority = F.struct(
        "is_site",
        is_allow_pattern.alias("excepted"),
        F.length("rule"),
        "verdict",
        "rule",
    )
    best_matches = stored(
        matches.groupBy("address").agg(F.max(priority).alias("winner"))
    )
    is_site = F.col("winner.is_site")
    rule_name = F.col("winner.rule")
    return unwrap_source(
        lookup(parsed, best_matches, ["address"]),
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.when(is_site, rule_name),
            "verdict": F.coalesce("winner.verdict", F.lit(ALLOW)),
            "pattern": F.when(~is_site, rule_name),
        },
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its ``token`` with the lowest frequency in ``url_tokens``."""
    rule_columns = ["rule", "is_site", "verdict", "regex"]
    rule_tokens = rules.filter(F.col("verdict").isNotNull()).select(
        *rule_columns, F.explode_outer("tokens").alias("token")
    )
    rule_tokens = rule_tokens.withColumn("token", F.coalesce("token", F.lit("")))
    token_counts = rule_tokens.join(
        url_tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    return stored(token_counts.groupBy(*rule_columns).agg(rarest_token.alias("token")))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _tokens(text: Column, token_regex: str) -> Column:
    return F.regexp_extract_all(text, F.lit(token_regex), 0)


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
