"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A URL such as http://a.b.net/x/y is expanded into every host suffix (a.b.net,
b.net, net) combined with every folder prefix of its path (/, /x/). Rules are
keyed the same way, so matching is an equi-join on a short hash prefix. Full
digests and the rule's whole path are then compared, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import LOWER, UPPER

PREFIX_HEX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty for null or text without "://"."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _folders(path: Column, most: int) -> Column:
    """The empty prefix and the first `most` prefixes of a path that end in "/"."""
    parts = F.slice(F.split(path, "/"), 1, most + 1)
    ends = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(F.lit("")),
                    F.transform(ends, lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))


def _suffixes(host: Column, most: int) -> Column:
    """The suffixes of a host with at most `most` labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                       lambda n: F.array_join(F.slice(labels, -n, n), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", default: str = "allow") -> DataFrame:
    """Judges each row's url: returns the id, url, host, path, rule and verdict.

    rules has host, path and verdict. A rule fits its host and all subdomains
    when the URL's path starts with the rule's path; the longest rule string
    wins, then the longer host, then "block". Without a fitting rule, `rule`
    is null and the verdict is `default`. Null URLs and texts that are no URL
    have an empty host and path. Repeated rows stay; other columns are left out.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select(F.col(id_column), F.col("url"), host.alias("host"), path.alias("path"))

    keyed = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
             .select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                     F.col("verdict").alias("rule_verdict"))
             .withColumn("folder", F.regexp_extract("rule_path", r"^(.*/)?", 0))
             .withColumn("rule_digest", _digest(F.concat("rule_host", "folder")))
             .withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_HEX_DIGITS)))
    # No URL expression deeper than the deepest rule can match one.
    depth = keyed.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("folder", "/")) - 1)).first()
    most_labels, most_folders = depth[0] or 1, depth[1] or 0

    # Each distinct host and path is matched once, however many pages share it.
    expressions = (judged.select("host", "path").distinct()
                   .select("host", "path", F.explode(_suffixes(F.col("host"), most_labels)).alias("suffix"))
                   .select("host", "path", "suffix", F.explode(_folders(F.col("path"), most_folders)).alias("folder"))
                   .select("host", "path", _digest(F.concat("suffix", "folder")).alias("digest"))
                   .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS)))
    # Rows meet on the short prefix. Digests are all of one length, so startswith confirms that they are equal
    # without becoming a second, longer key of the join.
    fitting = expressions.join(
        keyed.drop("folder"),
        (F.col("prefix") == F.col("rule_prefix")) & F.startswith(F.col("digest"), F.col("rule_digest"))
        & F.startswith(F.col("path"), F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule), F.length("rule_host"), F.col("rule_verdict"), rule.alias("rule"))).alias("best"))
    return (judged.join(best, ["host", "path"], "left")
            .select(id_column, "url", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))
