"""Filter pages by URL host and path, using allow and block rule lists of any size."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.columns import unique_column_name, with_struct_fields
from ratelake.llm.prefix_join import prefix_join
from ratelake.operators.skew import skew_join
from ratelake.workspace import ScratchFolder, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host` and `path`, its best matching `rule` (host and path concatenated), and the `verdict`.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lowercased, and the path continues up to `?` or
    `#`. Both are empty for a null URL or one without `://`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix of the URL's.
    The longest rule takes precedence; ties go to the longer host, then to `block`. If no rule matches, `rule` is
    null and the verdict is `default`. A rule with a null path matches every path, one with a null host or verdict
    is ignored, and any verdict other than `allow` or `block` raises an error.
    """
    joined, url_parts_col, rule_col = _with_matching_rule(pages, rules)
    verdict = F.coalesce(f"{rule_col}.verdict", F.lit(default)).alias("verdict")
    return with_struct_fields(
        joined, F.struct(f"{url_parts_col}.*", f"{rule_col}.rule", verdict)
    ).drop(url_parts_col, rule_col)


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the pages that `apply_url_rules` allows, with only their original columns."""
    joined, url_parts_col, rule_col = _with_matching_rule(pages, rules)
    return joined.filter(
        F.coalesce(f"{rule_col}.verdict", F.lit(default)) == ALLOW
    ).drop(url_parts_col, rule_col)


def _with_matching_rule(
    pages: DataFrame, rules: DataFrame
) -> tuple[DataFrame, str, str]:
    """Add struct columns for the parsed URL and its best matching rule. Return the DataFrame and both column names."""
    url_parts_col = unique_column_name(pages, "address")
    rule_col = unique_column_name(pages, "winner")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumn(
        url_parts_col, F.struct(_lower_ascii(host).alias("host"), path.alias("path"))
    )
    with ScratchFolder(pages.sparkSession) as scratch:
        best_rules = materialize(
            _find_best_rules(parsed.select(f"{url_parts_col}.*"), rules, scratch)
        )
    best_rules = best_rules.select(
        F.struct("host", "path").alias(url_parts_col), F.col("winner").alias(rule_col)
    )
    return parsed.join(best_rules, url_parts_col, "left"), url_parts_col, rule_col


def _find_best_rules(
    urls: DataFrame, rules: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Find the best rule for each distinct host and path, with one range join on domains and a second on paths."""
    rules = _deduplicate_rules(rules)
    urls = scratch.keep(
        urls.distinct().withColumn("key", _reversed_host_key(F.col("host")))
    )
    host_matches = prefix_join(urls, rules.selectExpr("host_key AS prefix"))
    probes = skew_join(urls, host_matches, ["key"], "inner").selectExpr(
        "host", "path", "concat(prefix, '#', path) AS key"
    )
    probes = scratch.keep(probes)
    matches = skew_join(
        prefix_join(probes, rules),
        rules.select("prefix", "candidate"),
        ["prefix"],
        "inner",
    )
    return (
        skew_join(probes, matches, ["key"], "inner")
        .groupBy("host", "path")
        .agg(F.expr("max(candidate) AS winner"))
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one rule per host and path, with a `candidate` struct that compares greater for higher precedence."""
    error = (
        f"raise_error(concat('a verdict must be {ALLOW} or {BLOCK}, not ', verdict))"
    )
    return (
        rules.filter("host IS NOT NULL AND verdict IS NOT NULL")
        .select(
            _lower_ascii(F.col("host")).alias("host"),
            F.expr("coalesce(path, '') AS path"),
            "verdict",
        )
        .groupBy("host", "path")
        .agg(
            F.expr(
                f"max(if(verdict IN ('{ALLOW}', '{BLOCK}'), verdict, {error})) AS verdict"
            )
        )
        .withColumns(
            {
                "host_key": _reversed_host_key(F.col("host")),
                "rule": F.concat("host", "path"),
            }
        )
        .selectExpr(
            "host_key",
            # Hosts never contain '#', so the prefix matches only the probe keys built for this exact host.
            "concat(host_key, '#', path) AS prefix",
            "struct(length(rule) AS length, length(host) AS host_length, verdict, rule) AS candidate",
        )
    )


def _reversed_host_key(host: Column) -> Column:
    """Convert `www.example.org` to `org.example.www.`, so only its parent domains' keys are proper prefixes of it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
