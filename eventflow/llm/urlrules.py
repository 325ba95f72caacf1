"""Judging page addresses by allow and block rules on hosts and paths.

DataFrame functions only: no Python runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventflow.llm.common import partitions
from eventflow.sources.tables import read_table

PRODUCTION_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
NO_RULE = "allow"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse, each followed by a dot, so that subdomains share their domain's prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """``(at, stack)``: the rules in force from key ``at`` on, longest first.

    A host's rules open where its key interval begins. Where it ends, the rules
    of the domains around it are in force again.
    """
    rules = rules.select("host", "path", "verdict").distinct()
    own = rules.groupBy("host").agg(F.collect_list(F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), "path", "verdict")).alias("rules"))
    labels = F.split("host", r"\.")
    around = F.transform(F.sequence(F.lit(1), F.size(labels)),
                         lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    nested = (own.select("host", F.explode(around).alias("domain"))
              .join(own.select(F.col("host").alias("domain"), "rules"), "domain")
              .groupBy("host").agg(
                  F.flatten(F.collect_list("rules")).alias("inside"),
                  F.flatten(F.collect_list(F.when(F.col("domain") != F.col("host"), F.col("rules")))).alias("after")))
    key = host_key(F.col("host"))
    past = F.concat(F.substring(key, F.lit(1), F.length(key) - 1), F.lit("/"))  # "/" comes right after "."
    return nested.select(F.explode(F.array(
        F.struct(key.alias("at"), F.sort_array("inside", asc=False).alias("stack")),
        F.struct(past.alias("at"), F.sort_array("after", asc=False).alias("stack")))).alias("e")).select("e.*")


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = NO_RULE) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row of ``urls (page_id, url)``.

    A rule ``(host, path, verdict)`` fits its host and all subdomains where the
    url's path starts with the rule's; the longest wins, of equally long ones
    that with the longer host. Where none fits, ``rule`` is null and the
    verdict is ``otherwise``. A null url or one without ``://`` has an empty
    host and path, which no rule fits.

    Reversed hosts turn "this domain and below" into an interval of keys. Urls
    and interval ends are sorted together and swept once, with the rules in
    force as a stack. Urls are dealt at random over many lanes, so a host with
    most of the pages spreads over all of them; each lane holds every rule.
    """
    lanes = 8 * partitions(urls.sparkSession)
    parts = urls.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.pmod(F.xxhash64("page_id", "url"), F.lit(lanes)).cast("int").alias("lane"))
    pages = parts.withColumns({"at": host_key(F.col("host")), "is_page": F.lit(True)})
    stacks = rule_stacks(rules).withColumns({
        "lane": F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))), "is_page": F.lit(False)})
    sweep = (Window.partitionBy("lane").orderBy("at", "is_page")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = (pages.unionByName(stacks, allowMissingColumns=True)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("is_page"))
    best = F.get(F.filter("stack", lambda r: F.col("path").startswith(r["path"])), F.lit(0))
    return swept.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url under the production rules."""
    rules = spark.createDataFrame(PRODUCTION_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)


# The same verdicts by trying every rule on every url, for DuckDB.
URL_VERDICTS_SQL = r"""
WITH rules(h, p, v) AS (VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
    SELECT page_id, url, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
split AS (
    SELECT page_id, url, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM parts),
fits AS (
    SELECT page_id, url, host, path, h || p AS rule, v,
           row_number() OVER (PARTITION BY page_id, url ORDER BY length(h || p) DESC NULLS LAST) AS k
    FROM split LEFT JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p))
SELECT page_id, host, path, rule, coalesce(v, 'allow') AS verdict FROM fits WHERE k = 1
"""
