"""Judge page addresses by host and path rules, and pass blocks on to aliases.

Addresses tied by a redirect or a canonical link are one page. An address that
no rule fits is blocked when a rule blocks one of its aliases, unless another
rule allows one of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, join_counted
from marquee.llm.packing import stored

CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and rule_verdict to ``urls`` (url, ...).

    ``rules``: (rule, verdict), a rule being ``host/path``. It fits the host
    and its subdomains where the path starts with the rule's. The longest
    wins; of equal rules, allow. Without a fitting rule both columns are null.
    Rules are matched once for each host, not for each address.
    """
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path})
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, n, F.size(parts)), "."))
    slash = F.instr("rule", "/")
    named = rules.where(slash > 0).select(
        F.substring("rule", F.lit(1), slash - 1).alias("suffix"),
        F.struct((-F.length("rule")).alias("order"), (F.col("verdict") != "allow").alias("blocks"), F.col("rule"),
                 F.substring(F.col("rule"), slash, F.length("rule")).alias("start"), F.col("verdict")).alias("fit"))
    by_host = (urls.groupBy("host").agg(F.count("*").alias("n")).withColumn("suffix", F.explode(suffixes)).join(named, "suffix")
               .groupBy("host", "n").agg(F.array_sort(F.collect_list("fit")).alias("fits")))
    # Stored, as the planner then knows the size and sends this table to the addresses while it is small.
    by_host = stored(by_host, "host_rules")
    first = F.get(F.filter("fits", lambda fit: F.startswith(F.col("path"), fit["start"])), F.lit(0))
    return join_counted(urls, by_host, "host", urls.count(), "left").withColumn("fit", first).select(
        *urls.columns, F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("rule_verdict"))


def address_key(url: Column) -> Column:
    """The address in the form that aliases share.

    Scheme and host are in lower case, the fragment is gone, an empty path is
    ``/``, and the steps ``.`` and ``..`` are taken.
    """
    bare = F.regexp_replace(url, r"(?s)#.*", "")
    origin = F.regexp_extract(bare, r"^[^/?#]*://[^/?#]*", 0)
    rest = F.substring(bare, F.length(origin) + 1, F.length(bare))
    path = F.regexp_extract(rest, r"^[^?]*", 0)
    full_path = F.when((path == "") & (origin != ""), "/").when(path.rlike(r"/\.\.?(/|$)"), _without_dots(path)).otherwise(path)
    return F.concat(F.translate(origin, string.ascii_uppercase, string.ascii_lowercase), full_path, F.substring(rest, F.length(path) + 1, F.length(rest)))


def _without_dots(path: Column) -> Column:
    """``/a/./b/../c`` as ``/a/c``; steps above the top stay there."""
    def step(taken: Column, part: Column) -> Column:
        back = F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))
        return F.when(part == "..", back).when(part == ".", taken).otherwise(F.concat(taken, F.array(part)))

    taken = F.aggregate(F.split(path, "/", -1), F.array().cast("array<string>"), step)
    return F.concat(F.array_join(taken, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): the keys of each page's address and of its redirect and canonical targets.

    Targets relative to the scheme, the host, the page or its folder are made
    absolute. Links in HTML comments don't count.
    """
    url = F.col("url")
    origin = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0)
    page = F.regexp_extract(url, r"^[^?#]*", 0)
    folder = F.coalesce(F.nullif(F.regexp_extract(F.substring(page, F.length(origin) + 1, F.length(page)), r"^/(?:.*/)?", 0), F.lit("")), F.lit("/"))
    target = F.col("target")
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(url, r"^[^/?#]*:", 0), target))
            .when(F.startswith(target, F.lit("/")), F.concat(origin, target))
            .when(F.startswith(target, F.lit("?")), F.concat(page, target))
            .when(F.startswith(target, F.lit("#")), url)
            .otherwise(F.concat(origin, folder, target)))
    linked = pages.where(F.col("html").rlike("(?i)canonical|http-equiv") & (F.instr("url", "://") > 0))
    shown = F.regexp_replace("html", r"(?s)<!--.*?(?:-->|\z)", "")
    found = F.array(F.regexp_extract(shown, CANONICAL, 1), F.regexp_extract(shown, REFRESH, 1))
    links = linked.select("url", F.explode(found).alias("target")).where("target <> ''")
    return links.select(address_key(url).alias("a"), address_key(F.replace(full, F.lit("&amp;"), F.lit("&"))).alias("b"))


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_col: str = "page_id") -> DataFrame:
    """(id, host, path, rule, verdict) per row of ``pages`` (id_col, url, html).

    ``redirects``: more alias links (source, target), for example from a
    crawl's status lines. Rows without a usable address fit no rule and have
    no aliases: they are allowed.
    """
    pages = pages.select(F.col(id_col).alias("id"), "url", "html")
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address_key(F.col("source")).alias("a"), address_key(F.col("target")).alias("b")))
    aliases = connected_components(links)
    said = apply_rules(aliases.withColumnRenamed("node", "url"), rules).groupBy("component").agg(
        F.bool_or(F.col("rule_verdict") == "block").alias("blocked"), F.bool_or(F.col("rule_verdict") == "allow").alias("allowed"))
    blocked = stored(aliases.join(said.where("blocked and not coalesce(allowed, false)"), "component").select(
        F.col("node").alias("key"), F.lit("block").alias("alias_verdict")), "blocked_aliases")
    judged = apply_rules(pages.select("id", "url"), rules).withColumn("key", address_key(F.col("url"))).join(blocked, "key", "left")
    return judged.select("id", "host", "path", "rule", F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
