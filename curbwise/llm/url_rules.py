"""Block and allow rules for page addresses, carried over to other addresses of the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwise.llm.components import connected_components
from curbwise.llm.tables import stored

# Query parameters that name where a visitor came from, not what is shown.
_ORIGIN = r"(?i)(^|&)(utm_[a-z]+|ref|gclid|fbclid)=[^&#]*"
_CANONICAL = r"(?is)<link\s(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\s(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case; empty without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The address that a site sends the url's usual variants to; null without a host.

    Leaves out the scheme, www. and m., the fragment, parameters that tell
    where a visitor came from, an index page and a last slash.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), _ORIGIN, "")
    query = F.regexp_replace(query, "^&+", "")
    site = F.regexp_replace(host(url), r"^(www|m)\.", "")
    page = F.regexp_replace(F.regexp_replace(path(url), r"/index\.html?$", "/"), "/+$", "")
    return F.when(site != "", F.concat(site, page, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def matching_rule(host_of: Column, path_of: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    A rule (verdict, text) fits the host before its first slash and all
    subdomains, and paths that start with the rest.
    """
    kind = "struct<rule:string,verdict:string>"
    found = F.lit(None).cast(kind)
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        site, slash, rest = text.partition("/")
        fits = ((host_of == site) | host_of.endswith("." + site)) & path_of.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict")).cast(kind)).otherwise(found)
    return found


def _plain_path(url: Column) -> Column:
    """The url with the ``.`` and ``..`` steps of its path taken."""
    steps = F.split(F.regexp_replace(path(url), r"/(\.\.?)$", "/$1/"), "/", -1)
    none = F.array().cast("array<string>")
    back = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    taken = F.aggregate(steps, none, lambda done, s: F.when(s == ".", done).when(s == "..", back(done)).otherwise(F.concat(done, F.array(s))))
    site, rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(url, r"(?s)^[^?#]*(.*)$", 1)
    return F.when(path(url).contains("/."), F.concat(site, F.array_join(taken, "/"), rest)).otherwise(url)


def _decoded(link: Column) -> Column:
    """A link without the character references that stand for an ampersand in html."""
    return F.regexp_replace(link, "&(amp|#38|#[xX]26);", "&")


def page_redirects(pages: DataFrame) -> DataFrame:
    """(source, target) urls: each page's own, and the canonical link or the refresh target that its html names.

    Relative targets start from the page's url. Urls without a host are left out.
    """
    named = F.array(*[_decoded(F.regexp_extract("html", p, 1)) for p in (_CANONICAL, _REFRESH)])
    links = pages.where("url IS NOT NULL AND (html ILIKE '%canonical%' OR html ILIKE '%http-equiv%')")
    links = links.select(F.col("url").alias("source"), F.explode(named).alias("to")).where("to <> ''")
    site, page = F.regexp_extract("source", r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract("source", r"(?s)^[^?#]*", 0)
    folder = F.concat(site, F.regexp_replace(path(F.col("source")), "[^/]*$", ""))
    to = F.col("to")
    full = (
        F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), to)
        .when(to.startswith("//"), F.concat(F.lit("http:"), to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.startswith("#"), F.col("source"))
        .when(to.startswith("?"), F.concat(page, to))
        .otherwise(F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), to))
    )
    return links.select("source", _plain_path(full).alias("target")).where(address(F.col("source")).isNotNull() & address(F.col("target")).isNotNull())


def judge_urls(pages: DataFrame, redirects: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Verdict on every page's url.

    ``pages`` has page_id and url; ``redirects`` (source, target) are
    urls, of pages or not; ``rules`` are (allow or block, text). A url that a
    rule fits gets the rule's verdict. Any other shares the fate of its
    aliases, the urls of pages and redirects with the same :func:`address` or
    one connected to it by redirects in either direction: allow if a rule
    allows one of them, else block if a rule blocks one, else allow.

    Returns page_id, host, path, rule (null if none fits), verdict and
    aliases (smallest address of the connected ones; null without a host).
    Null urls are allowed unless a rule fits an empty host. Repeated rows
    stay repeated; other columns are ignored.
    """
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("address"))
    judged = judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    redirects = stored(redirects.select("source", "target"), "redirects")
    groups = connected_components(redirects.select(address(F.col("source")).alias("u"), address(F.col("target")).alias("v")))
    ends = redirects.select(F.explode(F.array("source", "target")).alias("url")).distinct()
    ends = ends.select(address(F.col("url")).alias("node"), matching_rule(host(F.col("url")), path(F.col("url")), rules).alias("own"))
    ends = ends.where("own IS NOT NULL").join(groups, "node").select(F.col("component").alias("aliases"), "own")
    judged = judged.join(groups.withColumnRenamed("node", "address"), "address", "left")
    judged = stored(judged.withColumn("aliases", F.coalesce("component", "address")), "judged_urls")
    says = lambda verdict: F.max(F.col("own.verdict") == verdict)
    fates = judged.where("own IS NOT NULL").select("aliases", "own").union(ends).groupBy("aliases").agg(says("allow").alias("allowed"), says("block").alias("blocked"))
    verdict = F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow")
    return judged.join(fates, "aliases", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", verdict).alias("verdict"), "aliases"
    )
