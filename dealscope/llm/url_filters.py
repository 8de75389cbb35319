r"""Allow and block verdicts for URLs, passed on to the URLs that redirect to each other.

A rule names a host and the beginning of a path. It fits its host and all subdomains; of the rules that
fit a URL the longest decides. A URL without a rule follows its aliases: pages linked by a redirect or a
canonical link, over any number of steps. If an alias is explicitly allowed, it is allowed; else if an
alias is blocked, it is blocked; else it is allowed.

Everything is DataFrame operations. Rules are joined on host endings, so a list of any length works and
a host with a third of all pages only repeats its few endings; links are joined into components.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.operators.graph import connected_components

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"

_CONTENT = r"(?is)(?<![\w-])content\s*=\s*"
#: Seconds, then the URL, with or without "url=" and quotes.
_REFRESH_URL = r"""(?is)^\s*[\d.]*+[\s;,]*+(?:url\s*=\s*)?+["']?([^"']+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, group), F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, in lower case; else empty."""
    return _lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash sign; empty without ``://``."""
    return _part(url, 2)


def _value(text: Column, before: str) -> Column:
    """What follows a pattern, up to its closing quote, or to white space or > if it has none."""
    pattern = before + r"""(?:"([^"]*)|'([^']*)|([^\s"'>][^\s>]*))"""
    return F.concat(*[F.regexp_extract(text, pattern, group) for group in (1, 2, 3)])


def _decoded(text: Column) -> Column:
    """Text with its HTML character references replaced, each once."""
    names = F.from_json(F.lit(json.dumps({f"&{name}": char for name, char in html5.items() if name.endswith(";")})), "map<string,string>")

    def decoded(piece: Column) -> Column:
        digits = F.regexp_extract(piece, r"^&#([0-9]{1,7});$", 1)
        hexadecimal = F.regexp_extract(piece, r"^&#[xX]([0-9a-fA-F]{1,6});$", 1)
        code = F.when(digits != "", F.hex(digits.try_cast("long"))).when(hexadecimal != "", hexadecimal)
        char = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        return F.when(~piece.startswith("&"), piece).otherwise(F.coalesce(char, F.try_element_at(names, piece), piece))

    pieces = F.regexp_extract_all(text, F.lit(r"(?s)(&#?[0-9A-Za-z]+;|&|[^&]+)"), F.lit(1))
    return F.when(text.contains("&"), F.array_join(F.transform(pieces, decoded), "")).otherwise(text)


def _without_dots(path: Column) -> Column:
    """A path that begins with a slash, its . and .. steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    taken = F.aggregate(
        F.slice(steps, F.lit(2), F.size(steps)),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.concat(F.lit("/"), F.array_join(taken, "/"))


def _resolved(link: Column, page: Column) -> Column:
    """The URL that a link on a page names."""
    root = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    path = F.regexp_extract(link, r"^[^?#]*", 0)
    rest = F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_replace(F.concat(F.lit("/"), F.regexp_replace(url_path(page), "^/", "")), r"[^/]*$", "")
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), link))
        .when(link.startswith("/"), F.concat(root, _without_dots(path), rest))
        .when(link.startswith("?"), F.concat(root, url_path(page), link))
        .when(link.startswith("#"), F.concat(F.regexp_extract(page, r"(?s)^[^#]*", 0), link))
        .otherwise(F.concat(root, _without_dots(F.concat(folder, path)), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target): from each page's url to its canonical link and to where it redirects.

    Character references are decoded, and relative links are resolved against the page's url.
    """
    canonical = _decoded(_value(F.regexp_extract("html", _CANONICAL, 0), r"(?is)(?<![\w-])href\s*=\s*"))
    content = _decoded(_value(F.regexp_extract("html", _REFRESH, 0), _CONTENT))
    refresh = F.regexp_extract(content, _REFRESH_URL, 1)
    links = pages.select(F.col("url").alias("source"), F.explode(F.array(canonical, refresh)).alias("link"))
    links = links.withColumn("link", F.regexp_replace("link", r"^\s+|\s+$", "")).where("link != ''")
    return links.select("source", _resolved(F.col("link"), F.col("source")).alias("target"))


def _address(url: Column) -> Column:
    """A URL without scheme and fragment; an empty path is the same as a slash."""
    path = F.when((url_host(url) != "") & (url_path(url) == ""), "/").otherwise(url_path(url))
    return F.concat(url_host(url), path, _part(url, 3))


def matching_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, action) for the distinct (host, path) that a rule fits: the longest, a block if two are as long."""
    labels = F.split("host", r"\.")
    ending = F.array_join(F.slice(labels, F.col("from"), F.size(labels)), ".")
    endings = places.select("host", "path", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("from")).select(
        "host", "path", ending.alias("ending")
    )
    known = rules.select(
        F.col("host").alias("ending"), F.col("path").alias("begins"), F.concat("host", "path").alias("rule"), "action"
    )
    fitting = endings.join(known, "ending").where(F.startswith("path", "begins"))
    best = F.max(F.struct(F.length("rule").alias("size"), "action", "rule")).alias("best")
    return fitting.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.action")


def url_verdicts(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Per page: page_id, host, path, the rule that fits (or null) and the verdict, allow or block.

    ``rules`` has host, path and action; ``links`` has source and target URLs. A null url, or one without
    ``://``, has an empty host and path and is allowed. Repeated pages are each returned.
    """
    located = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _address(F.col("url")).alias("address")
    )
    ends = links.select(F.explode(F.array("source", "target")).alias("url"))
    edges = links.select(_address(F.col("source")).alias("src"), _address(F.col("target")).alias("dst"))
    groups = connected_components(edges.where("src != '' and dst != ''"))
    linked = ends.select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _address(F.col("url")).alias("node")
    ).distinct()
    places = located.select("host", "path").unionByName(linked.select("host", "path")).distinct()
    matched = matching_rules(places, rules)
    decided = (
        linked.join(matched, ["host", "path"])
        .join(groups, "node")
        .groupBy("component")
        .agg((F.bool_or(F.col("action") == "block") & ~F.bool_or(F.col("action") == "allow")).alias("blocked"))
        .where("blocked")
    )
    blocked = groups.join(decided, "component").select(F.col("node").alias("address"), "blocked")
    verdict = F.coalesce("action", F.when(F.col("blocked"), "block"), F.lit("allow"))
    return (
        located.join(matched, ["host", "path"], "left")
        .join(blocked, "address", "left")
        .select("page_id", "host", "path", "rule", verdict.alias("verdict"))
    )
