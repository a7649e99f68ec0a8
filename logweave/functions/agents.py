"""User-agent classification with ordered substring / regex rules (JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import as_col

# Browser families, first matching rule wins (case-sensitive substring tests).
BROWSER_RULES = [
    (("Edg/",), "Edge"),
    (("OPR/",), "Opera"),
    (("Trident/", "MSIE"), "Internet Explorer"),
    (("Firefox/",), "Firefox"),
    (("Chrome/",), "Chrome"),
    (("Safari/",), "Safari"),
]

# Rendering engines: (regex, engine name, version capture group regex).
ENGINE_RULES = [
    ("Trident/", "Trident", r"Trident/([0-9.]+)"),
    ("Gecko/", "Gecko", r"rv:([0-9.]+)"),
    ("AppleWebKit/", "WebKit", r"AppleWebKit/([0-9.]+)"),
    ("Presto/", "Presto", r"Presto/([0-9.]+)"),
]

# Operating systems, first match wins.
OS_RULES = [
    ("Windows Phone", "Windows Phone"),
    ("Windows", "Windows"),
    ("Android", "Android"),
    ("iPhone|iPad|iPod", "iOS"),
    ("Mac OS X|Macintosh", "Mac OS X"),
    ("CrOS", "Chrome OS"),
    ("Linux", "Linux"),
]

PLATFORM_RULES = [
    ("iPad|Tablet", "Tablet"),
    ("Mobile|iPhone|Android|Windows Phone", "Mobile"),
    ("Windows|Macintosh|X11|CrOS|Linux", "Desktop"),
]


def quoted_field(line: Column | str, index: int) -> Column:
    """Text between double quote number ``2 * index + 1`` and the next one: the
    ``index``-th quoted field (0-based). NULL when the line has too few quotes."""
    parts = F.split(as_col(line), '"', -1)
    pos = 2 * index + 1
    return F.when(F.size(parts) > pos + 1, F.get(parts, pos))


def browser_family(agent: Column | str) -> Column:
    a = as_col(agent)
    expr = F.lit("Unknown")
    for needles, name in reversed(BROWSER_RULES):
        cond = None
        for needle in needles:
            test = a.contains(needle)
            cond = test if cond is None else (cond | test)
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return F.when(a.isNull(), F.lit("Unknown")).otherwise(expr)


def _first_rule(a: Column, rules, default: str) -> Column:
    expr = F.lit(default)
    for pattern, name in reversed(rules):
        expr = F.when(a.rlike(pattern), F.lit(name)).otherwise(expr)
    return F.when(a.isNull(), F.lit(default)).otherwise(expr)


def engine(agent: Column | str) -> Column:
    a = as_col(agent)
    expr = F.lit("Unknown")
    for pattern, name, _ in reversed(ENGINE_RULES):
        expr = F.when(a.contains(pattern), F.lit(name)).otherwise(expr)
    return F.when(a.isNull(), F.lit("Unknown")).otherwise(expr)


def engine_version(agent: Column | str) -> Column:
    a = as_col(agent)
    expr = F.lit(None).cast("string")
    for pattern, _, version in reversed(ENGINE_RULES):
        expr = F.when(a.contains(pattern), F.nullif(F.regexp_extract(a, version, 1), F.lit(""))).otherwise(expr)
    return expr


def operating_system(agent: Column | str) -> Column:
    return _first_rule(as_col(agent), OS_RULES, "Unknown")


def platform(agent: Column | str) -> Column:
    return _first_rule(as_col(agent), PLATFORM_RULES, "Unknown")


def is_mobile(agent: Column | str) -> Column:
    return platform(agent).isin("Mobile", "Tablet")
