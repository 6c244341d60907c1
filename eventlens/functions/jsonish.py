"""Lists stored as text: JSON, or Python literals written by older exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A match is outside double quotes when an even number of quotes follows it.
_OUTSIDE_QUOTES = r'(?=(?:[^"]*"[^"]*")*[^"]*$)'


def pythonish_to_json(col: Column | str) -> Column:
    """Rewrite a Python-literal list as JSON.

    Single quotes become double quotes, then None, True and False outside
    quoted strings become null, true and false.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, "'", '"')
    for py, js in (("None", "null"), ("True", "true"), ("False", "false")):
        c = F.regexp_replace(c, r"\b" + py + r"\b" + _OUTSIDE_QUOTES, js)
    return c


def _is_web(c: Column) -> Column:
    return c.startswith("http://") | c.startswith("https://")


def first_source_url(col: Column | str) -> Column:
    """First http(s) link in a list of strings or of objects with ``url`` (else ``href``).

    A bare text that starts with http(s):// is itself the link; anything
    else gives NULL.
    """
    raw = F.col(col) if isinstance(col, str) else col
    # Quotes are rewritten only in what isn't JSON as it stands, since links may hold apostrophes.
    items = F.coalesce(F.from_json(raw, "array<string>"), F.from_json(pythonish_to_json(raw), "array<string>"))

    def link(item: Column) -> Column:
        obj_url = F.coalesce(F.nullif(F.get_json_object(item, "$.url"), F.lit("")),
                             F.get_json_object(item, "$.href"))
        return (F.when(_is_web(item), item)
                .when(item.startswith("{") & _is_web(obj_url), obj_url))

    from_list = F.get(F.filter(F.transform(items, link), lambda u: u.isNotNull()), 0)
    return F.when(items.isNotNull(), from_list).when(_is_web(F.trim(raw)), F.trim(raw))


def keywords_from_tags(col: Column | str, limit: int = 5) -> Column:
    """JSON list of tags to keywords: non-empty, '_' as space, lower-case, first occurrences, at most ``limit``."""
    c = F.col(col) if isinstance(col, str) else col
    items = F.coalesce(F.from_json(c, "array<string>"), F.array().cast("array<string>"))
    return keywords_from_array(items, limit)


def keywords_from_array(items: Column, limit: int = 5) -> Column:
    kept = F.filter(items, lambda x: x.isNotNull() & (x != ""))
    cleaned = F.transform(kept, lambda x: F.lower(F.replace(x, F.lit("_"), F.lit(" "))))
    return F.slice(F.array_distinct(cleaned), 1, limit)


def distinct_names(names: Column, limit: int = 3) -> Column:
    """Distinct non-empty names in first-occurrence order, at most ``limit``; NULL list gives []."""
    kept = F.filter(F.coalesce(names, F.array().cast("array<string>")),
                    lambda x: x.isNotNull() & (x != ""))
    return F.slice(F.array_distinct(kept), 1, limit)
