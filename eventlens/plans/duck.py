"""DuckDB expression builders for the reference SQL that tests compare jobs with.

The reference SQL restates each job's result independently of Spark, over
the same landed tables registered as views under their own names. These
helpers keep the repeated parsing rules in one place.
"""

from __future__ import annotations

DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def zoned(col: str) -> str:
    """ISO time, with or without seconds, with Z or offset as a UTC timestamp."""
    return (f"timezone('UTC', try_strptime(regexp_replace(trim({col}), 'Z$', '+00:00'), "
            f"['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M%z']))")


def rfc822(col: str) -> str:
    bare = f"regexp_replace(regexp_replace(trim({col}), '^[A-Za-z]{{3}},\\s*', ''), ' (GMT|UTC|UT|Z)$', ' +0000')"
    return f"timezone('UTC', try_strptime({bare}, '%d %b %Y %H:%M:%S %z'))"


def acled_date(col: str) -> str:
    t = f"trim({col})"
    return (f"CAST(COALESCE(try_strptime({t}, '%Y-%m-%d'), {zoned(col)}, try_strptime({t}, '%m/%d/%Y'), "
            f"try_strptime({t}, '%d %B %Y'), try_strptime({t}, '%Y%m%d')) AS DATE)")


def tracker_ts(col: str) -> str:
    return f"COALESCE({zoned(col)}, try_strptime(trim({col}), '%Y-%m-%d %H:%M:%S'), {rfc822(col)})"


def tracker_date(col: str) -> str:
    return f"CAST({tracker_ts(col)} AS DATE)"


def news_ts(col: str) -> str:
    return f"COALESCE({zoned(col)}, {rfc822(col)})"


def iso_date(col: str) -> str:
    return f"CAST(try_strptime(trim({col}), '%Y-%m-%d') AS DATE)"


def number(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), '{DECIMAL_RE}') "
            f"THEN CAST(trim({col}) AS DOUBLE) ELSE 0.0 END")


def first_digits(col: str) -> str:
    return (f"COALESCE(TRY_CAST(NULLIF(regexp_extract({col}, '([0-9]+)', 1), '') AS BIGINT), 0)")


def any_term(text: str, terms: list[str]) -> str:
    return "(" + " OR ".join(f"contains({text}, '{t}')" for t in terms) + ")"


def first_match(text: str, rules, default: str = "unknown") -> str:
    arms = " ".join(f"WHEN {any_term(text, terms)} THEN '{label}'" for label, terms in rules)
    return f"CASE {arms} ELSE '{default}' END"


def lower_join(*cols: str) -> str:
    return "lower(concat_ws(' ', " + ", ".join(f"coalesce({c}, '')" for c in cols) + "))"


def stem(col: str) -> str:
    return f"lower(regexp_replace(regexp_replace({col}, '^.*/', ''), '\\.[^.]*$', ''))"


def region_from_stem(s: str) -> str:
    return (f"CASE WHEN contains({s}, 'iran') OR suffix({s}, '_ir_daily') THEN 'iran' "
            f"WHEN contains({s}, 'israel') OR suffix({s}, '_is_daily') THEN 'israel' ELSE 'global' END")


# White space as Unicode defines it, for parity with Java's (?U)\s.
WS_CLASS = r"\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def clean_text(col: str) -> str:
    c = f"lower(coalesce({col}, ''))"
    c = f"regexp_replace({c}, '(https?://|www\\.)[^{WS_CLASS}]+', ' ', 'g')"
    c = f"regexp_replace({c}, '[^a-z0-9{WS_CLASS}/_-]', ' ', 'g')"
    c = f"regexp_replace({c}, '[{WS_CLASS}]+', ' ', 'g')"
    return f"trim({c})"
