"""Per-event model features: actors, weapon and target severity, calendar, filled categories.

All of these are narrow projections (native column expressions), so they
fuse into the scan stage that produces the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from eventlens.functions import rules
from eventlens.functions.numbers import zero_if_null
from eventlens.functions.text import clean_text, unknown_if_blank

# Weapon flags: flag column -> weapon_type value it marks.
WEAPON_FLAGS = [
    ("is_drone", "drone"),
    ("is_missile", "missile_rocket"),
    ("is_airstrike", "air_strike"),
    ("is_artillery", "shelling_artillery"),
    ("is_explosive_ied", "explosive_ied"),
    ("is_chemical", "chemical"),
    ("is_interception", "interception_air_defense"),
]

# Lethality score of each weapon type; other values score 0.
WEAPON_LETHALITY = {
    "unknown": 0.0, "interception_air_defense": 0.5, "drone": 1.0, "explosive_ied": 1.5,
    "shelling_artillery": 2.0, "air_strike": 3.0, "missile_rocket": 3.5, "chemical": 4.0,
}

# Lethality score of each target type; other values score 0.
TARGET_LETHALITY = {
    "unknown": 0.0, "military": 1.0, "infrastructure": 1.5, "nuclear": 2.0, "urban": 2.5, "civilian": 3.0,
}

# Attacker mention flags: flag column -> (substring terms, whole-word terms).
ATTACKER_FLAGS = [
    ("attacker_is_israel", ["israel", "idf"], []),
    ("attacker_is_iran", ["iran", "irgc", "tehran"], []),
    ("attacker_is_hezbollah", ["hezbollah"], []),
    ("attacker_is_houthi", ["houthi"], []),
    ("attacker_is_us", ["american"], ["united states", "u.s", "us", "usa"]),
]

# Columns that identify an event, hold its text or give its outcome away.
NOT_FEATURES = ["event_id", "event_date", "fatalities", "target_msi", "has_fatalities", "fatality_positive",
                "split_recommended", "text_clean"]
FEATURE_PROFILES = ["full", "core_interpretable"]

ACTOR_PAIR_WIDTH = 80

# Text columns that models treat as categories; blanks become 'unknown'.
CATEGORY_COLUMNS = [
    "source", "country", "region", "actor1", "actor2", "event_type", "sub_event_type",
    "weapon_type", "target_type", "civilian_targeting", "text",
]

SEVERITY_COLUMNS = [f for f, _ in WEAPON_FLAGS] + [
    "weapon_lethality_score", "target_lethality_score", "military_severity_score"]
ACTOR_FLAG_COLUMNS = [f for f, _, _ in ATTACKER_FLAGS]


def attacker_text(df: DataFrame) -> Column:
    """Actors, text and event types, lower-cased, NULL as '', joined by single spaces."""
    return rules.lower_text("actor1", "actor2", "text", "event_type", "sub_event_type")


def attacker_category(combined: Column) -> Column:
    return rules.first_match(combined, rules.ATTACKER_RULES)


def actor_pair(a1: Column, a2: Column) -> Column:
    def part(c: Column) -> Column:
        return F.substring(F.lower(F.coalesce(c, F.lit("unknown"))), 1, ACTOR_PAIR_WIDTH)
    return F.concat(part(a1), F.lit(" -> "), part(a2))


def mentions_attacker(text: Column, terms: list[str], words: list[str]) -> Column:
    """True when lower-cased ``text`` contains any of ``terms``, or any of ``words`` as a whole word."""
    found = rules.any_term(text, terms)
    return found | rules.any_term(text, words, whole_words=True) if words else found


def add_actor_features(df: DataFrame) -> DataFrame:
    """``attacker_category``, ``actor_pair`` and the five ``attacker_is_*`` mention flags."""
    # A column of its own, so that the text is joined once and not for every term.
    df, combined = df.withColumn("_attacker_text", attacker_text(df)), F.col("_attacker_text")
    cols = {
        "attacker_category": attacker_category(combined),
        "actor_pair": actor_pair(F.col("actor1"), F.col("actor2")),
    }
    for name, terms, words in ATTACKER_FLAGS:
        cols[name] = mentions_attacker(combined, terms, words).cast("int")
    return df.withColumns(cols).drop("_attacker_text")


def _lookup(col: Column, table: dict[str, float]) -> Column:
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(0.0))


def add_severity_scores(df: DataFrame) -> DataFrame:
    """Weapon flags and lookup severity scores from ``weapon_type`` and ``target_type``."""
    weapon, target = F.col("weapon_type"), F.col("target_type")
    cols = {name: (weapon == value).cast("int") for name, value in WEAPON_FLAGS}
    cols["weapon_lethality_score"] = _lookup(weapon, WEAPON_LETHALITY)
    cols["target_lethality_score"] = _lookup(target, TARGET_LETHALITY)
    df = df.withColumns(cols)
    for name in [n for n, _ in WEAPON_FLAGS]:
        df = df.withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return df.withColumn("military_severity_score",
                         F.col("weapon_lethality_score") * F.col("target_lethality_score"))


def add_calendar(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Year, month and day of week (Monday = 0)."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day_of_week": F.weekday(d)})


def fill_categories(df: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Trimmed text; absent, NULL or empty becomes 'unknown'."""
    out = {}
    for c in cols:
        out[c] = unknown_if_blank(F.col(c).cast("string")) if c in df.columns else F.lit("unknown")
    return df.withColumns(out)


def prepare_event_rows(events: DataFrame) -> DataFrame:
    """Event rows ready for feature building: filled categories, clipped numbers, clean text."""
    df = fill_categories(events)
    return df.withColumns({
        "fatalities": F.greatest(zero_if_null("fatalities"), F.lit(0.0)),
        "target_msi": zero_if_null("target_msi"),
        "attack_like_event": F.coalesce(F.col("attack_like_event").cast("int"), F.lit(0)),
        "has_fatalities": F.coalesce(F.col("has_fatalities").cast("int"), F.lit(0)),
        "text_clean": clean_text(F.col("text")),
    }).withColumn("fatality_positive", (F.col("fatalities") > 0).cast("int"))


def profile_features(table: DataFrame, profile: str) -> list[tuple[str, str]]:
    """(column, role) of each feature that ``profile`` takes from ``table``, in column order.

    Identity, outcome and raw text columns never count as features. The role
    is ``numeric`` for numbers and booleans, else ``categorical``.
    """
    def wanted(name: str) -> bool:
        return name not in NOT_FEATURES and not (
            profile == "core_interpretable" and (name == "actor_pair" or name.startswith("emb_pca_")))

    return [(f.name, "numeric" if isinstance(f.dataType, (NumericType, BooleanType)) else "categorical")
            for f in table.schema if wanted(f.name)]
