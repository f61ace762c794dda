"""Channel profiles: how each export's columns map to canonical feedback.

Every export column arrives as text.  A mapped cell that is missing, empty
or an NA token becomes NULL; other text is kept exactly.  Ratings and dates
are parsed leniently (junk becomes NULL) and are not range-checked here.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.dates import epoch_seconds_to_date, text_to_date
from chorus.functions.text import na_to_null, rating_value


@dataclass(frozen=True)
class Profile:
    name: str
    source: str
    id_col: str | None
    text_col: str
    rating_col: str | None
    author_col: str | None
    date_col: str | None
    date_kind: str | None  # "epoch" (seconds) or "text"
    product_col: str | None


PROFILES = {
    "amazon": Profile("amazon", "amazon_review", "Id", "Text", "Score", "ProfileName",
                      "Time", "epoch", "ProductId"),
    "twitter": Profile("twitter", "twitter", "tweet_id", "text", None, "name",
                       None, None, "airline"),
    "support": Profile("support", "support_ticket", "ticket_id", "ticket_description",
                       "customer_satisfaction_rating", "customer_name", "date_of_purchase",
                       "text", "product_purchased"),
    "yelp": Profile("yelp", "yelp", "review_id", "text", "stars", "user_id", "date", "text",
                    "business_id"),
    "clothing": Profile("clothing", "clothing_review", None, "review_text", "rating", None,
                        None, None, "division_name"),
    "sample": Profile("sample", "manual", "source_id", "raw_text", "rating", "author",
                      "feedback_date", "text", "product_name"),
}

# File-name routing: the first rule whose words occur in the lower-cased
# file stem wins; anything else is read with the fallback profile.
ROUTES = (
    ("amazon", ("amazon",)),
    ("twitter", ("twitter", "airline")),
    ("support", ("support", "ticket")),
    ("yelp", ("yelp",)),
    ("clothing", ("clothing", "ecommerce")),
)
FALLBACK = "sample"


def route_dataset(file_name: str, override: str | None = None) -> str | None:
    """The profile for a file; an unknown override gives None (skip the file)."""
    if override is not None:
        return override if override in PROFILES else None
    stem = PurePosixPath(file_name).stem.lower()
    for profile, words in ROUTES:
        if any(w in stem for w in words):
            return profile
    return FALLBACK


def _heading(df: DataFrame, column: str) -> str | None:
    """The export's own spelling of a column: exports write "Ticket Description" as
    well as "ticket_description"."""
    if column in df.columns:
        return column
    plain = lambda name: name.strip().lower().replace(" ", "_")
    return next((c for c in df.columns if plain(c) == plain(column)), None)


def _cell(df: DataFrame, column: str | None) -> Column:
    heading = None if column is None else _heading(df, column)
    if heading is None:
        return F.lit(None).cast("string")
    return na_to_null(F.col(f"`{heading}`"))


def canonical_columns(df: DataFrame, profile: Profile) -> list[Column]:
    """The seven canonical columns for rows of one export."""
    if profile.date_kind == "epoch":
        day = epoch_seconds_to_date(_cell(df, profile.date_col))
    elif profile.date_kind == "text":
        day = text_to_date(_cell(df, profile.date_col))
    else:
        day = F.lit(None).cast("date")
    rating = rating_value(_cell(df, profile.rating_col)) if profile.rating_col \
        else F.lit(None).cast("decimal(10,1)")
    return [
        F.lit(profile.source).alias("source"),
        _cell(df, profile.id_col).alias("source_id"),
        _cell(df, profile.text_col).alias("raw_text"),
        rating.cast("decimal(10,1)").alias("rating"),
        _cell(df, profile.author_col).alias("author"),
        day.alias("feedback_date"),
        _cell(df, profile.product_col).alias("product_name"),
    ]


def normalize(df: DataFrame, profile: str | Profile, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map export rows to canonical feedback columns (plus ``keep`` columns)."""
    p = PROFILES[profile] if isinstance(profile, str) else profile
    return df.select(*keep, *canonical_columns(df, p))
