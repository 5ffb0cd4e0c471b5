"""High-risk diagnosis keywords and their substring match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven high-risk keywords, in reporting order.  A diagnosis matches a
# keyword when the keyword is a substring of its lower-cased text.
HIGH_RISK_KEYWORDS = (
    "diabetes", "heart failure", "myocardial infarction", "kidney",
    "chronic obstructive", "hypertension", "stroke",
)


def keyword_slug(keyword: str) -> str:
    return keyword.replace(" ", "_")


def keyword_match(description: Column, keyword: str) -> Column:
    """True when ``keyword`` occurs in the lower-cased text; null text gives false."""
    return F.coalesce(F.lower(description).contains(keyword), F.lit(False))


def matched_keywords(description: Column, keywords=HIGH_RISK_KEYWORDS) -> Column:
    """Array of the keywords the text matches, in keyword order."""
    lowered = F.lower(description)
    return F.filter(
        F.array(*[F.when(F.coalesce(lowered.contains(k), F.lit(False)), F.lit(k)) for k in keywords]),
        lambda x: x.isNotNull())
