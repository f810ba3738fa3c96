"""Enrichment from the card profile dimension, which has no event time.

One left join on cc_num feeds every profile-derived feature. The join is left to
Spark: profiles grow with the number of cards, so no broadcast is forced; Spark
broadcasts when the size estimate is small, and otherwise adaptive execution
splits the partition of a hot card (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsight.functions.timecols import days_between, years_between


def join_profiles(df: DataFrame, profiles: DataFrame, columns: list[str], key: str = "cc_num") -> DataFrame:
    """Left join of profile columns by card; nulls for a card without a profile."""
    return df.join(profiles.select(key, *columns), key, "left")


def age_and_expiry(joined: DataFrame, time_col: str = "datetime") -> DataFrame:
    """From rows carrying birthdate and cc_expiration_date: age_at_transaction, years
    of 365.2425 days from birth to the event, and days_until_card_expires, days from
    the event to expiry, negative once expired. Null without a profile or date."""
    return (joined.withColumn("age_at_transaction", years_between(F.col(time_col), F.col("birthdate")))
                  .withColumn("days_until_card_expires", days_between(F.col("cc_expiration_date"), F.col(time_col)))
                  .drop("birthdate", "cc_expiration_date"))


def add_age_and_expiry(df: DataFrame, profiles: DataFrame, time_col: str = "datetime") -> DataFrame:
    """age_at_transaction and days_until_card_expires from the card's profile."""
    return age_and_expiry(join_profiles(df, profiles, ["birthdate", "cc_expiration_date"]), time_col)


def merchant_abroad_flag(literal: bool = False) -> F.Column:
    """is_merchant_abroad from `country` and `country_of_residence`: the countries
    differ; exact text comparison; null when either is unknown.

    `literal=True` gives the inverted variant: true exactly when the two countries
    are equal, false in every other case, including unknown ones."""
    if literal:
        return F.coalesce(F.col("country") == F.col("country_of_residence"), F.lit(False))
    return F.col("country") != F.col("country_of_residence")


def add_merchant_abroad(df: DataFrame, profiles: DataFrame, literal: bool = False) -> DataFrame:
    """is_merchant_abroad after joining the holder's country of residence."""
    j = join_profiles(df, profiles, ["country_of_residence"])
    return j.withColumn("is_merchant_abroad", merchant_abroad_flag(literal))
