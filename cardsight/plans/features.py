"""Transaction feature construction shared by every job that needs feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsight.functions.timecols import year_month
from cardsight.operators.enrich import age_and_expiry
from cardsight.operators.hotkeys import PART, dimension_for_parts, hot_keys, max_rows_per_key
from cardsight.operators.prepare import prepare_transactions
from cardsight.operators.sequence import sequence_deltas
from cardsight.schemas import TRANSACTION_FEATURE_COLUMNS


def transaction_features(txns: DataFrame, profiles: DataFrame, max_rows: int | None = None,
                         profile_cols: tuple[str, ...] = ()) -> DataFrame:
    """The 14-column transaction feature table.

    Raw transactions with a card and a time; per (cc_num, datetime) the lowest tid;
    null country 'US'. Per card along (datetime, tid): haversine angle and days to the
    previous row (0 for a first row or a null coordinate); month 'yyyy-M'; age and
    days to expiry from the card's profile.

    Plan: one shuffle of the transactions, on (card, piece) where hot cards are split
    into pieces by position, carries dedup and both deltas in one sorted window
    pass. The profile dates join on the same (card, piece), each hot card's profile
    repeated per piece, so a large profile table moves and the transactions do not;
    a small one is broadcast. `profile_cols` are further profile columns returned
    after the 14 feature columns, from the same join.
    """
    prepared = prepare_transactions(txns)
    if max_rows is None:
        max_rows = max_rows_per_key(txns.sparkSession)
    hot = hot_keys(prepared, "cc_num", "datetime", max_rows)
    seq = (sequence_deltas(prepared, "previous", max_rows=max_rows, hot=hot, keep_part=True)
           .withColumn("month", year_month("datetime")))
    extra = [c for c in profile_cols if c not in ("birthdate", "cc_expiration_date")]
    dates = dimension_for_parts(profiles.select("cc_num", "birthdate", "cc_expiration_date", *extra),
                                hot, "cc_num", max_rows)
    joined = seq.join(dates, ["cc_num", PART], "left").drop(PART)
    return age_and_expiry(joined).select(*TRANSACTION_FEATURE_COLUMNS, *extra)
