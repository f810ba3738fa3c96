"""Surrogate transaction ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsight.functions.timecols import timestamp_text


def _two_decimals(x: Column) -> Column:
    # Fixed two-decimal text without grouping: '-' for negatives, e.g. 1234.5 -> '1234.50'.
    return F.when(x.isNotNull(), F.format_string("%.2f", x))


def transaction_id(datetime_col="datetime", cc_num_col="cc_num", amount_col="amount") -> Column:
    """Lower-case hex MD5 of event-time text, card number and two-decimal amount, with
    no separator. Null when any part is null. Float-to-text differs between runtimes,
    so the amount is always written with exactly two decimals."""
    dt = F.col(datetime_col) if isinstance(datetime_col, str) else datetime_col
    cc = F.col(cc_num_col) if isinstance(cc_num_col, str) else cc_num_col
    am = F.col(amount_col) if isinstance(amount_col, str) else amount_col
    return F.md5(F.concat(timestamp_text(dt), cc.cast("string"), _two_decimals(am)))
