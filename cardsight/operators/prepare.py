"""Row preparation: typing, filtering, copy collapse, defaults and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsight.schemas import PROFILE_FEATURE_COLUMNS, RAW_TRANSACTION_COLUMNS

# Merchant country assumed when a transaction carries none.
DEFAULT_COUNTRY = "US"

# The ten transaction feature columns used downstream (no category, coordinates or city).
SELECTED_TRANSACTION_FEATURES = [
    "tid", "datetime", "month", "cc_num", "amount", "country",
    "time_delta_t_minus_1", "loc_delta_t_minus_1", "days_until_card_expires", "age_at_transaction",
]


def keyed_events(df: DataFrame, key: str = "cc_num", time_col: str = "datetime") -> DataFrame:
    """Rows that can be placed in a card's sequence: key and event time both present."""
    return df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())


def fill_defaults(df: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Missing merchant country becomes the default country; other text is kept as given."""
    return df.fillna({"country": country})


def prepare_transactions(txns: DataFrame) -> DataFrame:
    """Raw transactions ready for per-card sequencing: keyed rows, null country
    defaulted. Repeated rows and different rows sharing (cc_num, datetime) remain;
    sequence operators keep the lowest tid of each (cc_num, datetime), which also
    drops exact copies. Copies are not collapsed here with a separate shuffle: a
    flood of copies makes its card hot, and the hot-key path collapses them with a
    map-side-combined aggregate before they are sorted."""
    return fill_defaults(keyed_events(txns.select(*RAW_TRANSACTION_COLUMNS)))


def select_profile_features(profiles: DataFrame) -> DataFrame:
    """The six profile feature columns; name, mail and city are dropped so that no
    personal contact data is stored."""
    return profiles.select(*PROFILE_FEATURE_COLUMNS)


def select_transaction_features(features: DataFrame) -> DataFrame:
    """Project the feature table to the ten columns used downstream."""
    return features.select(*SELECTED_TRANSACTION_FEATURES)


def split_labels(labelled: DataFrame, label_col: str = "fraud_label") -> tuple[DataFrame, DataFrame]:
    """Split labelled transactions into unlabelled transactions and a
    (tid, cc_num, fraud_label, datetime) label table."""
    labels = labelled.select("tid", "cc_num", label_col, "datetime")
    return labelled.drop(label_col), labels


def flatten_withdrawals(withdrawal_batches: DataFrame) -> DataFrame:
    """One raw transaction row per element of every nested withdrawal list, with the
    batch's card number; repeated elements are all kept, null or empty lists add
    nothing. `inline` runs in the scan's task: no shuffle."""
    return (withdrawal_batches.select("cc_num", F.inline("withdrawals"))
            .select(*RAW_TRANSACTION_COLUMNS))


def union_transactions(purchases: DataFrame, withdrawal_batches: DataFrame) -> DataFrame:
    """Purchases plus the flattened withdrawals, duplicates kept."""
    return purchases.select(*RAW_TRANSACTION_COLUMNS).unionByName(flatten_withdrawals(withdrawal_batches))
