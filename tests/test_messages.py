"""Message encoding and decoding on payloads built here, odd ones included."""

import datetime as dt

from cardsight.schemas import TXN_MESSAGE

# Made-up message payloads: a good one, a missing field, a wrong format, a string
# where a number belongs, a number too large, truncated JSON, not JSON, a JSON array.
PAYLOADS = [
    '{"tid": "a", "datetime": "2024-06-01 10:00:00", "cc_num": 4100000000000001, "category": "fuel", '
    '"amount": 12.5, "latitude": 40.1, "longitude": -75.2, "city": "Zürich", "country": "US"}',
    '{"tid": "b", "datetime": "2024-06-01 10:00:01", "cc_num": 7, "amount": 1e2}',
    '{"tid": "c", "datetime": "2024-06-10T06:21:19Z", "cc_num": 8, "amount": "3.5", "latitude": null}',
    '{"tid": "d", "datetime": "2024-06-01 10:00:02", "cc_num": 99999999999999999999, "amount": 1.0}',
    '{"tid": "e", "datetime": "2024-06-01 10:0',
    'heartbeat',
    '[1, 2]',
]


def _messages(spark):
    rows = [(i, dt.datetime(2024, 6, 1, 12), p.encode("utf-8")) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, TXN_MESSAGE)


def test_csv_ingest_reads_under_the_declared_schema(spark, data_root, scratch):
    from cardsight.sources.tables import read_csv, read_raw
    d = f"{data_root}/sf0.001"
    txns = read_raw(spark, d, "card_txns")
    (txns.write.option("header", "true").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(f"{scratch}/csv"))
    back = read_csv(spark, f"{scratch}/csv", "card_txns")
    assert back.schema == txns.schema
    assert back.exceptAll(txns).count() == 0 and txns.exceptAll(back).count() == 0
