"""The end-to-end batch jobs."""

from cardsight.plans import end_to_end


def test_feature_tables_job_writes_three_tables(spark, data_root):
    import duckdb
    d = f"{data_root}/sf0.01"
    counts = {r.table_name: r.row_count for r in end_to_end.batch_feature_tables(spark, d).collect()}
    profiles = duckdb.sql(f"select count(*) from '{d}/card_profiles.parquet'").fetchall()[0][0]
    assert set(counts) == {"transactions", "fraud_labels", "profile"} and counts["profile"] == profiles
    assert counts["transactions"] > 0 and counts["fraud_labels"] > 0


def test_training_report_is_consistent(spark, data_root):
    r = end_to_end.training_report(spark, f"{data_root}/sf0.01").first()
    f1_0 = 2 * r.tn / (2 * r.tn + r.fn + r.fp)
    assert abs(f1_0 - r.f1_class0) < 1e-12 and abs((r.f1_class0 + r.f1_class1) / 2 - r.macro_f1) < 1e-12
