"""Hand-computed answers for thresholds and odd rows. Every transaction, bank and
customer below is made up for the tests."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import anomalies, cleaning, dashboard, measures, outliers, quality, reports
from ledgerline.operators.aggregates import full_daily_aggregates
from ledgerline.schemas import DAILY_SCHEMA, RAW_SCHEMA
from ledgerline.sources.tables import conform

NOW = datetime(2025, 7, 15)


def raw_rows(spark, rows):
    full = [tuple(r.get(c) for c in RAW_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def base_line(i, **kw):
    row = {"transaction_id": f"TXN{i:08d}", "bank_id": "BNK000001", "customer_id": f"CUST{i:09d}",
           "transaction_type": "TRANSFER", "amount": "10.00", "transaction_date": "2025-01-05 10:00:00",
           "source_file": "transactions_2025-01-05_0000.csv"}
    row.update(kw)
    return row


def daily_rows(spark, rows):
    return conform(spark.createDataFrame(rows), "daily_bank_aggregates")


def test_amount_rules(spark):
    amounts = ["abc", "NaN", "0", "-1", "1000000.01", "1000000", "0.004", "0.125", " 10.125 ", "12d", "1,250.00", ""]
    raw = raw_rows(spark, [base_line(i, amount=a) for i, a in enumerate(amounts)])
    got = {r.transaction_id: r.amount for r in cleaning.clean_transactions(raw, NOW).collect()}
    assert sorted(got.values()) == [Decimal("0.00"), Decimal("0.12"), Decimal("10.12"), Decimal("1000000.00")]
    reasons = {r.amount: r.reason for r in cleaning.rejected_transactions(raw, NOW).collect()}
    assert reasons["abc"] == "bad_amount" and reasons["-1"] == "amount_out_of_range"
    assert reasons["0"] == "amount_out_of_range" and reasons["1000000.01"] == "amount_out_of_range"
    assert reasons[""] == "bad_amount"


def test_date_rules_and_ids(spark):
    lines = [base_line(0, transaction_date="2025-02-30"), base_line(1, transaction_date="2099-01-01 00:00:00"),
             base_line(2, transaction_date="2025-01-05"), base_line(3, bank_id="\tBNK000002 "),
             base_line(4, customer_id="  "), base_line(5, transaction_type="deposit"),
             base_line(6, transaction_date="31/03/2025"), base_line(7, bank_id=None),
             base_line(8, transaction_date=None), base_line(9, transaction_type=None)]
    raw = raw_rows(spark, lines)
    clean = {r.transaction_id: r for r in cleaning.clean_transactions(raw, NOW).collect()}
    assert set(clean) == {"TXN00000002", "TXN00000003", "TXN00000005", "TXN00000009"}
    assert clean["TXN00000002"].transaction_date == datetime(2025, 1, 5)
    assert clean["TXN00000003"].bank_id == "BNK000002"
    assert clean["TXN00000005"].transaction_type == "UNKNOWN"
    assert clean["TXN00000009"].transaction_type == "UNKNOWN"
    assert clean["TXN00000002"].description == "No description"
    reasons = {r.transaction_id: r.reason for r in cleaning.rejected_transactions(raw, NOW).collect()}
    assert reasons == {"TXN00000000": "bad_date", "TXN00000001": "future_date", "TXN00000004": "blank_id",
                       "TXN00000006": "bad_date", "TXN00000007": "null_field", "TXN00000008": "bad_date"}


def test_deduplicate_keeps_lowest_id_and_distinct_times(spark):
    lines = [base_line(5, customer_id="C1"), base_line(3, customer_id="C1"),
             base_line(7, customer_id="C1", transaction_date="2025-01-05 11:00:00")]
    kept = cleaning.deduplicate(cleaning.clean_transactions(raw_rows(spark, lines), NOW)).collect()
    assert sorted(r.transaction_id for r in kept) == ["TXN00000003", "TXN00000007"]


def test_quality_counts_null_cells(spark):
    raw = raw_rows(spark, [base_line(0, bank_id=None, amount=None), base_line(1)])
    counts = quality.raw_batch_counts(raw).first()
    assert counts.null_records == 2 and counts.invalid_amounts == 1


def test_quality_level_uses_unrounded_score(spark):
    df = spark.createDataFrame([(Decimal("94.99"),), (Decimal("95.00"),), (Decimal("85"),), (Decimal("74.99"),),
                                (None,)], "s decimal(5,2)")
    from ledgerline.functions.labels import quality_level
    got = [r[0] for r in df.select(quality_level(F.col("s"))).collect()]
    assert got == ["GOOD", "EXCELLENT", "GOOD", "POOR", "POOR"]
    report = quality.quality_report(spark, raw_rows(spark, [base_line(i) for i in range(3)]), 2, 0, NOW).first()
    assert report.quality_score == Decimal("66.67") and report.quality_level == "POOR"


@pytest.mark.parametrize("tens, flagged", [(10, True), (9, False)])
def test_outlier_threshold(spark, tens, flagged):
    lines = [base_line(i, amount="10") for i in range(tens)] + [base_line(99, amount="1000")]
    clean = cleaning.clean_transactions(raw_rows(spark, lines), NOW)
    normal, outs = outliers.split_outliers(clean, NOW)
    z = outs.select("amount_zscore").collect()
    assert bool(z) == flagged
    if flagged:
        assert z[0][0] == pytest.approx(10 / 11 ** 0.5)
    assert normal.count() + outs.count() == tens + 1


def test_one_row_group_std_is_zero_and_median_even(spark):
    lines = [base_line(0, amount="10"), base_line(1, amount="20", customer_id="X", bank_id="B2"),
             base_line(2, amount="30", bank_id="B2"), base_line(3, amount="10.01", bank_id="B2"),
             base_line(4, amount="10.02", bank_id="B2")]
    daily = {r.bank_id: r for r in full_daily_aggregates(
        cleaning.clean_transactions(raw_rows(spark, lines), NOW), Decimal("90"), NOW).collect()}
    assert daily["BNK000001"].std_transaction_value == 0.0
    assert daily["B2"].median_transaction_value == Decimal("15.01")  # (10.02 + 20) / 2 = 15.01
    assert daily["B2"].avg_transaction_value == Decimal("17.51")  # 70.03 / 4 = 17.5075


def history(spark, values, start=date(2025, 1, 1), bank="BNK000001"):
    return daily_rows(spark, [{"bank_id": bank, "transaction_date": start + timedelta(days=i),
                               "total_volume": Decimal(v), "transaction_count": 1}
                              for i, v in enumerate(values)])


@pytest.mark.parametrize("today, severity", [(120, None), (125, "MEDIUM"), (130, "HIGH"), (131, "CRITICAL")])
def test_trailing_baseline_labels(spark, today, severity):
    daily = history(spark, [90, 110] * 5 + [today])
    got = anomalies.trailing_baseline_anomalies(daily).collect()
    if severity is None:
        assert got == []
    else:
        assert [r.anomaly_severity for r in got] == [severity]
        assert (got[0].expected_range_min, got[0].expected_range_max) == (Decimal("80.00"), Decimal("120.00"))


def test_trailing_baseline_needs_ten_rows_and_spread(spark):
    assert anomalies.trailing_baseline_anomalies(history(spark, [90, 110] * 4 + [90, 500])).count() == 0
    assert anomalies.trailing_baseline_anomalies(history(spark, [100] * 10 + [500])).count() == 0


def test_rolling_window_moderate(spark):
    got = anomalies.rolling_anomalies(history(spark, [100] * 6 + [1000000])).orderBy("transaction_date").collect()
    assert got[-1].z_score == pytest.approx(6 / 7 ** 0.5, rel=1e-6)
    assert got[-1].anomaly_status == "Moderate Anomaly"
    assert got[0].z_score == 0.0 and got[1].z_score is None


def test_two_day_series_is_normal(spark):
    daily = history(spark, [100, 300], start=date(2025, 3, 30))
    got = anomalies.system_volume_bands(daily, date(2025, 3, 31)).collect()
    assert [r.volume_status for r in got] == ["Normal", "Normal"]


def test_activity_patterns_and_ties(spark):
    rows = []
    for bank, days, vol in (("A", 8, 10), ("B", 7, 10), ("C", 5, 10), ("D", 4, 10), ("E", 1, 10), ("F", 1, 10)):
        for i in range(days):
            rows.append({"bank_id": bank, "transaction_date": date(2025, 3, 31) - timedelta(days=i),
                         "total_volume": Decimal(vol) if bank in "EF" else Decimal(100), "transaction_count": 1,
                         "avg_transaction_value": Decimal(1)})
    daily = daily_rows(spark, rows)
    ranking = {r.bank_id: r for r in reports.weekly_bank_ranking(daily, date(2025, 3, 31)).collect()}
    assert {b: r.activity_pattern for b, r in ranking.items()} == {
        "A": "Regular", "B": "Consistent", "C": "Regular", "D": "Irregular", "E": "Irregular", "F": "Irregular"}
    assert len(reports.top_banks(daily, date(2025, 3, 31)).collect()) == 5
    flags = {r.bank_id: r.is_top5 for r in measures.top5_flag(daily).collect()}
    assert sum(flags.values()) == 6


def test_customer_segments(spark):
    rows = [{"bank_id": b, "transaction_date": date(2025, 3, 3), "total_volume": Decimal(v),
             "transaction_count": 1, "unique_customers": 1}
            for b, v in (("H", "10000"), ("M", "5000"), ("S", "4999.99"), ("T", "4999.995"))]
    got = {r.bank_id: r.customer_segment for r in reports.monthly_customer_segments(daily_rows(spark, rows), 2025, 3).collect()}
    assert got == {"H": "High Value", "M": "Medium Value", "S": "Standard Value", "T": "Medium Value"}


def test_calendars(spark):
    d = daily_rows(spark, [{"bank_id": "A", "transaction_date": date(2025, 1, 1), "total_volume": Decimal(1),
                            "transaction_count": 1}])
    cal = dashboard.calendar_attributes(d).first()
    assert (cal.day_of_week, cal.day_name, cal.week_number, cal.quarter, cal.is_weekend) == (3, "Wednesday", 1, "Q1", False)
    ts = reports.time_series(d, date(2025, 3, 31)).first()
    assert (ts.day_of_week, ts.week_number) == (4, 0)


def test_customer_tiers_truncate_double_products(spark):
    d = daily_rows(spark, [{"bank_id": "A", "transaction_date": date(2025, 1, 1), "total_volume": Decimal(1000),
                            "transaction_count": 1, "unique_customers": c} for c in (180, 6)])
    got = {r.high_value_customers + r.medium_value_customers + r.regular_customers: r
           for r in dashboard.customer_tiers(d).collect()}
    assert (got[180].high_value_customers, got[180].medium_value_customers, got[180].regular_customers) == (27, 62, 91)
    assert (got[6].high_value_customers, got[6].medium_value_customers, got[6].regular_customers) == (0, 2, 4)
    assert got[6].avg_high_value == Decimal("0.00") and got[6].avg_medium_value == Decimal("125.00")


def test_month_gaps(spark):
    d = daily_rows(spark, [{"bank_id": "A", "transaction_date": dt, "total_volume": Decimal(v), "transaction_count": 1}
                           for dt, v in ((date(2025, 1, 5), 100), (date(2025, 3, 5), 250))])
    growth = {r.month: r for r in measures.volume_growth(d).collect()}
    assert growth[3].previous_volume is None and growth[3].volume_growth is None
    change = {r.month: r.volume_change for r in measures.monthly_change(d).collect()}
    assert change == {1: Decimal("100.00"), 3: Decimal("250.00")}


def test_growth_text_rounds_half_away_from_zero(spark):
    d = daily_rows(spark, [{"bank_id": "A", "transaction_date": dt, "total_volume": Decimal(v), "transaction_count": 1}
                           for dt, v in ((date(2025, 1, 5), 1000), (date(2025, 2, 5), "1123.4"),
                                         (date(2025, 3, 5), "1078.464"))])
    text = {r.month: r.volume_growth_text for r in measures.volume_growth(d).collect()}
    assert text[2] == "12.3%" and text[3] == "-4.0%"


def test_upsert_keeps_investigation_fields(spark):
    stored = conform(spark.createDataFrame([{
        "id": 7, "transaction_date": date(2025, 3, 31), "bank_id": "A", "anomaly_type": "statistical_outlier",
        "anomaly_severity": "HIGH", "z_score": Decimal("2.6"), "is_investigated": True,
        "investigation_notes": "checked", "detected_at": datetime(2025, 4, 1)}]), "transaction_anomalies")
    detected = spark.createDataFrame([(date(2025, 3, 31), "A", "statistical_outlier", "CRITICAL", Decimal("3.5"),
                                       "Volume deviation of 3.50 standard deviations from 30-day average",
                                       datetime(2025, 7, 15))],
                                     "transaction_date date, bank_id string, anomaly_type string, "
                                     "anomaly_severity string, z_score decimal(8,4), anomaly_description string, "
                                     "detected_at timestamp_ntz")
    merged = anomalies.upsert_anomalies(stored, detected, 7).collect()
    assert len(merged) == 1
    r = merged[0]
    assert (r.z_score, r.anomaly_severity, r.investigation_notes, r.is_investigated, r.id) == (
        Decimal("3.5000"), "HIGH", "checked", True, 7)
    assert r.detected_at == datetime(2025, 7, 15)


def test_weekend_effect_without_weekdays_is_null(spark):
    d = daily_rows(spark, [{"bank_id": "A", "transaction_date": date(2025, 1, 4), "total_volume": Decimal(5),
                            "transaction_count": 1}])
    assert measures.weekend_effect(d).first().weekend_effect is None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_matches_brute_force(spark, seed):
    import random
    import statistics
    from ledgerline.operators.aggregates import exact_median
    rnd = random.Random(seed)
    rows = []
    for g in range(6):
        n = rnd.choice([1, 2, 3, 10, 101, 400])
        # Made-up amounts: repeats, values on bucket edges and a wide spread.
        pool = [Decimal("100.00"), Decimal("99.99"), Decimal("0.01"), Decimal("1000000.00")]
        vals = [rnd.choice(pool) if rnd.random() < 0.3 else Decimal(rnd.randint(1, 300000)) / 100 for _ in range(n)]
        rows += [(f"B{g}", date(2025, 1, 1), v) for v in vals]
    df = spark.createDataFrame(rows, "bank_id string, transaction_date date, amount decimal(15,2)")
    got = {r.bank_id: r.median for r in exact_median(df).collect()}
    want = {}
    for b in {r[0] for r in rows}:
        want[b] = statistics.median([r[2] for r in rows if r[0] == b])
    assert got.keys() == want.keys()
    assert all(Decimal(got[b]) == Decimal(want[b]) for b in want)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    lines = [base_line(0, transaction_date="2025-03-09 02:30:00"), base_line(1, transaction_date="2025-07-15 00:00:00"),
             base_line(2, transaction_date="2025-07-15 00:00:01")]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r.transaction_id: r.transaction_date for r in
               cleaning.clean_transactions(raw_rows(spark, lines), NOW).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {"TXN00000000": datetime(2025, 3, 9, 2, 30), "TXN00000001": datetime(2025, 7, 15)}


def test_exact_rounding_rules(spark):
    from ledgerline.functions.rounding import ratio_round
    df = spark.createDataFrame([(Decimal("1.005"), 1), (Decimal("1.015"), 1), (Decimal("2.5"), 2), (Decimal("5"), 0),
                                (Decimal("-1.005"), 1), (Decimal("10"), 3)], "n decimal(10,3), d long")
    got = [tuple(r) for r in df.select(ratio_round(F.col("n"), F.col("d"), 2, "half_even"),
                                       ratio_round(F.col("n"), F.col("d"), 2, "half_up")).collect()]
    assert got == [(Decimal("1.00"), Decimal("1.01")), (Decimal("1.02"), Decimal("1.02")),
                   (Decimal("1.25"), Decimal("1.25")), (None, None),
                   (Decimal("-1.00"), Decimal("-1.01")), (Decimal("3.33"), Decimal("3.33"))]
