"""Bills, energy totals and load checks on a few readings made up for the test, with results worked out by hand."""

import datetime

from gridlake.operators.expectations import load_quality_report
from gridlake.operators.sequential import meter_energy_daily
from gridlake.operators.summaries import monthly_bill

DAY = datetime.date(2025, 3, 1)


def test_bill_counts_each_second_once_and_skips_empty_half_hours(spark):
    rows = [
        (1, 1, 1740787200, 4.0, 0.25),  # 2025-03-01 00:00
        (1, 1, 1740787200, 4.0, 0.25),  # sent again
        (1, 2, 1740787200, 9.0, 0.25),  # a second report of the same second
        (1, 3, 1740787260, 2.0, 0.50),
        (1, 4, 1740794400, 6.0, 0.10),  # 02:00, after three half hours without readings
        (1, 5, 1743465600, 8.0, 0.10),  # 2025-04-01 00:00
        (1, 6, None, 8.0, 0.10),
    ]
    r = spark.createDataFrame(rows, "meter_id long, seq long, timestamp long, grid_in_kw double, electricity_price_gbp_per_kwh double")
    got = {x.month: (x.half_hours, round(x.import_kwh, 9), round(x.cost_gbp, 9)) for x in monthly_bill(r).collect()}
    assert got == {DAY: (2, 4.5, 0.8), datetime.date(2025, 4, 1): (1, 4.0, 0.4)}


def test_load_report_counts_repeats_across_days_and_unknown_meters(spark):
    columns = ["meter_id long", "seq long", "timestamp long", "received_at timestamp", "fault_indicator string", "fault_num int"]
    measures = ["power_kw", "voltage_v", "current_a", "solar_kw", "wind_kw", "humidity_perc", "electricity_price_gbp_per_kwh"]
    good, later = [500.0, 230.0, 0.0, 0.0, 0.0, 25.0, 0.06], datetime.timedelta(days=1)
    noon = datetime.datetime(2025, 3, 1, 12)
    rows = [
        (1, 1, 5, noon, " Normal\t", 0, *good),
        (1, 1, 5, noon + later, "bad", 0, *good),
        (2, 1, None, noon, None, 4, *([500.5] + [None] * 6)),
    ]
    r = spark.createDataFrame(rows, ", ".join(columns + [f"{m} double" for m in measures]))
    report = load_quality_report(r, spark.createDataFrame([(1,)], "meter_id long")).collect()
    got = {(x.load_day, x.expectation): (x.checked, x.failed) for x in report}
    assert len(report) == len(got) == 24
    assert all(x.success == (x.failed == 0) for x in report)
    first = {name: counts for (day, name), counts in got.items() if day == DAY}
    assert first == {
        "timestamp_present": (2, 1), "known_meter": (2, 1), "unique_reading": (2, 1), "power_range": (2, 1),
        "voltage_range": (1, 0), "current_range": (1, 0), "solar_range": (1, 0), "wind_range": (1, 0),
        "humidity_range": (1, 0), "price_range": (1, 0), "fault_range": (2, 1), "fault_label": (1, 0),
    }
    assert got[DAY + later, "unique_reading"] == (1, 1) and got[DAY + later, "fault_label"] == (1, 1)


def test_energy_is_split_at_midnight(spark):
    midnight = 1740873600  # 2025-03-02 00:00
    rows = [(1, n, midnight + t, kw) for n, (t, kw) in enumerate([(-900, 12.0), (-300, 36.0), (300, 6.0), (5000, 7.0)])]
    r = spark.createDataFrame(rows, "meter_id long, seq long, timestamp long, power_kw double").selectExpr("*", "timestamp_seconds(timestamp) AS received_at")
    got = {x.day: (x.readings, round(x.energy_kwh, 9), round(x.covered_hours, 9)) for x in meter_energy_daily(r).collect()}
    assert got == {DAY: (2, 5.0, 0.25), DAY + datetime.timedelta(days=1): (2, 3.0, round(300 / 3600, 9))}
