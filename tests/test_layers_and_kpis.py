"""Bronze and silver rows and the dashboard's figures, worked out by hand for a few made-up readings."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridlake.operators import gold, kpis, layers
from gridlake.schema import READINGS_SCHEMA

NOON = int(datetime(2025, 3, 2, 12, tzinfo=timezone.utc).timestamp())  # a Sunday


@pytest.fixture(scope="module")
def readings(spark):
    fields = [f.name for f in READINGS_SCHEMA]
    usual = dict(
        meter_id=1, seq=1, timestamp=NOON, voltage_v=230.0, current_a=400.0, power_kw=100.0, solar_kw=20.0, wind_kw=5.0, fault_indicator="normal",
        fault_num=0, temperature_c=10.0, humidity_perc=50.0, electricity_price_gbp_per_kwh=0.15, received_at=datetime(2025, 3, 2, 12),
    )
    changes = [
        dict(),
        dict(seq=2, timestamp=NOON + 59, power_kw=200.0, solar_kw=None, fault_num=2, fault_indicator=" Bad\t", temperature_c=12.0),
        dict(seq=3, timestamp=NOON + 60, power_kw=500.0, voltage_v=100.0, current_a=0.0, solar_kw=40.0, fault_num=None, temperature_c=20.0),
        dict(seq=4, timestamp=None, power_kw=0.0, voltage_v=300.0, current_a=1000.0),
        dict(seq=5, timestamp=NOON + 61, power_kw=500.1),
        dict(seq=6, timestamp=NOON + 62, voltage_v=99.9, current_a=-1.0),
        dict(seq=7, timestamp=NOON + 63, current_a=None, fault_num=3),
    ]
    return spark.createDataFrame([tuple((usual | c).get(f) for f in fields) for c in changes], READINGS_SCHEMA)


def test_bronze_record(readings):
    rows = layers.bronze_envelope(readings).collect()
    assert json.loads(rows[1].raw_data) == {
        "timestamp": NOON + 59, "voltage_v": 230.0, "current_a": 400.0, "power_kw": 200.0, "solar_kw": None, "wind_kw": 5.0, "fault_num": 2,
        "fault_indicator": " Bad\t", "temperature_c": 12.0, "humidity_%": 50.0, "price": 0.15,
    }
    assert [r.ingestion_timestamp for r in rows[2:4]] == [datetime(2025, 3, 2, 12, 1), None]
    assert len(rows) == 7 and all(r.kafka_offset is None and r.kafka_partition is None for r in rows)


def test_silver_keeps_readings_on_the_limits(readings):
    rows = {r.seq: r for r in layers.silver_readings(readings).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[2].fault_indicator, rows[2].price_gbp, rows[2].solar_kw, rows[4].event_timestamp) == (" Bad\t", 0.15, None, None)
    assert {(r.data_quality_flag, r.quality_score) for r in rows.values()} == {("OK", 100)}
    rejected = {r.seq: r.reject_reason for r in layers.rejected_readings(readings).collect()}
    assert rejected == {5: "INVALID_POWER", 6: "INVALID_VOLTAGE", 7: "INVALID_CURRENT"}


def test_dashboard_figures(spark, readings):
    valid, fact = layers.valid_readings(readings), gold.fact_grid_metrics(layers.valid_readings(readings))
    one = lambda df: tuple(df.first())
    assert one(kpis.kpi_avg_power(fact)) == ((150 + 500) / 2,)
    assert one(kpis.kpi_total_solar(fact)) == (60.0,)
    assert one(kpis.kpi_peak_fault(fact)) == (2, False) and one(kpis.kpi_peak_fault(gold.fact_grid_metrics(readings))) == (3, True)
    # Solar and wind are both known for 25, 45 and 25 kW of 800 kW; two of four readings have code 0.
    assert one(kpis.kpi_efficiency(valid))[0] == pytest.approx(50 * 95 / 800 + 50 * 2 / 4)
    assert [tuple(r) for r in kpis.fault_heatmap(valid).collect()] == [(1, 12, 3, 1, 2)]
    rates = [tuple(r) for r in kpis.ingest_error_rate(readings.where(F.col("timestamp").isNotNull())).collect()]
    assert rates == [(datetime(2025, 3, 2, 12), 6, 3, 50.0)]
    assert one(kpis.demand_temperature_corr(fact))[0] == pytest.approx(1.0)
    assert one(kpis.kpi_efficiency(valid.limit(0))) == (None,)
