"""Jobs that follow each meter's readings in order: spikes, fault rules, smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import layers, sequential, summaries
from gridlake.sources.tables import read_meters, read_readings

_ID = ["meter_id", "seq", "timestamp", "received_at"]


def power_spike(spark: SparkSession, root: str) -> DataFrame:
    """Each valid reading's jump in power from the meter's previous valid reading."""
    v = layers.valid_readings(read_readings(spark, root))
    return sequential.power_spike(v).select(*_ID, "prev_power_kw", "spike_pct")


def classify_faults(spark: SparkSession, root: str) -> DataFrame:
    """Fault code and label of each valid reading by the network's rules."""
    v = layers.valid_readings(read_readings(spark, root))
    c = sequential.classify_faults(v)
    return c.select(*_ID, c["rule_fault_num"].alias("fault_num"), c["rule_fault_num_label"].alias("fault_indicator"))


def fault_rule_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Per meter: how often the device's code differs from the rule code."""
    v = layers.valid_readings(read_readings(spark, root))
    return sequential.fault_rule_disagreement(sequential.classify_faults(v))


def fault_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive faulty valid readings per meter."""
    return sequential.fault_episodes(layers.valid_readings(read_readings(spark, root)))


def smooth_solar(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's solar output, exponentially smoothed with limits."""
    return sequential.smooth_solar(read_readings(spark, root)).select(*_ID, "smoothed_solar_kw")


def dynamic_price(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's dynamic tariff, smoothed reading by reading."""
    return sequential.dynamic_price(read_readings(spark, root)).select(*_ID, "target_price", "dynamic_price")


def meter_energy_daily(spark: SparkSession, root: str, max_gap_seconds: int = 900) -> DataFrame:
    """Per meter and day: energy in kWh from valid power samples held until the next reading."""
    return sequential.meter_energy_daily(layers.valid_readings(read_readings(spark, root)), max_gap_seconds)


def voltage_sag_events(spark: SparkSession, root: str) -> DataFrame:
    """Sustained voltage sags per meter, with the meter's zone."""
    v = layers.valid_readings(read_readings(spark, root))
    events = sequential.voltage_sag_events(v)
    zones = summaries.registry_zones(read_meters(spark, root))
    return events.join(zones, "meter_id", "left")
