-- Signed deviation from 230 V in percent.
SELECT meter_id, seq, "timestamp", timezone('UTC', received_at) AS received_at,
       floor((voltage_v - 230) / 230 * 100 * 100 + 0.5) / 100 AS fluct_pct
FROM meter_readings
